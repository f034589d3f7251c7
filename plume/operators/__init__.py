"""DataFrame operators of the study: each takes DataFrames and returns a DataFrame."""
