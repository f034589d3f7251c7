"""Query plans: each public function takes (spark, tables) and returns a DataFrame.

`tables` is the folder holding the study's Parquet tables; other parameters have the study's
defaults and can be overridden by keyword.
"""
