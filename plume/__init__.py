"""plume: measure how much wastewater outlets contribute to modelled river pollution, on Spark.

The package turns a raw discharge register, catchment polygons, river segment attributes and the
text output of a watershed model into a report of each discharge's share of the modelled load in
its river channel. Every step is a DataFrame-to-DataFrame function built from Spark's own
functions, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["config"]
