"""Model output as the watershed model writes it: a tree of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume import config


def read_model_files(
    spark: SparkSession,
    folder: str,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
    root: str = config.MODEL_ROOT,
) -> DataFrame:
    """(path, line) of the output files of one scenario and variant below `folder`.

    The files lie at `{subbasin}/{setup}/{scenario}/channel_sd_{variant}.txt`. Other files are not opened.
    Paths are given as if the tree lay at `root`, where the model's manifest expects it.
    """
    name = f"channel_sd_{variant}.txt"
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", name).text(folder)
    # File paths come percent-encoded; a plus sign in them stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.array_join(F.slice(F.split(path, "/"), -4, 4), "/")
    wanted = F.col("_metadata.file_path").contains(f"/{scenario}/")
    return lines.filter(wanted).select(F.concat(F.lit(root), below).alias("path"), F.col("value").alias("line"))
