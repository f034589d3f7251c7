"""Register CSV files: semicolon-separated UTF-8 text with the register's own headers, one file per year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume import config

_YEAR_FILE = r"^(.*/([0-9]{4})\.csv)(?:/[^/]*)?$"


def read_register_csv(spark: SparkSession, path: str, register_year: int, sep: str = ";") -> DataFrame:
    """One year's register CSV with every field as text and working column names.

    Columns are found by header, so their order and further columns do not matter; a missing header
    is an error. Text is kept as it is, line breaks and outer spaces included. Empty fields are empty
    texts, and `NA` stands for null. `outlet_code` is typed; the other fields stay text.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    absent = [header for header, _ in config.REGISTER_CSV_HEADERS if header not in raw.columns]
    if absent:
        raise ValueError(f"{path} lacks the column {', '.join(absent)}")
    # The reader gives null for every empty field.
    texts = [
        F.nullif(F.coalesce(F.col(f"`{header}`"), F.lit("")), F.lit("NA")).alias(name)
        for header, name in config.REGISTER_CSV_HEADERS
    ]
    return raw.select(*texts).withColumns(
        {"outlet_code": F.col("outlet_code").try_cast("bigint"), "register_year": F.lit(register_year)}
    )


def register_files(spark: SparkSession, folder: str) -> dict[int, str]:
    """The path of every `{year}.csv` below a folder; a year may also be a folder of CSV files."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    # Only paths are read here, and there is one distinct row for each year.
    years = listed.select(F.regexp_extract("path", _YEAR_FILE, 2).alias("year"), F.regexp_extract("path", _YEAR_FILE, 1).alias("path"))
    return {int(row["year"]): row["path"] for row in years.filter("year <> ''").distinct().orderBy("year").collect()}


def read_register_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All yearly register CSV files of a folder as one table; `register_year` comes from the file name."""
    files = register_files(spark, folder)
    if not files:
        raise ValueError(f"{folder} holds no register file such as 2023.csv")
    return reduce(DataFrame.unionByName, [read_register_csv(spark, path, year) for year, path in files.items()])
