"""Readers for the three sales tables stored as Parquet under one folder.

* ``game_sales``: the raw sales sheet, eleven text columns.
* ``sales_reports``: the weekly regional sales feed.
* ``platform_info``: the platform lookup (one row per platform code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHEET_COLUMNS = (
    "rank",
    "name",
    "platform",
    "year",
    "genre",
    "publisher",
    "na_sales",
    "eu_sales",
    "jp_sales",
    "other_sales",
    "global_sales",
)

# The sheet as delivered: every column is text.
SHEET_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SHEET_COLUMNS])

REPORT_COLUMNS = (
    "report_id",
    "name",
    "platform",
    "region",
    "week_start",
    "units",
    "source",
    "reported_at",
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("platform", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("week_start", T.DateType(), True),
        T.StructField("units", T.DoubleType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("reported_at", T.TimestampType(), True),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sales sheet (``game_sales``), every column as text."""
    df = spark.read.parquet(table_path(folder, "game_sales"))
    missing = [c for c in SHEET_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"sales sheet lacks columns {missing}")
    return df.select(*SHEET_COLUMNS)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly regional sales feed (``sales_reports``)."""
    return spark.read.parquet(table_path(folder, "sales_reports")).select(*REPORT_COLUMNS)


def read_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """The platform lookup (``platform_info``)."""
    return spark.read.parquet(table_path(folder, "platform_info"))
