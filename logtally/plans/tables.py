"""Loading the input tables of a job from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.view import analysis_view

# Moment the reports over a table folder are taken at unless a caller
# passes ``now``: the close of the access-log snapshot these jobs replay.
DEFAULT_NOW = "2026-03-03 00:00:00"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def access_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis view over the folder's stored ``access_log`` table."""
    return analysis_view(table(spark, tables_dir, "access_log"))
