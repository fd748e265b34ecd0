"""Replacing files of an hour-partitioned store in one step.

A replacement writes its rows to ``_versions/<id>/data``, where listing the store
does not find them, and then the names of the files that they stand for to
``_versions/<id>/retired``.  Readers take the store's files and those of every
version whose list is complete, without the retired ones.  So a run that is
interrupted at any point leaves either the old or the new content, and what
other writers append meanwhile stays.  Nothing is deleted: retired files are
left to the store's own retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.schema import PARTITION_COLUMNS

_HOUR = "/".join(f"{c}=([0-9]+)" for c in PARTITION_COLUMNS)
_FILE = f"((?:_versions/[^/]+/data/)?{_HOUR}/[^/]+)$"


def versions(spark: SparkSession, store: str, part: str = "retired") -> list[str]:
    """The ids of the replacements whose ``part`` is complete; the list of retired files is written last."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/_versions/*/{part}/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(f.getPath().getParent().getParent().getName() for f in found)


def current_files(spark: SparkSession, store: str) -> DataFrame:
    """``file, length, version, year, month, day, hour`` of the files that make up an hour-partitioned store.

    ``file`` is the name below the store; ``version`` is null for files that were appended.
    """
    store, done = store.rstrip("/"), versions(spark, store)
    roots = [store, *(f"{store}/_versions/{v}/data" for v in done)]
    listed = None
    for root in roots:
        try:
            found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
        except Exception as exc:  # a replacement by no rows has no folder
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            continue
        found = found.select("path", "length")
        listed = found if listed is None else listed.union(found)
    if listed is None:
        listed = spark.createDataFrame([], "path string, length long")
    part = lambda i: F.regexp_extract("path", _FILE, i)
    files = listed.where(F.col("path").rlike(_FILE)).select(
        part(1).alias("file"),
        "length",
        F.nullif(F.regexp_extract("path", r"/_versions/([^/]+)/data/", 1), F.lit("")).alias("version"),
        *(part(i + 2).cast("int").alias(c) for i, c in enumerate(PARTITION_COLUMNS)),
    )
    if not done:
        return files
    retired = spark.read.schema("file string").parquet(*(f"{store}/_versions/{v}/retired" for v in done))
    return files.join(retired, "file", "left_anti")


def read_files(spark: SparkSession, store: str, files: list[str], schema) -> DataFrame:
    """The rows of some of a store's files, with the hour columns that their folders name."""
    store, by_root = store.rstrip("/"), {}
    for file in files:
        root = file[: file.index("year=")].rstrip("/")
        by_root.setdefault(f"{store}/{root}".rstrip("/"), []).append(f"{store}/{file}")
    rows = spark.createDataFrame([], schema)
    for i, (root, paths) in enumerate(sorted(by_root.items())):
        found = spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.names)
        rows = rows.union(found) if i else found
    return rows


def _commit(rows: DataFrame, store: str, version: str, retired: DataFrame, write) -> None:
    folder = f"{store.rstrip('/')}/_versions/{version}"
    write(rows, f"{folder}/data")
    retired.select("file").coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{folder}/retired")


def replace_files(rows: DataFrame, store: str, files: DataFrame, write) -> None:
    """Let ``rows`` stand for the store's ``files`` from now on; ``write(rows, folder)`` writes them."""
    _commit(rows, store, uuid.uuid4().hex, files, write)


def add_rows(rows: DataFrame, store: str, version: str, write) -> None:
    """Add ``rows`` under a name of the caller's; a version that is complete is not added again."""
    spark = rows.sparkSession
    if version not in versions(spark, store):
        _commit(rows, store, version, spark.createDataFrame([], "file string"), lambda rows, folder: write(rows, folder, mode="overwrite"))


def retire_files(store: str, files: DataFrame, name: str, summary: DataFrame) -> None:
    """Take ``files`` out of the store and keep ``summary`` of them beside it, both in one step."""
    _commit(summary, store, uuid.uuid4().hex, files, lambda rows, folder: rows.write.parquet(f"{folder.rsplit('/', 1)[0]}/{name}"))


def summaries(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    """The rows of every summary ``name`` that :func:`retire_files` has kept."""
    kept = sorted({*versions(spark, store)} & {*versions(spark, store, name)})
    folders = [f"{store.rstrip('/')}/_versions/{v}/{name}" for v in kept]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
