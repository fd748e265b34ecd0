"""Keeping a store in step with a folder of log files that grow and are rotated.

Beside the rows that it adds, each run keeps how often every line stood in every
file that it read.  The next run reads only files that are new or changed, and
takes from their lines those that the files now changed, moved or gone had
before.  What is left over is new, whatever its time and wherever its file has
gone meanwhile.  Rows and counts become visible in one step, so an interrupted
run leaves nothing behind that counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.geo import geo_enrich
from logtally.plans.log_folder import stored_lines
from logtally.schema import STORED_COLUMNS, STORED_SCHEMA
from logtally.session import staged
from logtally.sources.log_files import log_file_lines, log_file_list
from logtally.sources.parquet_store import write_store
from logtally.sources.versions import add_rows, versions

_FILES = "file_name string, length long, modified timestamp, run long"
_COUNTS = "run long, file_name string, key binary, n long"


def _new_lines(lines: DataFrame, taken: DataFrame) -> DataFrame:
    """``file_name, layout, line``: each line as often as ``lines`` hold it beyond the counts ``key, n`` of ``taken``."""
    now = lines.select("key", F.lit(1).cast("long").alias("n"), "layout", "line")
    before = taken.select("key", -F.col("n"), F.lit(None).cast("string"), F.lit(None).cast("string"))
    left = now.union(before).groupBy("key").agg(F.sum("n").alias("n"), F.max("layout").alias("layout"), F.max("line").alias("line")).where("n > 0")
    # Lines name their second, so equal ones are few enough for an array.
    return left.select(F.lit("").alias("file_name"), "layout", "line", F.explode(F.sequence(F.lit(1), "n"))).drop("col")


def sync_log_folder(
    spark: SparkSession,
    root: str,
    networks: DataFrame,
    store: str,
    feed: str = "logs",
    layouts: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Store every line below ``root`` that no earlier run has stored, and return the rows added.

    Lines count as often as they stand in the files, also when they are late or
    equal to stored ones.  Moving a file, compressing it or giving it another
    name of the same layout adds nothing; deleting it takes nothing away.  A new
    line that equals one of a file deleted since the last run is taken for it.
    Lines that do not parse are skipped; lines still being written should be
    left to the next run by rotating or flushing whole lines.

    ``feed`` (letters and digits) names the folder where several feed one
    store.  One run per feed may be under way at a time.
    """
    if not feed.isalnum():
        raise ValueError(f"feed must be letters and digits, got {feed!r}")
    base = f"{store.rstrip('/')}/_versions"
    runs = {int(v.split("-")[1]): v for v in versions(spark, store) if v.startswith(f"{feed}-")}
    last = max(runs, default=0)
    known = spark.read.schema(_FILES).parquet(f"{base}/{runs[last]}/files") if runs else spark.createDataFrame([], _FILES)

    listed, same = staged(log_file_list(spark, root), "listed"), ["file_name", "length", "modified"]
    names = [r.file_name for r in listed.join(known, same, "left_anti").select("file_name").collect()]  # as many as Spark lists to read them
    gone = known.join(listed, same, "left_anti")
    gone_runs = [r.run for r in gone.select("run").distinct().collect()]
    if not names and not gone_runs:
        return spark.createDataFrame([], STORED_SCHEMA)

    lines = log_file_lines(spark, root, layouts, names) if names else spark.createDataFrame([], "file_name string, layout string, line string")
    # One read gives both rows and counts, though files may grow meanwhile.
    lines = staged(lines.withColumn("key", F.unhex(F.md5(F.concat_ws("\n", "layout", "line")))), "lines")
    taken = spark.createDataFrame([], _COUNTS)
    if gone_runs:
        taken = spark.read.schema(_COUNTS).parquet(*(f"{base}/{runs[r]}/counts" for r in gone_runs)).join(gone, ["run", "file_name"], "left_semi")
    rows = staged(stored_lines(_new_lines(lines, taken), layouts).select(*STORED_COLUMNS), "parsed")

    run = last + 1
    counts = lines.groupBy("file_name", "key").agg(F.count(F.lit(1)).alias("n")).select(F.lit(run).cast("long").alias("run"), "file_name", "key", "n")
    files = listed.join(known, same, "left").select(*same, F.coalesce("run", F.lit(run)).cast("long").alias("run"))

    def write(placed: DataFrame, folder: str, mode: str) -> None:
        write_store(placed, folder, mode)
        counts.sortWithinPartitions("file_name").write.mode(mode).parquet(f"{base}/{version}/counts")
        files.coalesce(1).write.mode(mode).parquet(f"{base}/{version}/files")

    version = f"{feed}-{run:09d}-{uuid.uuid4().hex}"
    add_rows(geo_enrich(rows, networks), store, version, write)
    return spark.read.schema(STORED_SCHEMA).parquet(f"{base}/{version}/data").select(*STORED_COLUMNS)
