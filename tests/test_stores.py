"""Stores: round trips, partition layout and pruning, appends, resumes, bad files."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logtally.plans import ingest, jobs
from logtally.plans.tables import table
from logtally.schema import STORED_COLUMNS
from logtally.sources import parquet_store as ps
from tests.conftest import rows_of


def _fresh(name):
    """A path that does not exist yet, inside a new scratch folder."""
    return tempfile.mkdtemp(prefix=f"logtally-{name}-") + "/data"


def test_partitioned_round_trip_and_pruning(spark, sf001):
    store = _fresh("store")
    logs = table(spark, sf001, "access_log")
    ps.write_store(logs, store)
    assert rows_of(ps.read_store(spark, store)) == rows_of(logs.select(*STORED_COLUMNS))
    assert os.path.isdir(f"{store}/year=2026/month=2/day=1")
    recent = ps.read_recent_partitions(spark, store, "2026-03-01")
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert rows_of(recent) == rows_of(logs.where(F.col("month") == 3).select(*STORED_COLUMNS))


def test_zero_padded_folders_mean_the_same_month(spark, sf001):
    store = _fresh("padded")
    logs = table(spark, sf001, "access_log").limit(5)
    ps.write_store(logs, store)
    rows = logs.drop("year", "month", "day", "hour").toPandas()
    path = f"{store}/year=2026/month=01/day=31/hour=23"
    os.makedirs(path)
    pq.write_table(pa.Table.from_pandas(rows, preserve_index=False), f"{path}/part-extra.parquet")
    got = ps.read_store(spark, store)
    assert got.where("month = 1").count() == 5
    assert got.where("month is null").count() == 0


def test_append_keeps_and_overwrite_replaces(spark, sf001):
    store = _fresh("append")
    logs = table(spark, sf001, "legacy_access_log")
    ingest.backfill_legacy_store(logs, store)
    ingest.backfill_legacy_store(logs, store)
    assert ps.read_store(spark, store).count() == 2 * logs.where("timestamp is not null").count()
    ps.write_store(table(spark, sf001, "access_log").limit(3), store, mode="overwrite")
    assert ps.read_store(spark, store).count() == 3


def test_resume_adds_nothing_the_second_time(spark, sf001):
    store = _fresh("resume")
    lines, files, nets = (table(spark, sf001, t) for t in ("access_lines", "log_files", "geo_networks"))
    first = ingest.convert_incremental(lines, files, nets, store, now="2026-03-03 00:00:00").count()
    assert first == ingest.converted_text_rows(lines, files, nets, now="2026-03-03 00:00:00").count()
    assert ingest.convert_incremental(lines, files, nets, store, now="2026-03-03 00:00:00").count() == 0
    assert ps.read_store(spark, store).count() == first


def test_resume_takes_the_last_second_once(spark):
    store = _fresh("second")
    files = spark.createDataFrame([(1, "f", "text", "common")], "file_id long, file_name string, kind string, layout string")
    line = '10.0.0.{} - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 1'
    lines = spark.createDataFrame([(1, 1, line.format(1))], "file_id long, line_no int, line string")
    ingest.convert_incremental(lines, files, None, store, now="2026-03-03 00:00:00")
    more = spark.createDataFrame([(1, 1, line.format(1)), (1, 2, line.format(2))], "file_id long, line_no int, line string")
    added = ingest.convert_incremental(more, files, None, store, now="2026-03-03 00:00:00").collect()
    assert [r.remote_addr for r in added] == ["10.0.0.2"]


def test_load_skips_a_corrupt_file_and_reports_it(spark, sf001):
    root = _fresh("mixed")
    ps.write_store(table(spark, sf001, "access_log"), f"{root}/store")
    table(spark, sf001, "legacy_access_log").write.parquet(f"{root}/legacy")
    # A corrupt file made up for the test: a Parquet name over bytes that are not Parquet.
    with open(f"{root}/legacy/broken.parquet", "wb") as fh:
        fh.write(b"made-up bytes that are not parquet")
    loaded = ps.load_skipping_bad_files(spark, root)
    assert loaded.count() == table(spark, sf001, "access_log").count() + table(spark, sf001, "legacy_access_log").count()
    assert loaded.where("year is null and timestamp is not null").count() == 0
    bad = [r.path for r in ps.unreadable_files(spark, root).collect()]
    assert len(bad) == 1 and bad[0].endswith("broken.parquet")


def test_refresh_shows_new_files(spark, sf001):
    store = _fresh("view")
    logs = table(spark, sf001, "access_log")
    logs.write.parquet(store)
    before = ps.register_view(spark, store, "access_logs_test").count()
    ps.conform_to_stored(table(spark, sf001, "legacy_access_log")).write.mode("append").parquet(store)
    assert spark.table("access_logs_test").count() == before
    after = ps.refresh_view(spark, store, "access_logs_test").count()
    assert after == before + table(spark, sf001, "legacy_access_log").count()


def test_profile(spark, sf001):
    (p,) = jobs.table_profile(spark, sf001).collect()
    assert p.table_exists and p.row_count == table(spark, sf001, "access_log").count()
    assert p.column_types[:5] == ["string", "string", "string", "string", "int"] and p.file_count == 1
    empty = _fresh("empty")
    os.makedirs(empty)
    (e,) = ps.table_profile(spark, empty).collect()
    assert (e.table_exists, e.row_count, e.column_names, e.file_count) == (False, 0, [], 0)


def test_load_parquet_logs_aligns_by_name(spark, sf001):
    got = jobs.load_parquet_logs(spark, sf001)
    assert got.schema["status"].dataType.simpleString() == "int"
    legacy = got.where("country is null")
    assert legacy.count() == table(spark, sf001, "legacy_access_log").count()


def test_reports_over_a_partitioned_store_prune_folders(spark, sf001):
    from logtally.operators import traffic

    store = _fresh("pruned")
    logs = table(spark, sf001, "access_log")
    ps.write_store(logs, store)
    view = ps.register_view(spark, store, "access_logs_pruned")
    report = traffic.top_paths(view, now="2026-03-03 00:00:00")
    plan = report._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "year" in filters and "hour" in filters
    from logtally.plans import jobs as j

    assert rows_of(report) == rows_of(j.top_paths(spark, sf001))


def test_narrowing_a_too_large_status_gives_null(spark):
    # Rows made up for the test: an older writer's 64-bit status beyond the INT range.
    legacy = spark.createDataFrame([(None, 200), (None, 2**40)], "timestamp timestamp, status bigint")
    got = [r.status for r in ps.conform_to_stored(legacy).collect()]
    assert got == [200, None]
