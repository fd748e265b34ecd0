"""Folders of raw log files: names decide layouts; compression, line ends and splits change nothing."""

import gzip

import pytest
from pyspark.sql import functions as F

from logtally.operators.reconcile import reconcile
from logtally.plans.log_folder import convert_log_folder, search_log_files, sql_log_folder, stored_log_files
from logtally.schema import STORED_COLUMNS
from logtally.sources import parquet_store as ps
from logtally.sources.log_files import text_log_files
from tests.conftest import rows_of

# Requests made up for these tests.
COMMON = ['192.0.2.7 - - [02/Mar/2026:10:00:0%d +0000] "GET /a?x=%d HTTP/1.1" 200 5' % (i, i) for i in range(6)]
COLLECTED = '{"remote_addr":"192.0.2.9","time_local":"02/Mar/2026:11:00:00 +0000","request":"GET /login HTTP/1.1","status":401,"body_bytes_sent":3,"request_time":0.25}'


def put(root, name, text):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(text.encode()) if name.endswith(".gz") else text.encode())


@pytest.fixture
def folders(tmp_path):
    whole, parts = tmp_path / "whole", tmp_path / "in parts"
    put(whole, "edge-1.log", "\n".join([*COMMON, "broken", COMMON[0]]) + "\n")
    put(whole, "access.log", COLLECTED + "\nnot json\n")
    put(parts, "a b+c%20/edge-1.log.1.gz", "\n".join(COMMON[:3]))
    put(parts, "edge-2.log", "\r\n".join([*COMMON[3:], "", COMMON[0]]) + "\r\n")
    put(parts, "x/access.log.2.gz", COLLECTED)
    put(parts, "edge-3.log", "")
    return str(whole), str(parts)


def test_form_of_files_changes_no_row(spark, folders):
    whole, parts = (rows_of(stored_log_files(spark, f).select(*STORED_COLUMNS)) for f in folders)
    assert whole == parts and len(whole) == 8


def test_names_and_chosen_layouts(spark, folders):
    assert {r.file_name for r in text_log_files(spark, folders[1]).collect()} == {"a b+c%20/edge-1.log.1.gz", "edge-2.log"}
    assert text_log_files(spark, folders[1], [("EDGE*", "common"), ("edge-?.log", "common")]).count() == 4


def test_search_returns_lines_as_written(spark, folders):
    found = search_log_files(spark, folders[1], {"path": "/login", "status": 401}).collect()
    assert [(r.file_name, r.raw_line) for r in found] == [("x/access.log.2.gz", COLLECTED)]
    assert search_log_files(spark, folders[1], {"query_string": "x=5", "timestamp": "2026-03-02 10:00:05"}).first().raw_line == COMMON[5]
    assert search_log_files(spark, folders[1], {"http_referer": None}).count() == 0
    with pytest.raises(ValueError, match="target"):
        search_log_files(spark, "/no/such/folder", {"target": "/"})


def test_convert_appends_and_replaces(spark, folders, tmp_path):
    networks = spark.createDataFrame([("192.0.2.0/29", "Arvandia", None, "Astford")], "network string, country string, registered_country string, city string")
    store = str(tmp_path / "store")
    for overwrite, stored in ((False, 8), (False, 16), (True, 8)):
        added = convert_log_folder(spark, folders[0], networks, store, now="2026-03-03 00:00:00", overwrite=overwrite)
        assert added.count() == 8 and ps.read_store(spark, store).count() == stored
    assert {(r.remote_addr, r.country, r.city) for r in added.collect()} == {("192.0.2.7", "Arvandia", "Astford"), ("192.0.2.9", "Unknown", "")}
    assert convert_log_folder(spark, folders[0], networks, store, start="2026-03-02 10:30:00").count() == 1


def test_reconcile_counts_repeats(spark, folders):
    raw = stored_log_files(spark, folders[0]).select(*STORED_COLUMNS)
    kept = raw.where(F.col("query_string") != "x=0").withColumn("country", F.lit("Arvandia"))
    stored = kept.unionByName(kept.where("status = 401")).unionByName(kept.where("status = 401"))
    assert [tuple(r)[1:] for r in reconcile(raw, stored).orderBy("hour").collect()] == [(7, 5, 2, 0), (1, 3, 0, 2)]


def test_mixed_store_matches_columns_by_name(spark, tmp_path):
    root = str(tmp_path / "mixed")
    one = spark.sql("SELECT timestamp'2026-03-02 09:30:00' AS timestamp, 200L AS status, '/a' AS path, 'web' AS server_name")
    one.write.parquet(root)
    padded = one.selectExpr("path", "CAST(status AS int) AS status", "timestamp", "'A' AS country", "'03' AS month")
    padded.write.parquet(f"{root}/year=2026/month=03/day=02/hour=09")
    rows = ps.load_mixed_store(spark, root).orderBy("country").collect()
    assert [(r.path, r.status, r.country, r.year, r.month, r.day, r.hour) for r in rows] == [("/a", 200, c, 2026, 3, 2, 9) for c in (None, "A")]


def test_sql_over_raw_files(spark, folders):
    sql = "SELECT status, count(*) AS n, max(file_name) AS f FROM raw_logs WHERE path <> ? GROUP BY status"
    assert sorted(map(tuple, sql_log_folder(spark, folders[1], sql, ["/none"]).collect())) == [(200, 7, "edge-2.log"), (401, 1, "x/access.log.2.gz")]
    with pytest.raises(ValueError):
        sql_log_folder(spark, folders[1], "DROP TABLE raw_logs")
