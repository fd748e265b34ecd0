"""Ingestion under settings and inputs that differ from the defaults."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logtally.plans import ingest
from logtally.sources.json_logs import json_quarantine, read_json_log, split_request_lines
from logtally.sources.parquet_store import newest_in_store, read_store, register_view, table_profile, write_store
from logtally.sources.text_logs import parse_line
from logtally.streaming.json_stream import recent_files_only

NETWORKS = [("192.0.2.0/24", "Examplia", "Examplia", "Sampleton")]
FILES = "file_id long, file_name string, kind string, layout string"

RESUME = """
import sys
from pyspark.sql import SparkSession
from logtally.plans import ingest
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[1] + "/ckpt").getOrCreate())
files = spark.createDataFrame([(1, "a.log", "text", "common")], "file_id long, file_name string, kind string, layout string")
line = '192.0.2.%d - - [02/Mar/2026:%02d:00:00 +0000] "GET /a HTTP/1.1" 200 5'
lines = spark.createDataFrame([(i, 1, i, line % (i, i)) for i in range(20)], "line_id long, file_id long, line_no int, line string")
for part in (lines.where("line_no < 9"), lines, lines):
    ingest.convert_incremental(part, files, None, sys.argv[1] + "/store", now="2026-03-03 00:00:00")
print("STORED", spark.read.parquet(sys.argv[1] + "/store").count())
"""


@pytest.mark.parametrize("zone", ["Asia/Shanghai", "America/New_York"])
def test_resuming_in_any_time_zone(tmp_path, zone):
    root = str(Path(__file__).resolve().parents[1])
    done = subprocess.run([sys.executable, "-c", RESUME, str(tmp_path)], env=os.environ | {"TZ": zone, "PYTHONPATH": root}, capture_output=True, text=True, timeout=300)
    assert "STORED 20" in done.stdout, done.stderr[-2000:]


def test_geo_when_the_host_comes_second(spark, tmp_path):
    files = spark.createDataFrame([(1, "a.log", "text", '%t %h "%r" %>s %b')], FILES)
    lines = spark.createDataFrame([(1, 1, '[02/Mar/2026:08:00:00 +0000] 192.0.2.7 "GET /a HTTP/1.1" 200 5')], "file_id long, line_no int, line string")
    nets = spark.createDataFrame(NETWORKS, "network string, country string, registered_country string, city string")
    rows = ingest.convert_text_logs(lines, files, nets, f"{tmp_path}/s", now="2026-03-03 00:00:00").collect()
    assert [(r.remote_addr, r.country, r.city) for r in rows] == [("192.0.2.7", "Examplia", "Sampleton")]


def test_overwrite_replaces_all_under_dynamic_mode(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/access_log.parquet").limit(300)
    store = f"{tmp_path}/store"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_store(rows, store, mode="append")
        write_store(rows.limit(1), store, mode="overwrite")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert read_store(spark, store).count() == 1
    assert newest_in_store(spark, store).tzinfo is not None
    register_view(spark, store, "logs_a")
    first = table_profile(spark, store, "logs_a").first().last_refresh
    assert table_profile(spark, store, "logs_a").first().last_refresh == first


def test_only_whole_json_objects_count(spark):
    good = '{"remote_addr": "192.0.2.1", "time_local": "02/Mar/2026:08:00:00 +0000", "request": "GET /a HTTP/1.1", "status": -1}'
    bad = [f"{good},{good}", f"{good} {good}", f"{good} tail", good.replace('"', "'"), f"[{good}]", "5", "", "null"]
    number = good.replace('"GET /a HTTP/1.1"', "5")
    lines = spark.createDataFrame(list(enumerate([good, number, *bad])), "line_id long, message string")
    rows = {r.line_id: r for r in read_json_log(lines, keep=["line_id"]).collect()}
    assert set(rows) == {0, 1} and rows[0].status == -1 and rows[0].path == "/a" and not rows[1].path
    assert {r.line_id for r in json_quarantine(lines, keep=["line_id"]).collect()} == set(range(2, 2 + len(bad)))
    assert [r.line_id for r in split_request_lines(lines).collect()] == [0]


def test_custom_layouts_and_carriage_returns(spark):
    line = '192.0.2.1 - - [02/Mar/2026:08:00:00 +0000] "GET /a?b=1 HTTP/1.1" 200 5 "-" "agent x"'
    df = spark.createDataFrame([(line + "\r",), (line,)], "line string")
    for layout in ("combined", "{combined}"):
        assert [r.p.http_user_agent for r in parse_line(df, layout).collect()] == ["agent x"] * 2
    bare = spark.createDataFrame([("GET /a?b=1 HTTP/1.1",)], "line string")
    p = parse_line(bare, "%m %U%q %H").first().p
    assert (p.method, p.target, p.protocol) == ("GET", "/a?b=1", "HTTP/1.1")


def test_lines_of_unlisted_files_stay(spark):
    files = spark.sql("select * from values (1L, 'json', timestamp'2026-01-01'), (2L, 'json', timestamp'2026-03-02 12:00:00') t(file_id, kind, modified_at)")
    lines = spark.range(1, 4).select(F.col("id").alias("file_id"))
    assert sorted(r.file_id for r in recent_files_only(lines, files, now="2026-03-03 00:00:00").collect()) == [2, 3]
