"""A store that follows a log folder: every line once, however files grow, move or are compressed."""

import gzip
from collections import Counter

import pytest

from logtally.plans import folder_sync
from logtally.plans.upkeep import compact_store
from logtally.sources.parquet_store import read_store

# Requests made up for these tests.
LINES = ['192.0.2.7 - - [02/Mar/2026:10:00:0%d +0000] "GET /p%d HTTP/1.1" 200 5' % (i, i) for i in range(8)]
LATE = '192.0.2.7 - - [01/Jan/2020:00:00:00 +0000] "GET /late HTTP/1.1" 200 5'


def put(root, name, lines, end="\n"):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    data = "".join(line + end for line in lines).encode()
    path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)


@pytest.fixture
def sync(spark, tmp_path):
    networks = spark.createDataFrame([("192.0.2.0/29", "Arvandia", None, "Astford")], "network string, country string, registered_country string, city string")
    root, store = tmp_path / "logs", str(tmp_path / "store")
    root.mkdir()
    run = lambda **options: Counter(r.path for r in folder_sync.sync_log_folder(spark, str(root), networks, store, **options).collect())
    return root, store, run


def test_each_line_is_stored_once(spark, sync):
    root, store, run = sync
    put(root, "edge-[1] a.log", [LINES[0], LINES[0], "broken"])
    put(root, "edge-2.log", LINES[1:3])
    put(root, "edge-3.log", [])
    assert run() == {"/p0": 2, "/p1": 1, "/p2": 1}
    assert not run()

    # One file grows by a late line and by a repeat; the other is rotated, compressed and replaced by a new one.
    put(root, "edge-[1] a.log", [LINES[0], LINES[0], "broken", LATE, LINES[0], LINES[1]])
    (root / "edge-2.log").rename(root / "edge-2.log.1")
    put(root, "old/edge-2.log.1.gz", [*LINES[1:3], LINES[3]], end="\r\n")
    (root / "edge-2.log.1").unlink()
    put(root, "edge-2.log", [LINES[4]])
    assert run() == {"/late": 1, "/p0": 1, "/p1": 1, "/p3": 1, "/p4": 1}
    assert not run()

    # Files that go take nothing with them, and their lines are not expected again.
    (root / "old/edge-2.log.1.gz").unlink()
    assert not run() and not run()
    put(root, "edge-4.log", [LINES[3]])
    assert run() == {"/p3": 1}
    stored = read_store(spark, store)
    assert stored.count() == 10 and {(r.country, r.city) for r in stored.select("country", "city").collect()} == {("Arvandia", "Astford")}


def test_interrupted_run_counts_for_nothing(spark, sync, monkeypatch):
    root, store, run = sync
    put(root, "edge-1.log", LINES[:2])
    run()
    put(root, "edge-1.log", LINES[:4])

    def stopped(rows, store, version, write):
        write(rows, f"{store}/_versions/{version}/data", "overwrite")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(folder_sync, "add_rows", stopped)
        with pytest.raises(KeyboardInterrupt):
            run()
    assert read_store(spark, store).count() == 2
    assert run() == {"/p2": 1, "/p3": 1} and not run()
    compact_store(spark, store)
    assert read_store(spark, store).count() == 4 and not run()


def test_feeds_are_kept_apart(sync):
    root, _, run = sync
    put(root, "edge-1.log", LINES[:1])
    assert run() == run(feed="other") == {"/p0": 1}
    with pytest.raises(ValueError):
        run(feed="a/b")
