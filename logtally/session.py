"""Session helpers: the shared work folder and the reporting clock."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering one only where none is set.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor
    can reach; only a local-mode session gets a local folder made for it.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logtally-ckpt-"))
    else:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh folder under the cluster's shared checkpoint folder.

    Jobs that must stage a table write below the checkpoint folder, which
    :func:`ensure_checkpoint_dir` provides.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    What several later steps need is then computed once, and a lost
    executor costs a re-read instead of a recomputation.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def to_utc_datetime(value) -> datetime:
    """Normalise a moment given as text, ``datetime`` or ``None`` (now) to aware UTC.

    Text may be ``yyyy-MM-dd HH:mm:ss`` (read as UTC) or ISO 8601 / RFC 3339
    with an offset.  A naive ``datetime`` is taken as UTC.
    """
    if value is None:
        return datetime.now(timezone.utc)
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = datetime.fromisoformat(text)
    if not isinstance(value, datetime):
        raise TypeError(f"not a moment: {value!r}")
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(moment: datetime) -> int:
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(moment) -> Column:
    """A timestamp literal for an exact instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(to_utc_datetime(moment))))


def window_start(now, hours: int) -> Column:
    """The inclusive lower bound of a trailing window of ``hours`` before ``now``."""
    if hours is None or hours <= 0:
        raise ValueError(f"window length must be positive, got {hours!r}")
    return instant(to_utc_datetime(now) - timedelta(hours=hours))
