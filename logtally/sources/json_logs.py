"""Parse the collector's JSON log lines into the stored schema.

Each line is one JSON object with the keys ``remote_addr``, ``time_local``,
``request``, ``status``, ``body_bytes_sent``, ``http_user_agent``,
``http_referer`` and ``request_time`` (seconds).  Every key is read as text
and converted with ``try_cast``, so a quoted status such as ``"200"`` still
becomes 200 and nothing in a line can fail the job.  Lines that are not a
JSON object, or whose ``time_local`` does not parse, are kept apart with
their text instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.expressions import split_request, with_time_partitions
from logtally.schema import STORED_COLUMNS
from logtally.sources.text_logs import TIME_FORMAT

# Keys written by the collector for each request.
JSON_KEYS = [
    "remote_addr",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "http_user_agent",
    "http_referer",
    "request_time",
]
_OBJECT = T.StructType([T.StructField(k, T.StringType()) for k in JSON_KEYS])
_IN_ARRAY = T.StructType([T.StructField("m", T.ArrayType(_OBJECT)), T.StructField("end", T.LongType())])
_ALONE = T.StructType([T.StructField("end", T.LongType())])
_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def _is_string(m: Column, key: str) -> Column:
    """Whether the object's own ``key`` holds a JSON string; for the few values whose text leaves it open."""
    value = F.try_variant_get(F.try_parse_json(m), f"$.{key}", "variant")
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def _read(m: Column, before: str, after: str, schema: T.StructType) -> Column:
    """The text ``m`` between two others, with its own checksum as the last value, which no text can hold itself."""
    return F.from_json(F.concat(F.lit(before), m, F.lit(after), F.xxhash64(m).cast("string"), F.lit("}")), schema, _OPTIONS)


def _whole_object(m: Column, outer: Column) -> Column:
    """The object that ``m`` is, if it is one and nothing else; ``outer`` is ``m`` read as the only element of an array."""
    mark = F.xxhash64(m)
    # Text that closes the array itself does not fit where no array is open.
    alone = F.coalesce(_read(m, '{"m":', ',"end":', _ALONE)["end"] == mark, F.lit(False))
    whole = m.rlike(r"^\s*\{") & (F.size(outer["m"]) == 1) & (outer["end"] == mark) & F.when(m.rlike(r"\}\s*\]"), alone).otherwise(True)
    return F.when(whole, F.get(outer["m"], F.lit(0)))


def with_parsed_json(lines: DataFrame, message: str = "message") -> DataFrame:
    """Add ``_j`` (the line's object, all values as text), ``_ts`` and ``_valid`` to a frame of lines.

    ``_j`` is null unless the whole text is one object.  In it a ``request``
    that is not a string is null, and so is a ``status`` that is a string with
    a sign.  What is parsed passes through ``explode``, over which the
    optimizer does not copy the parse into each of its uses.
    """
    m = F.col(message)
    read = lines.select("*", F.explode(F.array(_read(m, '{"m":[', '],"end":', _IN_ARRAY))).alias("_outer"))
    one = F.col("_one")
    read = read.select(*lines.columns, F.explode(F.array(_whole_object(m, F.col("_outer")))).alias("_one"))
    request = F.when(~one["request"].rlike(r"^([\[{0-9-]|true$|false$)") | _is_string(m, "request"), one["request"])
    status = F.when(~one["status"].startswith("-") | ~_is_string(m, "status"), one["status"])
    df = read.withColumn("_j", F.when(one.isNotNull(), one.withField("request", request).withField("status", status))).drop("_one")
    ts = F.try_to_timestamp(F.col("_j.time_local"), F.lit(TIME_FORMAT))
    valid = F.col("_j").isNotNull() & ts.isNotNull()
    return df.withColumn("_ts", ts).withColumn("_valid", F.coalesce(valid, F.lit(False)))


def json_fields_to_stored(df: DataFrame) -> DataFrame:
    """Convert ``_j``/``_ts`` of valid lines to the 17 stored columns (plus other columns kept)."""
    j = "_j."
    req = split_request(F.col(j + "request"))
    status_text = F.col(j + "status")
    out = df.withColumns(
        {
            "remote_addr": F.col(j + "remote_addr"),
            "timestamp": F.col("_ts"),
            "method": req["method"],
            "query_string": req["query_string"],
            "path": req["path"],
            "protocol": req["protocol"],
            "status": F.when(status_text.rlike("^-?[0-9]+$"), status_text.try_cast("int")),
            "body_bytes_sent": F.col(j + "body_bytes_sent").try_cast("bigint"),
            "http_referer": F.coalesce(F.col(j + "http_referer"), F.lit("")),
            "http_user_agent": F.coalesce(F.col(j + "http_user_agent"), F.lit("")),
            "request_time": F.col(j + "request_time").try_cast("double"),
            "country": F.lit(""),
            "city": F.lit(""),
        }
    )
    return with_time_partitions(out)


def read_json_log(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse collector lines (a ``message`` column) into stored rows.

    ``keep`` lists input columns to carry in front, such as ``line_id``.
    Only lines that are a JSON object with a parsable ``time_local`` give a
    row; see :func:`json_quarantine` for the others.
    """
    keep = keep or []
    parsed = with_parsed_json(lines).where(F.col("_valid"))
    return json_fields_to_stored(parsed).select(*keep, *STORED_COLUMNS)


def json_quarantine(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The lines :func:`read_json_log` leaves out, with their text and the reason."""
    keep = keep or []
    parsed = with_parsed_json(lines).where(~F.col("_valid"))
    reason = (
        F.when(F.col("_j").isNull(), "not a JSON object")
        .otherwise("time_local does not parse")
    )
    return parsed.select(*keep, F.col("message").alias("raw_line"), reason.alias("reason"))


def split_request_lines(lines: DataFrame) -> DataFrame:
    """Lines whose message is an object with a string ``request``, split as the collector does."""
    parsed = with_parsed_json(lines)
    request = F.col("_j.request")
    ok = request.isNotNull()
    parts = split_request(request)
    return parsed.where(ok).select(
        "line_id",
        request.alias("request"),
        parts["method"].alias("method"),
        parts["path"].alias("path"),
        parts["query_string"].alias("query_string"),
        parts["protocol"].alias("protocol"),
    )
