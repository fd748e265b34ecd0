"""Read a folder of raw log files: text and JSON lines, plain and gzip, in one pass.

A file's base name decides how its lines are read.  ``layouts`` is an ordered
list of ``(pattern, layout)``: the first pattern that matches counts, ``*`` and
``?`` stand for any text and any character, and case matters.  A layout is
anything :mod:`logtally.sources.text_logs` reads, or :data:`JSON_LINES` for the
collector's objects; files that match nothing are left out, and so are files
whose names begin with ``_`` or ``.``, which Spark takes for hidden.  Lines end
with LF or CRLF.  Lines that do not parse give no row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.sources.text_logs import parse_by_file_layout, parsed_only

JSON_LINES = "json"

DEFAULT_LAYOUTS = [
    ("access.log*", JSON_LINES),
    ("proxy-*", "combinedCHD"),
    ("api-*", "combinedD"),
    ("edge-*", "common"),
    ("cache-*", "{common} %D"),
    ("*", "combined"),
]

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?")


def _matches(name: Column, pattern: str) -> Column:
    regex = "".join({"*": ".*", "?": "."}.get(c) or re.escape(c) for c in pattern)
    return name.rlike(rf"(?s)\A{regex}\z")


def _name_below(root: str) -> Column:
    """The path of the row's file below ``root``; its whole path if ``root`` is a file or a glob."""
    # Paths arrive as URIs, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = _SCHEME.sub("", root).rstrip("/") + "/"
    at = F.locate(folder, path)
    return F.when(at > 0, F.substring(path, at + len(folder), F.length(path))).otherwise(path)


def log_file_list(spark: SparkSession, root: str) -> DataFrame:
    """``file_name, length, modified`` of every file below ``root``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(_name_below(root).alias("file_name"), "length", F.col("modificationTime").alias("modified"))


def log_file_lines(spark: SparkSession, root: str, layouts: list[tuple[str, str]] | None = None, names: list[str] | None = None) -> DataFrame:
    """``file_name, layout, line`` for every line of the files below ``root`` that a pattern matches.

    ``names`` reads only some of the files, as :func:`log_file_list` calls them.
    """
    # Signs that would otherwise make a name a pattern.
    exact = lambda name: re.sub(r"([][{}*?\\])", r"\\\1", name)
    paths = root if names is None else [f"{root.rstrip('/')}/{exact(name)}" for name in names]
    named = spark.read.option("recursiveFileLookup", "true").text(paths, lineSep="\n").withColumn("file_name", _name_below(root))
    base = F.substring_index("file_name", "/", -1)
    layout = F.lit(None).cast("string")
    for pattern, name in reversed(DEFAULT_LAYOUTS if layouts is None else layouts):
        layout = F.when(_matches(base, pattern), F.lit(name)).otherwise(layout)
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.substring(value, F.lit(1), F.length(value) - 1)).otherwise(value)
    return named.select("file_name", layout.alias("layout"), line.alias("line")).where(F.col("layout").isNotNull())


def parsed_text(lines: DataFrame, layouts: list[tuple[str, str]] | None) -> DataFrame:
    """The lines that :func:`log_file_lines` gave text layouts, parsed: ``file_name, raw_line`` and the typed fields."""
    names = sorted({name for _, name in (DEFAULT_LAYOUTS if layouts is None else layouts)} - {JSON_LINES})
    text = lines.where(F.col("layout") != JSON_LINES)
    return parsed_only(parse_by_file_layout(text, names), ["file_name", F.col("line").alias("raw_line")])


def text_log_files(spark: SparkSession, root: str, layouts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Parsable lines of the text files below ``root`` as typed fields; JSON files are left out."""
    parsed = parsed_text(log_file_lines(spark, root, layouts), layouts)
    return parsed.drop("raw_line", "scheme", "server_host")
