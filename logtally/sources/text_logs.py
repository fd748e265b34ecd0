"""Parse access-log text lines by their log-format layout.

A layout is an Apache ``LogFormat`` string such as ``%h %l %u %t "%r" %>s %b``.
It is compiled once, on the driver, into one anchored regular expression.  On
the executors a single ``regexp_replace`` rewrites each matching line into
its captured fields joined by newlines, which ``split`` turns into an
array: one regex match per line however many fields the layout has.  A
text line holds no newline, so the split is exact.  When lines of several
layouts are read together, the regex is chosen per row by a small CASE over
the layout names, and Spark reuses the compiled pattern while consecutive
rows share a layout.

Supported directives: ``%h`` ``%{c}h`` ``%l`` ``%u`` ``%t`` ``%r`` ``%m`` ``%U``
``%q`` ``%H`` ``%s``/``%>s`` ``%b`` ``%B`` ``%{Name}i`` and ``%D``/``%>D``.  Any
other directive is rejected by name when the layout is compiled, before a
row is read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Named layouts: the format strings the names stand for.
NAMED_LAYOUTS = {
    "common": '%h %l %u %t "%r" %>s %b',
    "combined": '%h %l %u %t "%r" %>s %b "%{Referer}i" "%{User-Agent}i"',
    "combinedD": '%h %l %u %t "%r" %>s %b "%{Referer}i" "%{User-Agent}i" %>D',
    "combinedCHD": '%h %l %u %t "%m %{scheme}i %{c}h %U%q %H" %>s %b "%{Referer}i" "%{User-Agent}i" %>D',
}
DEFAULT_LAYOUT = "combined"

# Typed fields every parse yields, in output order.
PARSED_FIELDS = [
    ("remote_addr", "string"),
    ("timestamp", "timestamp"),
    ("method", "string"),
    ("scheme", "string"),
    ("server_host", "string"),
    ("target", "string"),
    ("protocol", "string"),
    ("status", "int"),
    ("body_bytes_sent", "bigint"),
    ("http_referer", "string"),
    ("http_user_agent", "string"),
    ("duration", "bigint"),
]

TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

_SEP = "\n"
# Quoted text with backslash escapes, in the unrolled form that never recurses.
_QUOTED = r'([^"\\]*+(?:\\.[^"\\]*+)*+)'
_DIRECTIVE = re.compile(r"%([<>]?)(?:\{([^}]*)\})?([a-zA-Z%])")
_REQUEST_PARTS = {"m", "U", "q", "H"}


def expand_layout(layout: str | None) -> str:
    """Resolve a layout name, or a leading ``{common}``/``{combined}``, to a format string."""
    if layout is None or layout == "":
        layout = DEFAULT_LAYOUT
    if layout in NAMED_LAYOUTS:
        return NAMED_LAYOUTS[layout]
    for name in ("combined", "common"):
        prefix = "{" + name + "}"
        if layout.startswith(prefix):
            return f"{NAMED_LAYOUTS[name]} {layout[len(prefix):].strip()}".strip()
    return layout


@dataclass
class CompiledLayout:
    """A layout compiled to a regex and the group index of each raw field."""

    layout: str
    format: str
    regex: str
    groups: dict[str, int] = field(default_factory=dict)
    n_groups: int = 0
    request_mode: str = "none"  # "line" for %r, "parts" for %m/%U/%q/%H


def _tokens(fmt: str):
    pos = 0
    for m in _DIRECTIVE.finditer(fmt):
        if m.start() > pos:
            yield ("lit", fmt[pos:m.start()])
        yield ("dir", m.group(3), m.group(2), m.group(0))
        pos = m.end()
    if pos < len(fmt):
        yield ("lit", fmt[pos:])


def compile_layout(layout: str | None) -> CompiledLayout:
    """Compile a layout; raises ``ValueError`` naming any unsupported directive."""
    fmt = expand_layout(layout)
    out = CompiledLayout(layout=layout or DEFAULT_LAYOUT, format=fmt, regex="")
    pieces: list[str] = []
    in_quotes = False
    section: list[str] | None = None  # regex pieces of a quoted request section
    section_has_parts = False

    def capture(name: str, pattern: str) -> str:
        out.n_groups += 1
        out.groups[name] = out.n_groups
        return f"({pattern})"

    def emit(piece: str) -> None:
        (section if section is not None else pieces).append(piece)

    tokens = list(_tokens(fmt))
    for i, tok in enumerate(tokens):
        if tok[0] == "lit":
            text = tok[1]
            for j, ch in enumerate(text):
                if ch == '"' and not in_quotes:
                    in_quotes = True
                    pieces.append('"')
                    nxt = tokens[i + 1] if i + 1 < len(tokens) else None
                    # A quoted run of request parts may also be just "-".
                    if j == len(text) - 1 and nxt is not None and nxt[0] == "dir" and (
                        nxt[1] in _REQUEST_PARTS or (nxt[1] in "ih" and (nxt[2] or "").lower() in ("scheme", "c"))
                    ):
                        section = []
                        section_has_parts = False
                elif ch == '"':
                    in_quotes = False
                    if section is not None:
                        body = "".join(section)
                        section = None
                        if section_has_parts:
                            out.n_groups += 1
                            out.groups["request_dash"] = out.n_groups
                            pieces.append(f"(?:{body}|(-))")
                        else:
                            pieces.append(body)
                    pieces.append('"')
                else:
                    emit(" " if ch == " " else re.escape(ch))
            continue
        _, code, name, text = tok
        lname = (name or "").lower()
        if code == "h":
            if lname == "c":
                emit(capture("server_host", r'[^ "]+'))
            else:
                emit(capture("remote_addr", r"[^ ]+"))
        elif code in ("l", "u"):
            emit(r"(?:[^ ]+)")
        elif code == "t":
            emit(r"\[" + capture("time", r"[^\]]+") + r"\]")
        elif code == "r":
            if not in_quotes:
                raise ValueError(f"directive {text} must be quoted in the layout")
            out.request_mode = "line"
            # "-", or method before the first space, protocol after the last
            # space and the target (escapes allowed) between them.
            whole = capture("request", "@")
            dash = capture("request_dash", "-")
            method = capture("method", r'[^ "\\]+')
            target = capture("target", r'[^"\\]*(?:\\.[^"\\]*)*')
            protocol = capture("protocol", r'[^ "\\]+')
            emit(whole.replace("@", f"{dash}|{method} {target} {protocol}"))
        elif code == "m":
            out.request_mode = "parts"
            section_has_parts = True
            emit(capture("method", r'[^ "]+'))
        elif code == "U":
            out.request_mode = "parts"
            section_has_parts = True
            emit(capture("url_path", r'[^ ?"]*'))
        elif code == "q":
            out.request_mode = "parts"
            section_has_parts = True
            emit(capture("url_query", r'(?:\?[^ "]*)?'))
        elif code == "H":
            out.request_mode = "parts"
            section_has_parts = True
            emit(capture("protocol", r'[^ "]+'))
        elif code == "s":
            emit(capture("status", r"[0-9]+"))
        elif code == "b":
            emit(capture("bytes", r"-|[0-9]+"))
        elif code == "B":
            emit(capture("bytes", r"[0-9]+"))
        elif code == "D":
            emit(capture("duration", r"[0-9]+"))
        elif code == "i":
            target = {"referer": "referer", "user-agent": "agent", "scheme": "scheme"}.get(lname)
            if target == "scheme":
                section_has_parts = True
                pattern = r'[^ "]+'
            else:
                pattern = _QUOTED[1:-1] if in_quotes else r"[^ ]*"
            emit(capture(target, pattern) if target else f"(?:{pattern})")
        else:
            raise ValueError(f"unsupported log-format directive {text} in layout {fmt!r}")
    if in_quotes:
        raise ValueError(f"unbalanced quote in layout {fmt!r}")
    out.regex = "^" + "".join(pieces) + r"\r?(?![\s\S])"  # the very end, unlike $, after a line end's carriage return
    if re.compile(out.regex).groups != out.n_groups:
        raise AssertionError("capturing groups out of step with the layout")
    return out


def _unescape(col: Column) -> Column:
    """Read \\" as a quote and \\\\ as a backslash; text without a backslash is returned as is."""
    return F.when(col.contains("\\"), F.regexp_replace(col, r'\\(["\\])', "$1")).otherwise(col)


def _dash_null(col: Column) -> Column:
    return F.when(col != "-", col)


_RAW_FIELDS = [
    "remote_addr", "time", "request", "target", "method", "scheme", "server_host", "url_path",
    "url_query", "protocol", "request_dash", "status", "bytes", "referer", "agent", "duration",
]


def _per_layout(layout_col: Column | None, compiled: list[CompiledLayout], value) -> Column:
    """A literal chosen by the row's layout: one small CASE over layout names."""
    if layout_col is None:
        return F.lit(value(compiled[0]))
    expr = None
    for c in compiled:
        cond = layout_col == c.layout
        expr = F.when(cond, F.lit(value(c))) if expr is None else expr.when(cond, F.lit(value(c)))
    return expr


def parse_lines(
    df: DataFrame,
    compiled: list[CompiledLayout],
    line: str = "line",
    layout_col: str | None = None,
    out: str = "p",
) -> DataFrame:
    """Add the parse struct ``out`` to a frame of text lines.

    The work is staged as a few successive columns (rewritten line, field
    array, raw fields, typed struct) so that each step runs once per line.
    """
    lay = F.col(layout_col) if layout_col else None

    # Each matching line is rewritten to "\n" + fields joined by "\n": a text
    # line holds no newline, so the split is exact and the leading newline
    # marks a match.
    def replacement(c: CompiledLayout) -> str:
        return _SEP + _SEP.join(f"${i}" for i in range(1, c.n_groups + 1))

    regex = _per_layout(lay, compiled, lambda c: c.regex)
    df = df.withColumn("_rw", F.regexp_replace(F.col(line), regex, _per_layout(lay, compiled, replacement)))
    n_groups = _per_layout(lay, compiled, lambda c: c.n_groups)
    df = df.withColumn("_parts", F.split(F.substring(F.col("_rw"), 2, 1 << 30), _SEP)).withColumn(
        "_matched", F.col("_rw").startswith(_SEP) & (F.size("_parts") == n_groups)
    )
    parts = F.col("_parts")
    raw_cols = {
        f"_r_{name}": F.get(parts, _per_layout(lay, compiled, lambda c, n=name: c.groups.get(n)) - 1)
        for name in _RAW_FIELDS
    }
    raw_cols["_mode"] = _per_layout(lay, compiled, lambda c: c.request_mode)
    df = df.drop("_rw").withColumns(raw_cols).drop("_parts")

    def raw(name: str) -> Column:
        return F.col(f"_r_{name}")

    mode = F.col("_mode")
    out_cols: dict[str, Column] = {}
    out_cols["remote_addr"] = _dash_null(raw("remote_addr"))
    out_cols["timestamp"] = F.try_to_timestamp(raw("time"), F.lit(TIME_FORMAT))

    # A request of "-" (either form) leaves method, target and protocol NULL.
    dash = F.coalesce(raw("request_dash") == "-", F.lit(False))
    is_line = mode == "line"
    is_parts = mode == "parts"
    out_cols["method"] = F.when(~dash, raw("method"))
    out_cols["target"] = (
        F.when(is_line & ~dash, _unescape(raw("target")))
        .when(
            is_parts & ~dash & (raw("url_path").isNotNull() | raw("url_query").isNotNull()),
            F.concat(F.coalesce(raw("url_path"), F.lit("")), F.coalesce(raw("url_query"), F.lit(""))),
        )
    )
    out_cols["protocol"] = F.when(~dash, raw("protocol"))
    out_cols["scheme"] = F.when(~dash, raw("scheme"))
    out_cols["server_host"] = F.when(~dash, raw("server_host"))
    out_cols["status"] = raw("status").try_cast("int")
    out_cols["body_bytes_sent"] = _dash_null(raw("bytes")).try_cast("bigint")
    out_cols["http_referer"] = _unescape(_dash_null(raw("referer")))
    out_cols["http_user_agent"] = _unescape(_dash_null(raw("agent")))
    out_cols["duration"] = raw("duration").try_cast("bigint")
    typed = {f"_t_{k}": v for k, v in out_cols.items()}
    df = df.withColumns(typed)

    def t(name: str) -> Column:
        return F.col(f"_t_{name}")

    ok = (
        F.col("_matched")
        & (raw("time").isNull() | t("timestamp").isNotNull())
        & (raw("status").isNull() | t("status").isNotNull())
        & (raw("bytes").isNull() | (raw("bytes") == "-") | t("body_bytes_sent").isNotNull())
        & (raw("duration").isNull() | t("duration").isNotNull())
    )
    df = df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    cols = [F.col("_ok").alias("ok")]
    for name, dtype in PARSED_FIELDS:
        cols.append(F.when(F.col("_ok"), t(name)).cast(dtype).alias(name))
    helper = ["_matched", "_mode", "_ok"] + list(raw_cols) + list(typed)
    return df.withColumn(out, F.struct(*cols)).drop(*[c for c in helper if c != out])


def parse_line(df: DataFrame, layout: str | None, line: str = "line", out: str = "p") -> DataFrame:
    """Parse column ``line`` of ``df`` by one ``layout`` into the struct column ``out``.

    The struct carries ``ok`` (the line is parsable) and the fields of
    :data:`PARSED_FIELDS`; fields the layout lacks are NULL.  A line is
    parsable when it matches the layout, its time is a real date and its
    numbers are numbers.
    """
    return parse_lines(df, [compile_layout(layout)], line=line, out=out)


def parse_by_file_layout(
    df: DataFrame, layouts: list[str], line: str = "line", layout_col: str = "layout", out: str = "p"
) -> DataFrame:
    """Parse each line by the layout named in its ``layout_col`` column.

    ``layouts`` lists the distinct layouts that occur; each is compiled once
    on the driver, and a line whose layout is not listed is unparsable.
    """
    compiled = [compile_layout(name) for name in layouts]
    for c, name in zip(compiled, layouts):
        c.layout = name
    if not compiled:
        return df.withColumn(
            out, F.struct(F.lit(False).alias("ok"), *[F.lit(None).cast(t).alias(n) for n, t in PARSED_FIELDS])
        )
    return parse_lines(df, compiled, line=line, layout_col=layout_col, out=out)


def parsed_only(df: DataFrame, keep: list[str], struct: str = "p") -> DataFrame:
    """Rows whose parse struct is ``ok``, with its fields as columns after ``keep``.

    The selection is a generator (``inline`` of a zero- or one-element
    array) rather than a filter, so the optimizer cannot copy the parse
    expressions into a pushed-down predicate: each line is parsed once.
    """
    ok_only = F.filter(F.array(F.col(struct)), lambda s: s["ok"])
    return df.select(*keep, F.inline(ok_only)).drop("ok")


def read_text_log_files(spark, path: str, layout: str | None = None) -> DataFrame:
    """Parse raw access-log text files under ``path`` (a file, folder or glob) by one layout.

    Returns the parsable lines as ``file_name`` plus the typed fields.  Plain
    text splits across tasks by size; a gzip file is read by one task, so
    parse such files after spreading them (see ``logtally.plans.ingest``).
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    return parsed_only(parse_line(lines, layout), ["file_name"])
