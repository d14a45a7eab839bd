"""Raw order lines from the yearly batch files.

The landing zone holds the text lines of every batch file as rows
``(file_name, line_no, line)``. Three formats live side by side and are told
apart by their path:

* ``/2017/...txt`` -- fixed width, no header;
* ``/2018/...``    -- tab-separated with a header line;
* ``/2019/...``    -- comma-separated (RFC 4180 quotes) with a header line
  whose names differ from the field names in case and underscores.

All formats are parsed in one pass over the lines: fixed-width fields are
substrings, delimited lines go through Spark's CSV parser (``from_csv``, once
per line) with a declared all-string schema, and each delimited field is
picked by the position its name has in its own file's header. Headers are
one row per file; they are joined back to the data lines, broadcast only when
their number is proven small.

The expressions are generated as SQL text, so a plan is built with a handful
of calls instead of thousands.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltline.functions.columns import python_normalize_name
from quiltline.operators.joins import spread
from quiltline.schemas import ORDER_LINE_FIELDS, ORDER_LINE_LAYOUT

# Read-ahead buffer of the CSV parser per line. The parser's default (one
# million characters) would be allocated afresh for every parsed line.
CSV_BUFFER_CHARS = 4096
# Files a job may broadcast the header positions of (about 100 bytes each).
MAX_BROADCAST_FILES = 500_000


@dataclass(frozen=True)
class Route:
    """How the files whose path matches ``pattern`` (a Java regex) are parsed:
    ``fixed`` width, or delimited by ``sep`` with a header on line 1."""
    name: str
    pattern: str
    kind: str
    sep: str = ","


DEFAULT_ROUTES = (
    Route("fixed", r"/2017/[^/]*\.txt$", "fixed"),
    Route("tab", r"/2018/", "delimited", "\t"),
    Route("comma", r"/2019/", "delimited", ","),
)


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    escaped = (text.replace("\\", "\\\\").replace("'", "\\'")
               .replace("\t", "\\t").replace("\n", "\\n"))
    return f"'{escaped}'"


def _route_sql(routes) -> str:
    whens = " ".join(f"WHEN file_name RLIKE {sql_string(r.pattern)} THEN {sql_string(r.name)}"
                     for r in routes)
    return f"CASE {whens} END"


def _parse_sql(routes, width: int) -> str:
    """One from_csv per line, with the separator of the line's route. Fields
    after the first ``width`` are ignored."""
    schema = ", ".join(f"_c{i} STRING" for i in range(width))
    whens = []
    for r in routes:
        if r.kind != "delimited":
            continue
        options = (f"map('sep', {sql_string(r.sep)}, 'quote', '\"', 'escape', '\"', "
                   f"'mode', 'PERMISSIVE', 'inputBufferSize', '{CSV_BUFFER_CHARS}')")
        whens.append(f"WHEN _route = {sql_string(r.name)} "
                     f"THEN from_csv(line, {sql_string(schema)}, {options})")
    return f"CASE {' '.join(whens)} END" if whens else "CAST(NULL AS STRING)"


def _fields_sql(width: int) -> str:
    return "array(" + ", ".join(f"_parsed._c{i}" for i in range(width)) + ")"


def _positions_sql() -> str:
    names = "transform(_fields, h -> lower(regexp_replace(trim(h), '_', '')))"
    items = ", ".join(f"CAST(array_position({names}, {sql_string(python_normalize_name(f))}) AS INT)"
                      for f in ORDER_LINE_FIELDS)
    return f"array({items})"


def _field_sql(i: int, name: str, start: int, width: int, fixed_names: list[str]) -> str:
    """One field: its slice on fixed-width lines, else the delimited field at
    the header's position; trimmed, with empty and ``null`` text as null."""
    fixed = ", ".join(sql_string(n) for n in fixed_names) or "NULL"
    raw = (f"CASE WHEN _route IN ({fixed}) THEN substring(line, {start}, {width}) "
           f"ELSE get(_fields, _positions[{i}] - 1) END")
    return f"nullif(nullif(trim({raw}), ''), 'null') AS {name}"


def _routed(lines: DataFrame, routes) -> DataFrame:
    return lines.selectExpr("file_name", "line_no", "line", f"{_route_sql(routes)} AS _route")


def _header_fields_sql(routes) -> str:
    """The fields of a header line, split at the separator of its route."""
    whens = []
    for r in routes:
        if r.kind == "delimited":
            field = f'{r.sep}("(?:[^"]|"")*"|[^{r.sep}]*)'
            whens.append(f"WHEN _route = {sql_string(r.name)} "
                         f"THEN regexp_extract_all(concat({sql_string(r.sep)}, line), {sql_string(field)}, 1)")
    return f"transform(CASE {' '.join(whens)} END, f -> replace(trim(BOTH '\"' FROM f), '\"\"', '\"'))"


@dataclass(frozen=True)
class Headers:
    """Where each delimited file has the named fields: one row per file with the
    1-based position of each name in its header (0 when it is missing), and the
    last position of all, up to which lines are parsed."""
    positions: DataFrame
    width: int


def file_headers(lines: DataFrame, routes=DEFAULT_ROUTES) -> Headers:
    """Read the first line of each delimited file. The positions are marked for
    broadcast when the number of files is proven small."""
    delimited = ", ".join(sql_string(r.name) for r in routes if r.kind == "delimited")
    if not delimited:
        return Headers(lines.sparkSession.createDataFrame([], "file_name string, _positions array<int>"), 1)
    positions = (_routed(lines.select("file_name", "line_no", "line").filter("line_no = 1"), routes)
                 .filter(f"_route IN ({delimited})")
                 .selectExpr("file_name", f"{_header_fields_sql(routes)} AS _fields")
                 .selectExpr("file_name", f"{_positions_sql()} AS _positions"))
    files, width = positions.selectExpr("count(*)", "max(array_max(_positions))").first()
    return Headers(F.broadcast(positions) if files <= MAX_BROADCAST_FILES else positions, max(width or 1, 1))


def parse_order_lines(lines: DataFrame, ingested_at: datetime,
                      routes=DEFAULT_ROUTES, headers: Headers | None = None,
                      keep_lines: bool = False) -> DataFrame:
    """Raw order lines: the 19 fields as trimmed text (empty and ``null``
    become null), one row per data line, plus the source file and ingest time.
    With ``keep_lines`` the line itself, its number and the name of its layout
    stay, and so do the lines of files in no known layout, without fields.

    No repair, casting or deduplication happens here: repeated lines stay
    repeated and shifted fixed-width lines keep their mis-sliced values.
    ``headers`` (from ``file_headers``) may be passed when several parses
    share the same files.
    """
    if headers is None:
        headers = file_headers(lines, routes)
    width = headers.width
    routed = _routed(spread(lines.select("file_name", "line_no", "line")), routes)
    delimited = ", ".join(sql_string(r.name) for r in routes if r.kind == "delimited") or "NULL"
    fixed_names = [r.name for r in routes if r.kind == "fixed"]

    headed = f"coalesce(_route IN ({delimited}) AND line_no = 1, false)"
    source = ["file_name", "line_no", "line", "_route", "_positions"]
    data = (routed.filter(f"NOT {headed}" + ("" if keep_lines else " AND _route IS NOT NULL"))
            .join(headers.positions, "file_name", "left")
            .selectExpr(*source, f"{_parse_sql(routes, width)} AS _parsed")
            .selectExpr(*source, f"{_fields_sql(width)} AS _fields")
            .withColumn("_ingested_at", F.lit(ingested_at).cast("timestamp")))
    record = ", ".join([_field_sql(i, name, start, width, fixed_names)
                        for i, (name, start, width) in enumerate(ORDER_LINE_LAYOUT)]
                       + ["file_name AS ingest_file_name", "_ingested_at AS ingested_at"]
                       + ["line_no", "line", "_route AS layout"] * keep_lines)
    # The record leaves through a generator: predicates of later steps stay
    # above it instead of being pushed down into (and re-running) the parse.
    return data.selectExpr(f"inline(array(struct({record})))")


def route_filter(routes, name: str) -> Column:
    """Rows of one route, for jobs that load the formats one after another."""
    r = next(r for r in routes if r.name == name)
    return F.col("file_name").rlike(r.pattern)
