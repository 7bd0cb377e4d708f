"""Landed CSV files, one row per physical line (``landing_lines``).

Files land under ``landing/<kind>/...`` with kind ``sales`` or ``stores``.
Every step here is a Spark expression over lines; nothing is parsed in
Python.  A file is loaded whole or not at all: a bad header or any bad line
rejects it.

Line rules shared by every job:

* line 1 is the header; a leading byte-order mark is dropped from it;
* a trailing carriage return is dropped from every line;
* fields are split on commas; a field that starts with a double quote runs to
  its closing quote, a doubled quote inside stands for one quote, and the
  quotes are removed; values are never trimmed;
* the header must equal the kind's header apart from letter case;
* a data line must have exactly as many fields as the header, and each value
  must be empty (NULL) or of its column's form.

Per-file facts (header, acceptance) are aggregates over lines joined back by
``file_path``; that side has one row per file, so adaptive execution
broadcasts it or splits a very large file's lines over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field, preceded by its comma: a quoted field (doubled quotes inside)
# that ends at a comma or the end of the line, or any run of non-commas.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
QUOTED_PATTERN = r'^"(?:[^"]++|"")*+"\z'

# Value forms; \z (not $) so a trailing line-terminator character never passes.
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONEY_FORM = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
INTEGER_FORM = r"^-?[0-9]+\z"
NUMBER_FORM = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


@dataclass(frozen=True)
class FileKind:
    """One kind of landed file: its header, column names and types."""

    name: str
    header: tuple[str, ...]
    columns: tuple[str, ...]
    types: tuple[str, ...]


# Source headers of the two file kinds, and the columns they load into.
SALES = FileKind(
    "sales",
    ("Month", "Region", "Target_Revenue", "Gross_Sale", "Sales_Cost"),
    ("month", "region", "target_revenue", "gross_sale", "sales_cost"),
    ("date", "string", "decimal(18,2)", "decimal(18,2)", "decimal(18,2)"),
)
STORES = FileKind(
    "stores",
    ("store_id", "region", "lat", "long", "pct"),
    ("store_id", "region", "lat", "lon", "pct"),
    ("bigint", "string", "double", "double", "double"),
)
KINDS = {SALES.name: SALES, STORES.name: STORES}

DATA_STATUSES = ("ok", "bad_fields", "bad_value")
BAD_STATUSES = ("bad_fields", "bad_value")


def file_kind(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^landing/([^/]+)/", 1)


def clean_line(line: Column, line_no: Column, all_returns: bool = True) -> Column:
    """The line without a header's byte-order mark and its trailing carriage
    return (or returns)."""
    no_bom = F.when(line_no == 1, F.regexp_replace(line, "^\\x{FEFF}", "")).otherwise(line)
    return F.regexp_replace(no_bom, r"\r+\z" if all_returns else r"\r\z", "")


def split_fields(text: Column) -> Column:
    """CSV fields of a line as an array of strings, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.rlike(QUOTED_PATTERN),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return F.when(text == "", F.array(F.lit(""))).otherwise(unquoted)


def prepared(lines: DataFrame, all_returns: bool = True) -> DataFrame:
    """Lines with kind, cleaned text and split fields."""
    text = clean_line(F.col("line"), F.col("line_no"), all_returns)
    return lines.select(
        "file_path", "line_no", "landed_at", file_kind("file_path").alias("kind"), text.alias("text")
    ).withColumn("fields", split_fields(F.col("text")))


def _header_ok(kind: Column, fields: Column) -> Column:
    lowered = F.transform(fields, lambda f: F.lower(f))
    test = F.lit(False)
    for k in KINDS.values():
        expected = F.array(*[F.lit(h.lower()) for h in k.header])
        test = F.when(kind == k.name, lowered == expected).otherwise(test)
    return test


def _value_ok(value: Column, type_name: str) -> Column:
    if type_name == "date":
        ok = value.rlike(DATE_FORM) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    elif type_name.startswith("decimal"):
        ok = value.rlike(MONEY_FORM) & value.try_cast(type_name).isNotNull()
    elif type_name == "bigint":
        ok = value.rlike(INTEGER_FORM) & value.try_cast("bigint").isNotNull()
    elif type_name == "double":
        ok = value.rlike(NUMBER_FORM) & value.try_cast("double").isNotNull()
    else:
        ok = F.lit(True)
    return (value == "") | ok


def _values_ok(kind: Column, fields: Column) -> Column:
    test = F.lit(False)
    for k in KINDS.values():
        checks = F.lit(True)
        for i, t in enumerate(k.types):
            checks = checks & _value_ok(F.try_element_at(fields, F.lit(i + 1)), t)
        test = F.when(kind == k.name, checks).otherwise(test)
    return test


def headers(prep: DataFrame) -> DataFrame:
    """One row per file that has a line 1: its header fields and whether the
    header is right for the file's kind."""
    return prep.where(F.col("line_no") == 1).select(
        "file_path",
        F.col("fields").alias("header_fields"),
        _header_ok(F.col("kind"), F.col("fields")).alias("header_ok"),
    )


def line_status(lines: DataFrame) -> DataFrame:
    """Every line with kind, status, and (for data lines) its fields.

    Status of line 1 is ``header_ok`` or ``header_bad``.  Other lines of a
    file with a bad or missing header are ``skipped``; otherwise ``blank``,
    ``bad_fields`` (wrong number of fields), ``bad_value`` or ``ok``.
    """
    prep = prepared(lines)
    head = headers(prep).select("file_path", "header_ok")
    body = prep.join(head, "file_path", "left")
    width = F.size(F.col("fields"))
    status = (
        F.when(F.col("line_no") == 1, F.when(F.col("header_ok"), "header_ok").otherwise("header_bad"))
        .when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("skipped"))
        .when(F.col("text") == "", F.lit("blank"))
        .when(width != 5, F.lit("bad_fields"))
        .when(~_values_ok(F.col("kind"), F.col("fields")), F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    return body.select(
        "file_path", "line_no", "landed_at", "kind", "text", "fields", status.alias("status")
    )


def file_verdicts(status: DataFrame) -> DataFrame:
    """One row per file: kind, arrival, line counts, whether it loads (with
    the reason when it does not), and the month range of its ok sales lines.
    One aggregation pass; it combines partially, so a very large file is
    counted by many tasks."""
    s = F.col("status")
    ok_month = F.when(
        (s == "ok") & (F.col("kind") == SALES.name), typed_columns(SALES, F.col("fields"))[0]
    )
    per_file = status.groupBy("file_path", "kind").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(s.isin(*DATA_STATUSES)).alias("data_lines"),
        F.count_if(s.isin(*BAD_STATUSES)).alias("bad_lines"),
        F.max(F.when(s == "header_ok", 1).otherwise(0)).alias("has_ok_header"),
        F.min(ok_month).alias("first_month"),
        F.max(ok_month).alias("last_month"),
    )
    header_fine = F.col("has_ok_header") == 1
    return per_file.select(
        "file_path", "kind", "landed_at", "lines", "data_lines", "bad_lines",
        (header_fine & (F.col("bad_lines") == 0)).alias("accepted"),
        F.when(~header_fine, F.lit("bad_header"))
        .when(F.col("bad_lines") > 0, F.lit("bad_lines"))
        .alias("reason"),
        "first_month", "last_month",
    )


def typed_columns(kind: FileKind, fields: Column) -> list[Column]:
    """The kind's typed columns from a line's fields; an empty field is NULL."""
    out = []
    for i, (name, t) in enumerate(zip(kind.columns, kind.types)):
        v = F.try_element_at(fields, F.lit(i + 1))
        # try_ forms: a filter on these columns may be evaluated before the
        # line's status check, and must not fail on text that check rejects.
        if t == "date":
            typed = F.try_to_date(v, "yyyy-MM-dd")
        elif t == "string":
            typed = v
        else:
            typed = v.try_cast(t)
        out.append(F.when(v == "", F.lit(None).cast(t)).otherwise(typed).alias(name))
    return out


@dataclass
class LoadResult:
    """Rows of accepted files, and the rejected files with their reason."""

    rows: DataFrame
    rejected: DataFrame


def load_from_status(status: DataFrame, kind: FileKind) -> LoadResult:
    """Typed rows (with file_path, line_no and landed_at) of accepted files
    of one kind, and the rejected files, from ``line_status`` output.

    ``status`` is read twice (per-file verdicts, then the rows of accepted
    files); callers that load at scale materialise it first, so lines are
    split only once.
    """
    mine = status.where(F.col("kind") == kind.name)
    verdicts = file_verdicts(mine)
    accepted = verdicts.where(F.col("accepted")).select("file_path")
    good = mine.where(F.col("status") == "ok").join(accepted, "file_path", "left_semi")
    rows = good.select("file_path", "line_no", "landed_at", *typed_columns(kind, F.col("fields")))
    rejected = verdicts.where(~F.col("accepted")).select(
        "file_path", "landed_at", "lines", "bad_lines", "reason"
    )
    return LoadResult(rows, rejected)


def load_files(lines: DataFrame, kind: FileKind) -> LoadResult:
    """Parse landed files of one kind: typed rows of accepted files, and the
    rejected files."""
    return load_from_status(line_status(lines.where(file_kind("file_path") == kind.name)), kind)


def scan_fields(lines: DataFrame) -> DataFrame:
    """Every data line split into header-named fields: one row per field with
    its 1-based position, the header name at that position (NULL past the
    header's end) and the value, untrimmed.  Empty lines are skipped."""
    prep = prepared(lines, all_returns=False)
    head = headers(prep).select("file_path", "header_fields")
    body = prep.where((F.col("line_no") != 1) & (F.col("text") != "")).join(head, "file_path", "left")
    exploded = body.select(
        "file_path", "line_no", "header_fields", F.posexplode("fields").alias("pos", "value")
    )
    return exploded.select(
        "file_path",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("field_no"),
        F.get(F.col("header_fields"), F.col("pos")).alias("name"),
        "value",
    )


def manifest(lines: DataFrame) -> DataFrame:
    """One row per landed file: kind, arrival, line counts, whether it loads,
    and for an accepted sales file the first and last month of its ok lines."""
    verdicts = file_verdicts(line_status(lines))
    accepted_sales = F.col("accepted") & (F.col("kind") == SALES.name)
    return verdicts.select(
        "file_path", "kind", "landed_at",
        F.col("lines").cast("bigint"), F.col("data_lines").cast("bigint"), F.col("bad_lines").cast("bigint"),
        "accepted",
        F.when(accepted_sales, F.col("first_month")).alias("first_month"),
        F.when(accepted_sales, F.col("last_month")).alias("last_month"),
    )


def schema_rows(lines: DataFrame, kind: FileKind, files: list[str] | None = None) -> DataFrame:
    """Column positions, names and types of one kind, read off the headers of
    the listed files (default: every file of the kind whose header matches).

    Names are the header's, lower-cased, with ``long`` read as ``lon``; the
    types are the kind's declared types, so the result does not depend on
    which files are listed or in what order.
    """
    chosen = lines.where((F.col("line_no") == 1) & (file_kind("file_path") == kind.name))
    if files is not None:
        chosen = chosen.where(F.col("file_path").isin(list(files)))
    head = headers(prepared(chosen)).where(F.col("header_ok"))
    declared = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("name"), F.lit(t).alias("type"))
            for i, (c, t) in enumerate(zip(kind.columns, kind.types))
        ]
    )
    return (
        head.select(F.explode(declared).alias("c"))
        .select("c.position", "c.name", "c.type")
        .distinct()
        .orderBy("position")
    )
