"""Uploaded CSV files stored as one row per line (``upload_id, line_no, file_name, line``).

Every file has its own header, so the files cannot share one reader schema. Instead each line is
split with a quote-aware regular expression on the JVM, the header row of every file is joined
back to its data lines (one row per file, so the join side stays small per file), and the rules
below run as column expressions. Lines that fail validation go to a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.sources.roles import time_index, value_index

# a comma and the field after it; a quoted part may hold commas and, if never closed, ends with the line
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'
# tokens that stand for a missing value (compared trimmed and lower-cased)
MISSING_TOKENS = ["", "n/a", "nan", "-", "?", "null"]
# yyyy-MM-dd, optionally followed by HH:mm:ss after a space or a T
STAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?$"

# digits with an optional sign, decimal point and exponent; no type suffix, no word for infinity
NUMBER_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(line, r"^\x{FEFF}", ""), "\r+$", "")


def unquote(field: Column) -> Column:
    """Trim; a field wrapped in double quotes loses them and ``""`` inside becomes ``"``."""
    t = F.trim(field)
    quoted = F.startswith(t, F.lit('"')) & F.endswith(t, F.lit('"')) & (F.length(t) >= 2)
    body = F.regexp_replace(F.regexp_extract(t, '^"(.*)"$', 1), '""', '"')
    return F.when(quoted, body).otherwise(t)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, split on commas outside double quotes, trimmed and unquoted."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1), unquote)


def parse_stamp(text: Column) -> Column:
    """yyyy-MM-dd[( |T)HH:mm:ss] as TIMESTAMP_NTZ; NULL when the text or the date is invalid."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, STAMP_PATTERN, i)

    ok = F.regexp_like(text, F.lit(STAMP_PATTERN))
    hms = [F.when(F.length(part(i)) > 0, part(i).cast("int")).otherwise(F.lit(0)) for i in (4, 5, 6)]
    stamp = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), hms[0], hms[1], hms[2].cast("decimal(8,6)")
    )
    return F.when(ok, stamp)


def parse_number(text: Column) -> Column:
    """A number with thousands separators removed; NULL when it is not one."""
    plain = F.trim(F.regexp_replace(text, ",", ""))
    return F.when(plain.rlike(NUMBER_PATTERN), plain.try_cast("double"))


def split_uploads(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, data lines). Headers: ``upload_id, names``; data: ``upload_id, line_no, file_name, fields, blank``."""
    cleaned = lines.select("upload_id", "line_no", "file_name", clean_line(F.col("line")).alias("line"))
    headers = cleaned.filter(F.col("line_no") == 0).select(
        "upload_id", F.transform(split_fields(F.col("line")), lambda c: F.lower(c)).alias("names")
    )
    data = cleaned.filter(F.col("line_no") > 0).select(
        "upload_id", "line_no", "file_name",
        split_fields(F.col("line")).alias("fields"),
        (F.trim(F.col("line")) == "").alias("blank"),
    )
    return headers, data


def parse_uploaded_series(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(series, quarantine) from uploaded lines.

    series: ``upload_id, line_no, ts, t, y, time_column, value_column``, one row per valid data
    line; quarantine: ``upload_id, line_no, file_name, reason`` for every other data line.
    """
    headers, data = split_uploads(lines)
    ti = time_index(F.col("names"))
    headers = headers.withColumn("_ti", ti).withColumn("_vi", value_index(F.col("names"), F.col("_ti")))
    headers = headers.select(
        "upload_id", F.size("names").alias("_nf"), "_ti", "_vi",
        F.element_at("names", F.col("_ti")).alias("time_column"),
        F.element_at("names", F.col("_vi")).alias("value_column"),
    )
    j = data.join(headers, "upload_id", "left")
    time_text = F.try_element_at(F.col("fields"), F.col("_ti"))
    value_text = F.try_element_at(F.col("fields"), F.col("_vi"))
    ts = parse_stamp(time_text)
    missing = F.lower(value_text).isin(*MISSING_TOKENS)
    y = F.when(missing, F.lit(None).cast("double")).otherwise(parse_number(value_text))
    reason = (
        F.when(F.col("_nf").isNull(), F.lit("no header"))
        .when(F.col("blank"), F.lit("blank line"))
        .when(F.size("fields") != F.col("_nf"), F.lit("field count"))
        .when(ts.isNull(), F.lit("invalid time"))
        .when(F.col("_vi").isNull(), F.lit("no value column"))
        .when(~missing & y.isNull(), F.lit("invalid value"))
    )
    checked = j.select("upload_id", "line_no", "file_name", "time_column", "value_column",
                       ts.alias("ts"), y.alias("y"), reason.alias("reason"))
    quarantine = checked.filter(F.col("reason").isNotNull()).select("upload_id", "line_no", "file_name", "reason")
    good = checked.filter(F.col("reason").isNull())
    w = Window.partitionBy("upload_id").orderBy("ts", "line_no")
    series = good.select(
        "upload_id", F.col("line_no").cast("int"), "ts",
        (F.row_number().over(w) - 1).cast("bigint").alias("t"),
        "y", "time_column", "value_column",
    )
    return series, quarantine


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Per file and column: ``upload_id, col, name, type`` with type ``double``, ``timestamp`` or
    ``string``: the narrowest type every non-missing value of the column parses as. A column without
    any value is ``string``."""
    headers, data = split_uploads(lines)
    cells = data.filter(~F.col("blank")).select("upload_id", F.posexplode("fields").alias("col", "text"))
    present = ~F.lower(F.col("text")).isin(*MISSING_TOKENS)
    kinds = cells.groupBy("upload_id", "col").agg(
        F.bool_and(~present | parse_number(F.col("text")).isNotNull()).alias("_num"),
        F.bool_and(~present | parse_stamp(F.col("text")).isNotNull()).alias("_ts"),
        F.bool_or(present).alias("_any"),
    )
    names = headers.select("upload_id", F.posexplode("names").alias("col", "name"))
    typed = names.join(kinds, ["upload_id", "col"], "left")
    kind = F.when(~F.col("_any"), F.lit("string")).when(F.col("_ts"), F.lit("timestamp")).when(F.col("_num"), F.lit("double")).otherwise(F.lit("string"))
    return typed.select("upload_id", F.col("col").cast("int"), "name", kind.alias("type"))


def unique_name(name: Column, col: Column) -> Column:
    """Header name usable as a map key: blank names become ``column_<i>``; repeats get ``_<i>``."""
    base = F.when(name == "", F.concat(F.lit("column_"), col.cast("string"))).otherwise(name)
    first = F.min(col).over(Window.partitionBy("upload_id", name))
    return F.when(col != first, F.concat(base, F.lit("_"), col.cast("string"))).otherwise(base)


def read_uploaded_csv(lines: DataFrame) -> DataFrame:
    """Every uploaded file as named, typed columns: one row per data line.

    ``ts`` is the parsed time column; the other columns are in ``numbers`` (doubles), ``stamps`` (time
    stamps) and ``texts`` (strings), keyed by the header name. A line that does not fit its header has
    a ``problem`` ('no header', 'blank line' or 'field count') and its ``fields`` as they stand instead.
    """
    headers, data = split_uploads(lines)
    types = infer_column_types(lines).withColumn("name", unique_name(F.col("name"), F.col("col")))
    schema = types.groupBy("upload_id").agg(
        F.sort_array(F.collect_list(F.struct("col", "name", "type"))).alias("cols")
    )
    hdr = headers.select("upload_id", F.size("names").alias("_nf"), time_index(F.col("names")).alias("_ti"))
    j = data.join(hdr.join(schema, "upload_id"), "upload_id", "left")
    problem = (F.when(F.col("_nf").isNull(), F.lit("no header")).when(F.col("blank"), F.lit("blank line"))
               .when(F.size("fields") != F.col("_nf"), F.lit("field count")))
    j = j.withColumn("problem", problem)
    fits = F.col("problem").isNull()
    pairs = F.arrays_zip(F.col("cols"), F.col("fields"))

    def columns_of(kind: str, value) -> Column:
        chosen = F.filter(pairs, lambda p: (p["cols"]["type"] == kind) & ((F.lit(kind) != "timestamp") | (p["cols"]["col"] + 1 != F.coalesce("_ti", F.lit(0)))))
        return F.when(fits, F.map_from_entries(F.transform(chosen, lambda p: F.struct(p["cols"]["name"], value(p["fields"])))))

    known = lambda text: ~F.lower(text).isin(*MISSING_TOKENS)
    return j.select(
        "upload_id", "file_name", F.col("line_no").cast("int"),
        F.try_element_at(F.col("cols"), F.col("_ti"))["name"].alias("time_column"),
        F.when(fits, parse_stamp(F.try_element_at(F.col("fields"), F.col("_ti")))).alias("ts"),
        columns_of("double", lambda text: F.when(known(text), parse_number(text))).alias("numbers"),
        columns_of("timestamp", lambda text: F.when(known(text), parse_stamp(text))).alias("stamps"),
        columns_of("string", lambda text: text).alias("texts"),
        "problem", F.when(~fits, F.col("fields")).alias("fields"),
    )
