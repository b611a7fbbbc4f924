"""Fixed-width observation files: lines to typed observations and readings.

The input is a DataFrame ``(file_name string, value string)`` with one row per
text line, as ``read_observation_files`` gives for files on storage.  All
parsing is one projection of built-in expressions, so Spark prunes the fields a
job does not use and evaluates the rest inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.functions import text as T
from spells.functions.layout import FULL_LINE_LENGTH, OBSERVATION_LAYOUT, READING_FIELDS, Field, field_by_name


def read_observation_files(spark: SparkSession, paths: str | list[str], first_field_only: bool = False) -> DataFrame:
    """Lines of text files (a file, folder or glob) as ``(file_name, value)``.

    ``first_field_only`` keeps the text before the first comma, for exports that
    append comma-separated extras to each fixed-width line.
    """
    lines = spark.read.text(paths, lineSep="\n").select(F.col("_metadata.file_name").alias("file_name"), "value")
    if first_field_only:
        lines = lines.withColumn("value", F.substring_index("value", ",", 1))
    return lines


def is_header(value: Column) -> Column:
    """A header line starts with '#'."""
    return value.startswith("#")


def is_blank(value: Column) -> Column:
    """A line that is empty once padding is trimmed."""
    return ~value.rlike(f"[^{T.PADDING}]")


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines (starting with '#') and lines that are empty after trimming."""
    v = F.col("value")
    return lines.where(~is_header(v) & ~is_blank(v))


def field_text(name: str, layout: tuple[Field, ...] = OBSERVATION_LAYOUT) -> Column:
    """The trimmed text of a layout field (empty when the line ends before it)."""
    return T.strip_padding(T.cut(F.col("value"), field_by_name(name, layout)))


def field_value(f: Field, keep_nan: bool, line: str = "value") -> Column:
    """The typed value of a layout field of column ``line``; NaN stays NaN only when ``keep_nan``."""
    text = T.cut(F.col(line), f)
    if f.kind == "double":
        return T.parse_decimal(text, keep_nan=keep_nan)
    text = T.strip_padding(text)
    if f.kind == "timestamp":
        return T.parse_timestamp(text)
    return T.blank_to_null(text)


def typed_fields(lines: DataFrame, keep: list[str], layout: tuple[Field, ...] = OBSERVATION_LAYOUT) -> DataFrame:
    """The columns ``keep`` and every field of a layout with its type; NaN stays NaN.

    Finding a character means walking through the line, so the part with the
    numbers is turned into one byte per character first.  Where it holds
    nothing but digits, signs, points and padding, as in nearly every line, no
    number needs a check of its own.
    """
    numbers = [f for f in layout if f.kind == "double"]
    if not numbers:
        return lines.select(*keep, *[field_value(f, True).alias(f.name) for f in layout])
    start = min(f.start for f in numbers)
    texts = [f for f in layout if f.kind != "double"]
    split = lines.select(*keep, *[F.col("value").alias("_line")] * bool(texts), F.substr("value", F.lit(start + 1)).alias("_rest"))
    judged = split.withColumn("_plain", ~F.col("_rest").rlike(T.NOT_PLAIN_PATTERN))
    one_byte = F.when(F.col("_plain"), F.col("_rest")).otherwise(F.regexp_replace("_rest", r"[^\x00-\x7F]", "?"))
    cut = (judged.withColumn("_rest", one_byte.cast("binary"))
           .select(*keep, *["_line"] * bool(texts), "_plain",
                   *[F.trim(T.cut(F.col("_rest"), f, start).cast("string")).alias(f"_{f.name}") for f in numbers]))
    return cut.select(*keep, *[
        (T.parse_checked_decimal(F.col(f"_{f.name}"), F.col("_plain")) if f.kind == "double"
         else field_value(f, True, "_line")).alias(f.name) for f in layout])


def parse_observations(lines: DataFrame, layout: tuple[Field, ...] = OBSERVATION_LAYOUT) -> DataFrame:
    """Every data line with a valid timestamp as its typed fields plus ``file_name``.

    Blank or absent numbers are null, malformed numbers are null and NaN stays
    NaN.  Lines with an invalid timestamp are left out; ``bad_lines`` lists them.
    """
    parsed = typed_fields(data_lines(lines), ["file_name"], layout)
    return parsed.where(F.col(layout[0].name).isNotNull())


def line_problem(layout: tuple[Field, ...] = OBSERVATION_LAYOUT) -> Column:
    """The first problem of a data line, or null for a clean line.

    In order: 'bad_timestamp' (not a valid yyyy-MM-dd HH:mm:ss), 'short_line'
    (under the full length once one trailing carriage return is removed) and
    'bad_number' (a non-blank numeric field that is neither a decimal nor NaN).
    """
    v = F.col("value")
    ts_field = layout[0]
    bad_ts = T.parse_timestamp(T.strip_padding(T.cut(v, ts_field))).isNull()
    short = F.length(v) - v.endswith("\r").cast("int") < F.lit(FULL_LINE_LENGTH)
    bad_number = F.lit(False)
    for f in layout:
        if f.kind == "double":
            bad_number = bad_number | ~T.cut(v, f).rlike(T.NUMERIC_FIELD_PATTERN)
    return (F.when(bad_ts, F.lit("bad_timestamp"))
            .when(short, F.lit("short_line"))
            .when(bad_number, F.lit("bad_number")))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not parse cleanly, unchanged, with the first reason."""
    return (data_lines(lines)
            .select("file_name", "value", line_problem().alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines whose timestamp is invalid: the lines that parsing leaves out."""
    ts_field = OBSERVATION_LAYOUT[0]
    ts = T.parse_timestamp(T.strip_padding(T.cut(F.col("value"), ts_field)))
    return data_lines(lines).where(ts.isNull()).select("file_name", "value", F.lit("bad_timestamp").alias("reason"))


def readings(lines: DataFrame, keep_file: bool = False) -> DataFrame:
    """Readings ``(station, ts, temperature, min_temperature, max_temperature)`` of every valid line.

    NaN and malformed numbers are null; repeated lines stay repeated.
    """
    cols = []
    if keep_file:
        cols.append(F.col("file_name"))
    for out, src in READING_FIELDS.items():
        cols.append(field_value(field_by_name(src), keep_nan=False).alias(out))
    return data_lines(lines).select(*cols).where(F.col("ts").isNotNull())


def parse_readings(lines: DataFrame) -> DataFrame:
    """The three fields a heat-wave job needs: ``(date, location, max_temperature)``."""
    ts = field_value(field_by_name("dtg"), keep_nan=False)
    return (data_lines(lines)
            .select(ts.alias("dtg"),
                    field_value(field_by_name("location"), False).alias("location"),
                    field_value(field_by_name("tx_dryb_10"), False).alias("max_temperature"))
            .where(F.col("dtg").isNotNull())
            .select(F.to_date("dtg").alias("date"), "location", "max_temperature"))


def station_lines(lines: DataFrame, station: str) -> DataFrame:
    """Data lines of one station, compared exactly after trimming, with every dtg kept (null when invalid)."""
    return data_lines(lines).where(field_text("location") == F.lit(station))
