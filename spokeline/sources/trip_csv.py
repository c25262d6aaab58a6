"""Trip CSV loading from landed text lines, tolerant of null tokens and ragged rows.

Input is a table of lines ``(file_path, line_number, line)``. Files are
selected by a regular expression on the whole path; line 1 of each file is
its header and empty lines give no row. Each line is split by ``from_csv``
(commas, double-quote quoting, a doubled quote inside is one quote, fields
untrimmed), short rows padded with nulls and long rows cut, all in the JVM.
An empty field, ``NULL`` or ``null`` is null. Fields bind to the 16 trip
columns by position; a line where any non-null field fails its type is
rejected, and every line is either loaded or rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.functions.barriers import evaluated_once
from spokeline.schemas import RAW_TRIPS

DEFAULT_PATTERN = ".*csv"
NULL_TOKENS = ("", "NULL", "null")
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Whole numbers, optionally written as an integral decimal such as 1985.0.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0+)?$"
# Decimal numbers with a point, optionally with an exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_TEXT_SCHEMA = ", ".join(f"`{f.name}` string" for f in RAW_TRIPS.fields)


def select_files(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Lines of the files whose whole path matches ``pattern``."""
    return lines.where(F.col("file_path").rlike(f"^(?:{pattern})$"))


def data_lines(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Non-empty data lines (header line skipped) of the selected files."""
    return select_files(lines, pattern).where((F.col("line_number") > 1) & (F.col("line") != ""))


def _typed(text: Column, dtype: T.DataType) -> Column:
    """The field as its column type, or null when the text does not fit it."""
    if isinstance(dtype, T.LongType):
        whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
        return F.when(text.rlike(INTEGER_TEXT), whole.try_cast("bigint"))
    if isinstance(dtype, T.DoubleType):
        return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    if isinstance(dtype, T.TimestampNTZType):
        return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)).cast("timestamp_ntz")
    return text


def parse_lines(lines: DataFrame) -> DataFrame:
    """Each data line with its 16 typed fields and a ``_rejected`` flag."""
    fields = F.from_csv(F.col("line"), _TEXT_SCHEMA, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    split = evaluated_once(lines.select("file_path", "line_number", "line"), fields, "_f")
    texts = {f.name: F.when(~F.col(f"_f.{f.name}").isin(*NULL_TOKENS), F.col(f"_f.{f.name}"))
             for f in RAW_TRIPS.fields}
    typed = {name: _typed(t, RAW_TRIPS[name].dataType) for name, t in texts.items()}
    bad = F.lit(False)
    for name, t in texts.items():
        bad = bad | (t.isNotNull() & typed[name].isNull())
    return split.select("file_path", "line_number", "line",
                        *[typed[n].alias(n) for n in typed], bad.alias("_rejected"))


def load_trips(lines: DataFrame, pattern: str = DEFAULT_PATTERN, more_columns: tuple[str, ...] = ()) -> DataFrame:
    """Trip rows of every accepted line (repeated lines all stay), with columns of the line such as ``file_path`` if asked for."""
    parsed = parse_lines(data_lines(lines, pattern))
    return parsed.where(~F.col("_rejected")).select(*RAW_TRIPS.fieldNames(), *more_columns)


def rejected_lines(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The lines the load rejects, so nothing is lost silently."""
    parsed = parse_lines(data_lines(lines, pattern))
    return parsed.where(F.col("_rejected")).select("file_path", "line_number", "line")


def read_text_lines(spark: SparkSession, location: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Landed CSV files under ``location`` as (file_path, line) rows.

    For files in storage rather than a line table: the path pattern selects
    the files and header lines (the 16 column names) are dropped by content.
    Line numbers are not known here, so rejects are reported by file and text.
    """
    header = ",".join(RAW_TRIPS.fieldNames())
    text = (spark.read.option("recursiveFileLookup", "true").text(location)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")))
    return select_files(text, pattern).where((F.col("line") != "") & (F.col("line") != header))


def load_trip_files(spark: SparkSession, location: str, target: str,
                    pattern: str = DEFAULT_PATTERN) -> int:
    """Empty ``target`` and load the selected files into it; returns the loaded row count."""
    lines = read_text_lines(spark, location, pattern).withColumn("line_number", F.lit(2))
    rows = parse_lines(lines).where(~F.col("_rejected")).select(*RAW_TRIPS.fieldNames())
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).count()
