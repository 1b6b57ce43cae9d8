"""Delimited text: header CSV readers, the semicolon bank format and its export.

Parsers return two DataFrames, the parsed rows and the rejected raw lines, so
bad input is kept for inspection instead of failing the job or vanishing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numeric import INTEGER_PATTERN, integer_or_null


class Parsed(NamedTuple):
    """Rows that parsed and raw lines that did not."""

    rows: DataFrame
    rejects: DataFrame


BANK_SCHEMA = T.StructType([
    T.StructField("age", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("marital", T.StringType()),
    T.StructField("education", T.StringType()),
    T.StructField("balance", T.IntegerType()),
])

# The quoted name of the first column on a bank header line.
BANK_HEADER_FIRST_FIELD = '"age"'


def strip_one_cr(c: Column) -> Column:
    """Remove a single trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, '"', "")


def parse_bank_lines(lines: DataFrame, line_col: str = "line") -> Parsed:
    """Parse ``;``-separated bank lines into age, job, marital, education, balance.

    Header lines (first field exactly ``"age"``) are dropped. A line is valid
    when it has at least six fields and fields 0 and 5, unquoted, are decimal
    integers. Text fields keep their case and inner spaces. Every valid line
    is a customer: repeated lines have no key that marks them as copies.
    """
    fields = F.split(strip_one_cr(F.col(line_col)), ";", -1)
    staged = lines.select(
        F.col(line_col).alias("raw"),
        fields.alias("f"),
    ).where(F.coalesce(F.get(F.col("f"), 0) != F.lit(BANK_HEADER_FIRST_FIELD), F.lit(True)))
    age = integer_or_null(_unquote(F.get(F.col("f"), 0)), INTEGER_PATTERN)
    balance = integer_or_null(_unquote(F.get(F.col("f"), 5)), INTEGER_PATTERN)
    typed = staged.select(
        "raw",
        F.when(F.size("f") >= 6, age).alias("age"),
        _unquote(F.get(F.col("f"), 1)).alias("job"),
        _unquote(F.get(F.col("f"), 2)).alias("marital"),
        _unquote(F.get(F.col("f"), 3)).alias("education"),
        F.when(F.size("f") >= 6, balance).alias("balance"),
    )
    ok = F.col("age").isNotNull() & F.col("balance").isNotNull()
    rows = typed.where(ok).select(*BANK_SCHEMA.fieldNames())
    rejects = typed.where(~ok).select(F.col("raw").alias("line"))
    return Parsed(rows, rejects)


def write_delimited(df: DataFrame, path: str, sep: str = ";", mode: str = "error") -> None:
    """Write ``df`` as headerless ``sep``-separated text, values exactly as they are.

    Leading and trailing spaces are kept (Spark trims them by default on
    write) and empty strings are written quoted so they read back as ``''``.
    """
    (df.write.mode(mode)
       .option("sep", sep)
       .option("header", "false")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("quote", '"')
       .option("escape", '"')
       .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ";") -> DataFrame:
    """Read headerless ``sep``-separated files with an explicit schema."""
    return (spark.read
            .option("sep", sep)
            .option("header", "false")
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .schema(schema)
            .csv(path))


# Stands for "no value" when reading quoted CSV, so that an empty unquoted field
# reads as null while an empty quoted field reads as ''.
_NULL_MARK = "\u0000"
MALFORMED = "_malformed"


def _quoted_csv(spark: SparkSession) -> DataFrameReader:
    """Reader of CSV with a header, values as they are; quoted fields may span lines and double their quotes."""
    return (spark.read
            .option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", "true")
            .option("nullValue", _NULL_MARK)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false"))


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header line; every column stays the text that stands in the file."""
    return _quoted_csv(spark).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header line; column types are found from all values."""
    return _quoted_csv(spark).option("inferSchema", "true").csv(path)


def read_csv_quoted(spark: SparkSession, path: str,
                    columns: list[str] | None = None) -> DataFrame:
    """Quoted CSV with a header where a doubled quote is a literal quote.

    Fields may span lines. Every column is read as text; an empty unquoted
    field is null and an empty quoted field is the empty string. With given
    ``columns``, a row that has more or fewer fields keeps its raw text in a
    further column, ``MALFORMED``.
    """
    reader = _quoted_csv(spark)
    if columns:
        # Rows can only be found malformed while all their fields are read.
        reader = (reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in [*columns, MALFORMED]]))
                  .option("columnNameOfCorruptRecord", MALFORMED).option("columnPruning", "false"))
    return reader.csv(path)


REVIEW_COLUMNS = ["review_id", "name", "review", "rating"]


def parse_review_csv(raw: DataFrame) -> Parsed:
    """Type review rows read as text: ``review_id`` bigint, ``rating`` int.

    A row with too many or too few fields, or whose rating (or id) is present
    but not an integer, is rejected and kept with its raw text.
    """
    rid = integer_or_null(F.col("review_id"), INTEGER_PATTERN, "bigint")
    rating = integer_or_null(F.col("rating"), INTEGER_PATTERN, "int")
    if MALFORMED not in raw.columns:
        raw = raw.withColumn(MALFORMED, F.lit(None).cast("string"))
    typed = raw.select(
        "*",
        rid.alias("_rid"),
        rating.alias("_rating"),
    )
    ok = (F.col(MALFORMED).isNull() & F.col("_rid").isNotNull()
          & (F.col("rating").isNull() | F.col("_rating").isNotNull()))
    rows = typed.where(ok).select(
        F.col("_rid").alias("review_id"), "name", "review", F.col("_rating").alias("rating"))
    rejects = typed.where(~ok).select(*REVIEW_COLUMNS, MALFORMED)
    return Parsed(rows, rejects)
