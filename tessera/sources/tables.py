"""Loading the named Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_text_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read text files as one string column, splitting only at ``\\n``.

    Splitting only at line feeds keeps a trailing carriage return on the
    line, so parsers can treat it explicitly.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", column)
