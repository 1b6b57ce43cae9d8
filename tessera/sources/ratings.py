"""Rating lines of the form ``user::movie::rating::epoch_seconds``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.delimited import Parsed, strip_one_cr

MAX_ID = 2**31 - 1
MIN_RATING = 0.5
MAX_RATING = 5.0


def _line_pattern(sep: str) -> str:
    """One anchored pattern for a whole valid-looking line; groups are the four fields.

    A single regular expression both checks the shape and extracts the
    fields, so the line is scanned a few times rather than split and
    re-split for every field test (the optimiser copies field expressions
    into pushed-down filters).
    """
    s = re.escape(sep)
    return rf"^([0-9]+){s}([0-9]+){s}([0-9]+(?:\.[0-9]+)?){s}(-?[0-9]+)\r?\z"


def _stage_rating_lines(lines: DataFrame, line_col: str, sep: str) -> DataFrame:
    rx = _line_pattern(sep)
    line = F.col(line_col)
    user = F.regexp_extract(line, rx, 1).try_cast("bigint")
    movie = F.regexp_extract(line, rx, 2).try_cast("bigint")
    rating = F.regexp_extract(line, rx, 3).try_cast("double")
    ts = F.regexp_extract(line, rx, 4).try_cast("bigint")
    ok = (line.rlike(rx)
          & user.between(1, MAX_ID) & movie.between(1, MAX_ID)
          & rating.between(MIN_RATING, MAX_RATING) & ts.isNotNull())
    return lines.select(
        F.col(line_col).alias("raw"), strip_one_cr(line).alias("clean"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
        user.cast("int").alias("user_id"), movie.cast("int").alias("movie_id"),
        rating.cast("float").alias("rating"), ts.alias("ts"))


def parse_rating_lines(lines: DataFrame, line_col: str = "line", sep: str = "::") -> Parsed:
    """Parse rating lines; exact repeated lines count once.

    Valid lines split into exactly four fields with no trimming: ids are
    integers in 1..2^31-1, the rating a decimal in 0.5..5.0 and the timestamp
    an integer. One trailing carriage return is ignored, also when deciding
    whether two lines repeat. Rejects keep the raw line text.

    Equal lines have equal fields, so repeats are found by line and fields
    together. As a plain ``distinct``, Spark leaves this step and its shuffle
    out where an aggregate such as ``latest_rating_per_pair`` ignores repeats.
    """
    staged = _stage_rating_lines(lines, line_col, sep)
    rows = (staged.where("ok").select("clean", "user_id", "movie_id", "rating", "ts").distinct()
            .drop("clean"))
    rejects = staged.where(~F.col("ok")).select(F.col("raw").alias("line"))
    return Parsed(rows, rejects)


def rating_line_counts(lines: DataFrame, line_col: str = "line", sep: str = "::") -> DataFrame:
    """One row: lines read, distinct valid lines, repeated valid lines, invalid lines.

    Pre-aggregates by line text (partial aggregation absorbs hot lines), then
    folds the per-line counts in a second, tiny aggregation.
    """
    staged = _stage_rating_lines(lines, line_col, sep)
    per_line = staged.groupBy("clean", "ok").agg(F.count(F.lit(1)).alias("n"))
    return per_line.agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count_if(F.col("ok")).cast("bigint").alias("valid"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("n") - 1)), F.lit(0)).cast("bigint").alias("repeated"),
        F.coalesce(F.sum(F.when(~F.col("ok"), F.col("n"))), F.lit(0)).cast("bigint").alias("invalid"),
    )


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Keep one rating per (user, movie): the latest ``ts``, ties to the higher rating.

    A hash aggregate with map-side partial aggregation, so a hot movie does
    not concentrate raw rows in one task.
    """
    best = F.max(F.struct("ts", "rating")).alias("best")
    return (ratings.groupBy("user_id", "movie_id").agg(best)
            .select("user_id", "movie_id", F.col("best.rating").alias("rating"),
                    F.col("best.ts").alias("ts")))
