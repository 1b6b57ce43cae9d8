"""Meter-reading jobs over the received messages and the stored usage table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import DECIMAL, decimal_or_null
from tessera.session import scratch_path
from tessera.sources.tables import read_table, table_path
from tessera.streaming import readings as rd

UNKNOWN_LOCATION = "Atlantis Quay"

_DEC = DECIMAL
_PARSED = rf"""(
  SELECT *, coalesce(len(f) >= 3 AND f[1] <> '' AND val IS NOT NULL, false) AS v
  FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(f[3]), '{_DEC}')
                   AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS val
    FROM (SELECT *, string_split(payload, ',') AS f FROM reading_messages) a
  ) b
)"""

# Every message split into typed fields and a validity flag (DuckDB dialect).
READINGS_PARSE_VALIDATION_SQL = f"""
SELECT topic_partition, topic_offset, CASE WHEN v THEN f[1] END AS location,
       CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS INTEGER) END
         AS reading_index,
       CASE WHEN v THEN val END AS value, v AS valid
FROM {_PARSED} p
"""

# Invalid messages with their raw payload (receipt time as UTC wall time).
READINGS_REJECTED_MESSAGES_SQL = f"""
SELECT topic_partition, topic_offset, received_at AT TIME ZONE 'UTC' AS received_at, payload
FROM {_PARSED} p WHERE NOT v
"""

# Sums per five-second batch and location.
READINGS_BATCH_SUMS_SQL = f"""
SELECT make_timestamp(CAST(epoch_us(received_at) - (epoch_us(received_at) % 5000000) AS BIGINT))
         AS batch_start,
       f[1] AS location, CAST(count(*) AS BIGINT) AS readings, sum(val) AS usage
FROM {_PARSED} p WHERE v GROUP BY 1, 2
"""

# The keyed usage table after all batches.
READINGS_STREAM_UPSERT_SQL = f"""
WITH s AS ({READINGS_BATCH_SUMS_SQL}),
l AS (SELECT location, arg_max(usage, batch_start) AS usage, max(batch_start) AS last_batch
      FROM s GROUP BY location),
p AS (SELECT location, CASE WHEN regexp_full_match(trim(usage), '{_DEC}')
                            THEN TRY_CAST(trim(usage) AS DOUBLE) END AS usage FROM power_usage)
SELECT coalesce(l.location, p.location) AS location,
       CASE WHEN l.location IS NOT NULL THEN l.usage ELSE p.usage END AS usage, l.last_batch
FROM l FULL OUTER JOIN p ON l.location = p.location
"""

# Each location's largest batch sum, and the earliest batch that reaches it.
READINGS_PEAK_USAGE_SQL = f"""
WITH s AS ({READINGS_BATCH_SUMS_SQL}), m AS (SELECT location, max(usage) AS peak_usage FROM s GROUP BY location)
SELECT location, peak_usage, min(batch_start) AS peak_batch
FROM s JOIN m USING (location) WHERE usage >= peak_usage - abs(peak_usage) * 1e-9 GROUP BY 1, 2
"""

# Readings per location, those with the same key and payload counted once.
READINGS_METERED_TOTALS_SQL = f"""
SELECT location, CAST(count(*) AS BIGINT) AS readings, CAST(sum(n) - count(*) AS BIGINT) AS repeats, sum(val) AS usage
FROM (SELECT f[1] AS location, val, count(*) AS n FROM {_PARSED} p WHERE v GROUP BY msg_key, payload, f[1], val) r
GROUP BY location
"""

# Usage of every table location plus one unknown location.
USAGE_SNAPSHOT_SQL = f"""
WITH t AS ({READINGS_STREAM_UPSERT_SQL}),
k AS (SELECT location FROM t UNION SELECT '{UNKNOWN_LOCATION}')
SELECT k.location, t.usage FROM k LEFT JOIN t ON k.location = t.location
"""


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reading_messages")


def readings_parse_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message split into typed fields with a validity flag."""
    parsed = rd.parse_readings(_messages(spark, base_dir))
    return parsed.select("topic_partition", "topic_offset", "location", "reading_index", "value", "valid")


def rejected_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid messages with their raw payload, for the quarantine table."""
    parsed = rd.parse_readings(_messages(spark, base_dir))
    return parsed.where(~F.col("valid")).select("topic_partition", "topic_offset", "received_at", "payload")


def readings_batch_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings summed per five-second batch and location."""
    return rd.batch_sums(_messages(spark, base_dir))


def _message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = table_path(base_dir, "reading_messages").rsplit("/", 1)[0]
    return rd.message_stream(spark, folder, file_glob="reading_messages.parquet")


def readings_peak_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's highest five-second usage, kept by a stream over every received message."""
    root = scratch_path(spark, "peak-usage")
    sink = rd.PeakUpsert(f"{root}/sums", f"{root}/peaks")
    rd.start_upsert(_message_stream(spark, base_dir), None, f"{root}/checkpoint", sink=sink).awaitTermination()
    return rd.read_keyed_table(spark, f"{root}/peaks", schema=rd.PEAK_SCHEMA)


def readings_metered_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's total consumption from the message stream, readings that were sent again counted once."""
    return rd.metered_totals(_message_stream(spark, base_dir), scratch_path(spark, "metered-totals"))()


def readings_keyed_store_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """A keyed store of usage texts after streaming every message into it: (location, usage, amount)."""
    root = scratch_path(spark, "usage-store")
    rd.initialise_store(read_table(spark, base_dir, "power_usage"), f"{root}/store")
    rd.start_upsert(_message_stream(spark, base_dir), None, f"{root}/checkpoint",
                    sink=rd.TextStoreUpsert(f"{root}/store")).awaitTermination()
    store = rd.read_keyed_table(spark, f"{root}/store", rd.TEXT_SCHEMA)
    return store.select("location", "usage", decimal_or_null("usage").alias("amount"))


def run_usage_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> str:
    """Stream the message table into a fresh keyed usage table; returns the table path."""
    root = work_dir or scratch_path(spark, "usage-stream")
    table = f"{root}/table"
    rd.initialise_table(read_table(spark, base_dir, "power_usage"), table)
    stream = _message_stream(spark, base_dir)
    upsert = rd.start_upsert(stream, table, f"{root}/checkpoint-upsert")
    quarantine = rd.start_quarantine(stream, f"{root}/quarantine", f"{root}/checkpoint-quarantine")
    upsert.awaitTermination()
    quarantine.awaitTermination()
    return table


def readings_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed usage table after streaming every received message through the upsert."""
    return rd.read_keyed_table(spark, run_usage_stream(spark, base_dir))


def current_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final usage table, computed as one batch job (same result as the stream)."""
    return rd.final_usage(_messages(spark, base_dir), read_table(spark, base_dir, "power_usage"))


def usage_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage of every table location plus an unknown one (null)."""
    table = current_usage(spark, base_dir)
    extra = spark.createDataFrame([(UNKNOWN_LOCATION,)], "location string")
    wanted = table.select("location").unionByName(extra).distinct()
    return rd.usage_snapshot(table, wanted)


def readings_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each received payload under a fresh random UUID key."""
    return rd.publish(_messages(spark, base_dir))
