"""Meter readings: parse payloads, sum per location and five-second batch, upsert a keyed table.

A payload is ``location,index,value``. Batches are ``received_at`` floored to
five-second intervals of epoch time, so the result does not depend on how
the stream happens to be cut into micro-batches:

* each micro-batch is summed per location and batch, then merged with the
  stored row of its location: a newer batch replaces it, the same batch adds
  to it, an older one changes nothing. Only a location's last batch matters,
  so messages may come any time late and no stream state is kept;
* a micro-batch is always merged with the table as it was before that
  micro-batch, so one replayed after a restart gives the same rows again.

Tables are kept in buckets of locations, of which a micro-batch rewrites only
those that it touches (``keyed_table``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.numeric import decimal_or_null, integer_or_null
from tessera.streaming.keyed_table import KeyedTable, replace_rows

BATCH_SECONDS = 5
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])
TABLE_SCHEMA = "location string, usage double, last_batch timestamp"
TEXT_SCHEMA = "location string, usage string, last_batch timestamp"
SUMS_SCHEMA = "location string, batch_start timestamp, usage double"
PEAK_SCHEMA = "location string, peak_usage double, peak_batch timestamp"
TOTALS_SCHEMA = "location string, readings bigint, usage double"
# A version folder: v=<batch id>.<attempt>; each write attempt gets its own folder.


# --- parsing ------------------------------------------------------------------------

def parse_payload(payload: str | Column = "payload") -> dict[str, Column]:
    """Columns location, reading_index, value and valid for a payload column."""
    p = F.col(payload) if isinstance(payload, str) else payload
    f = F.split(p, ",", -1)
    value = decimal_or_null(F.get(f, 2))
    valid = F.coalesce((F.size(f) >= 3) & (F.get(f, 0) != "") & value.isNotNull(), F.lit(False))
    return {
        "location": F.when(valid, F.get(f, 0)),
        "reading_index": integer_or_null(F.trim(F.get(f, 1)), r"^[+-]?[0-9]+\z", "int"),
        "value": F.when(valid, value),
        "valid": valid,
    }


def parse_readings(messages: DataFrame) -> DataFrame:
    """Every message with its parsed fields and a validity flag."""
    cols = parse_payload("payload")
    return messages.select("*", *[c.alias(n) for n, c in cols.items()])


def batch_start(ts: str | Column = "received_at", seconds: int = BATCH_SECONDS) -> Column:
    """The start of the fixed epoch interval of ``seconds`` holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


# --- batch forms --------------------------------------------------------------------

def batch_sums(messages: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """(batch_start, location, readings, usage) over valid messages; nothing carries over."""
    valid = parse_readings(messages).where("valid")
    return valid.groupBy(batch_start("received_at", seconds).alias("batch_start"), "location").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"), F.sum("value").alias("usage"))


def stored_usage(stored: DataFrame) -> DataFrame:
    """The keyed table as stored before the stream: usage text as a number (null if not one)."""
    return stored.select("location", decimal_or_null("usage").alias("usage"),
                         F.lit(None).cast("timestamp").alias("last_batch"))


def last_batches(sums: DataFrame) -> DataFrame:
    """Per location its latest batch and that batch's sum."""
    return (sums.groupBy("location").agg(F.max(F.struct("batch_start", "usage")).alias("_l"))
            .select("location", F.col("_l.usage").alias("_u"), F.col("_l.batch_start").alias("_b")))


def merged_row(usage: Column, last_batch: Column) -> list[Column]:
    """Usage and batch after new messages (``_u, _b``) meet a stored row."""
    newer = F.col("_b").isNotNull() & (last_batch.isNull() | (F.col("_b") > last_batch))
    return [F.when(newer, F.col("_u")).when(F.col("_b") == last_batch, usage + F.col("_u")).otherwise(usage).alias("usage"),
            F.when(newer, F.col("_b")).otherwise(last_batch).alias("last_batch")]


def apply_batches(table: DataFrame, sums: DataFrame) -> DataFrame:
    """Merge sums of new messages (batch_start, location, usage) into the keyed table.

    Works for one micro-batch or for the whole history at once.
    """
    joined = table.join(last_batches(sums), "location", "full_outer")
    return joined.select("location", *merged_row(F.col("usage"), F.col("last_batch")))


def final_usage(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """The table an upsert stream over ``messages`` leaves behind, computed in one batch job."""
    return apply_batches(stored_usage(stored), batch_sums(messages))


def usage_snapshot(table: DataFrame, locations: DataFrame) -> DataFrame:
    """Current usage for requested locations (exact match); unknown ones give null."""
    return locations.select("location").join(table.select("location", "usage"), "location", "left")


def peak_usage(sums: DataFrame) -> DataFrame:
    """(location, peak_usage, peak_batch): each location's largest batch sum and when it was.

    ``sums`` may hold several partial sums of a batch. Of sums within a
    relative 1e-9 of the largest, the earliest batch is named.
    """
    whole = sums.groupBy("location", "batch_start").agg(F.sum("usage").alias("usage"))
    best = whole.groupBy("location").agg(F.max("usage").alias("peak_usage"))
    near = F.col("usage") >= F.col("peak_usage") - F.abs("peak_usage") * 1e-9
    return (whole.join(best, "location").where(near)
            .groupBy("location", "peak_usage").agg(F.min("batch_start").alias("peak_batch")))


# --- keyed tables -----------------------------------------------------------------------

def read_keyed_table(spark: SparkSession, table_path: str, schema: str = TABLE_SCHEMA) -> DataFrame:
    """The current rows of a table that a stream keeps."""
    return KeyedTable(table_path, schema).read(spark)


def initialise_table(stored: DataFrame, table_path: str) -> None:
    """Write the stored usage as the version before all batches, unless some version already exists."""
    _initialise(KeyedTable(table_path, TABLE_SCHEMA), stored_usage(stored))


def initialise_store(stored: DataFrame, table_path: str) -> None:
    """As ``initialise_table``, but usage stays the text it is."""
    _initialise(KeyedTable(table_path, TEXT_SCHEMA), stored.select("location", "usage", F.lit(None).cast("timestamp").alias("last_batch")))


def _initialise(table: KeyedTable, rows: DataFrame) -> None:
    if not table.versions(rows.sparkSession):
        table.write(rows, -1, lambda _, new: new)


class UsageUpsert:
    """``foreachBatch`` writer: merge a micro-batch of messages into the keyed usage table."""

    def __init__(self, table_path: str):
        self.table = KeyedTable(table_path, TABLE_SCHEMA)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        self.table.write(batch_sums(messages), batch_id, apply_batches)


def usage_text(usage: Column) -> Column:
    """A sum as plain decimal text."""
    return F.coalesce(usage.try_cast("decimal(38,9)").cast("string"), usage.cast("string"))


def apply_batches_to_text(table: DataFrame, sums: DataFrame) -> DataFrame:
    """As ``apply_batches`` for a store that keeps usage as text; rows without new messages keep theirs."""
    joined = table.join(last_batches(sums), "location", "full_outer")
    usage, last_batch = merged_row(decimal_or_null("usage"), F.col("last_batch"))
    changed = F.col("_b").isNotNull() & (F.col("last_batch").isNull() | (F.col("_b") >= F.col("last_batch")))
    return joined.select("location", F.when(changed, usage_text(usage)).otherwise(F.col("usage")).alias("usage"), last_batch)


class TextStoreUpsert:
    """``foreachBatch`` writer: a local table in place of an external store that keeps usage as text."""

    def __init__(self, table_path: str):
        self.table = KeyedTable(table_path, TEXT_SCHEMA)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        self.table.write(batch_sums(messages), batch_id, apply_batches_to_text)


def add_sums(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sums per location and batch from two tables of them."""
    return (old.unionByName(new.select(*old.columns)).groupBy("location", "batch_start").agg(F.sum("usage").alias("usage"))
            .select(*old.columns))


class PeakUpsert:
    """``foreachBatch`` writer: keep each location's highest batch sum in a keyed table.

    A late message may raise or lower any earlier batch, so the sums of every
    micro-batch are kept, a row per location and batch. Only those of the
    micro-batch's own locations are read, and only their peaks written.
    """

    def __init__(self, sums_path: str, table_path: str):
        self.sums = KeyedTable(sums_path, SUMS_SCHEMA)
        self.table = KeyedTable(table_path, PEAK_SCHEMA)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        sums = batch_sums(messages).select("location", "batch_start", "usage").persist()
        try:
            self.sums.write(sums, batch_id, add_sums, append=True)
            kept = self.sums.read(messages.sparkSession, batch_id + 1, self.sums.buckets_of(sums))
            self.table.write(peak_usage(kept.join(sums.select("location").distinct(), "location", "left_semi")), batch_id,
                             replace_rows("location"))
        finally:
            sums.unpersist()


def add_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sum all number columns of two tables per location."""
    numbers = [c for c in old.columns if c != "location"]
    return old.unionByName(new).groupBy("location").agg(*[F.sum(c).alias(c) for c in numbers])


class TotalsUpsert:
    """``foreachBatch`` writer: add a micro-batch's number of valid messages and their usage to each location's totals."""

    def __init__(self, table_path: str):
        self.table = KeyedTable(table_path, TOTALS_SCHEMA)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        valid = parse_readings(messages).where("valid")
        totals = valid.groupBy("location").agg(F.count(F.lit(1)).alias("readings"), F.sum("value").alias("usage"))
        self.table.write(totals, batch_id, add_totals)


def metered_totals(stream: DataFrame, root: str, available_now: bool = True) -> Callable[[], DataFrame]:
    """Keep each location's consumption, where a reading counts once even if its sender repeats it.

    Readings that agree in key and payload are one; the stream remembers all
    of them, so it does not matter how far apart they arrive. One table counts
    every valid message and one each reading once. Returns a function that
    waits for the streams and reads ``location, readings, repeats, usage``.
    """
    spark = stream.sparkSession
    once = stream.dropDuplicates(["msg_key", "payload"])
    queries = [start_upsert(s, f"{root}/{name}", f"{root}/checkpoint-{name}", available_now, sink=TotalsUpsert(f"{root}/{name}"))
               for name, s in (("readings", once), ("messages", stream))]

    def totals() -> DataFrame:
        for q in queries:
            q.awaitTermination()
        every = read_keyed_table(spark, f"{root}/messages", TOTALS_SCHEMA).select("location", F.col("readings").alias("_all"))
        return read_keyed_table(spark, f"{root}/readings", TOTALS_SCHEMA).join(every, "location").select(
            "location", "readings", (F.col("_all") - F.col("readings")).alias("repeats"), "usage")

    return totals


STORE_SCHEMA = TABLE_SCHEMA + ", batch_id bigint, usage_before double, last_batch_before timestamp"


class KeyedStoreUpsert:
    """``foreachBatch`` writer for a keyed store where writing a row replaces the row
    with the same key (a wide-column store keyed by location, for example).

    Rows carry the micro-batch that wrote them and the values from before it,
    so a replayed micro-batch starts from the same values and writes the same
    rows. ``read_current`` returns the store and ``write_rows`` writes to it,
    both with the columns of ``STORE_SCHEMA``.
    """

    def __init__(self, read_current: Callable[[SparkSession], DataFrame],
                 write_rows: Callable[[DataFrame], None]):
        self.read_current = read_current
        self.write_rows = write_rows

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        replayed = F.col("batch_id") == batch_id
        stored = self.read_current(messages.sparkSession).select(
            "location", F.when(replayed, F.col("usage_before")).otherwise(F.col("usage")).alias("usage_before"),
            F.when(replayed, F.col("last_batch_before")).otherwise(F.col("last_batch")).alias("last_batch_before"))
        joined = last_batches(batch_sums(messages)).join(stored, "location", "left")
        self.write_rows(joined.select(
            "location", *merged_row(F.col("usage_before"), F.col("last_batch_before")),
            F.lit(batch_id).cast("bigint").alias("batch_id"), "usage_before", "last_batch_before"))

    @classmethod
    def cassandra(cls, keyspace: str, table: str) -> KeyedStoreUpsert:
        """Writer for a Cassandra table keyed by location (needs the Cassandra connector)."""
        fmt = "org.apache.spark.sql.cassandra"

        def read(spark: SparkSession) -> DataFrame:
            return spark.read.format(fmt).options(keyspace=keyspace, table=table).load()

        def write(rows: DataFrame) -> None:
            rows.write.format(fmt).options(keyspace=keyspace, table=table).mode("append").save()

        return cls(read, write)


# --- streaming job ---------------------------------------------------------------------

def message_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages as a stream of Parquet files with the message schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payload lines from text files as a stream; receipt time is the file's arrival time.

    Each new file is a delivery: its modification time stands for when the
    messages were received, so batches follow file arrival.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(folder)
    return raw.select(F.col("value").alias("payload"),
                      F.col("_metadata.file_modification_time").alias("received_at"),
                      F.lit(None).cast("int").alias("topic_partition"),
                      F.lit(None).cast("bigint").alias("topic_offset"))


def kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Messages from a Kafka topic (needs the Kafka connector on the classpath).

    Only the value is kept as the payload; the record timestamp is the time
    of receipt.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).load())
    return raw.select(F.col("value").cast("string").alias("payload"),
                      F.col("timestamp").alias("received_at"),
                      F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("topic_offset"))


def start_upsert(stream: DataFrame, table_path: str | None, checkpoint: str, available_now: bool = True,
                 interval: str = "5 seconds", sink: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the usage upsert; ``available_now`` processes what exists and stops.

    ``sink`` receives each micro-batch of messages; by default their sums go
    to the keyed table at ``table_path``.
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(sink or UsageUpsert(table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_quarantine(stream: DataFrame, path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append invalid messages, with their raw payload, to a quarantine table."""
    bad = parse_readings(stream).where(~F.col("valid")).select(
        "topic_partition", "topic_offset", "received_at", "payload")
    writer = bad.writeStream.outputMode("append").format("parquet").option("path", path) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def publish(messages: DataFrame) -> DataFrame:
    """Each payload unchanged under a fresh random version-4 UUID key."""
    return messages.select(F.expr("uuid()").alias("key"), F.col("payload").alias("value"))


def write_messages(published: DataFrame, target: str, fmt: str = "parquet", topic: str | None = None,
                   servers: str | None = None) -> None:
    """Write published messages to a folder, or to a Kafka topic when ``fmt='kafka'``."""
    if fmt == "kafka":
        (published.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    else:
        published.write.mode("error").format(fmt).save(target)
