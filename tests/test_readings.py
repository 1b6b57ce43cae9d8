"""Meter readings: parsing, batch sums, the upsert stream and its batch equivalent."""

from collections import Counter

import pytest

from tessera.plans import readings as pr
from tessera.streaming import readings as rd
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (pr.readings_parse_validation, pr.READINGS_PARSE_VALIDATION_SQL),
    (pr.readings_batch_sums, pr.READINGS_BATCH_SUMS_SQL),
    (pr.current_usage, pr.READINGS_STREAM_UPSERT_SQL),
    (pr.usage_snapshot, pr.USAGE_SNAPSHOT_SQL),
    (pr.rejected_messages, pr.READINGS_REJECTED_MESSAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duckdb_rows(base, sql), rel=1e-9)


def test_payload_rules(spark):
    # Made-up payloads for the test.
    rows = ["A,1,10", "A,2,", "A,3,abc", "", ",1,5", " a b ,4, 7.5 ", "B,x,-3", "C,1,2,extra", "D,1"]
    df = spark.createDataFrame([(p,) for p in rows], "payload string")
    got = [tuple(r) for r in rd.parse_readings(df).select("location", "reading_index", "value", "valid").collect()]
    assert got == [("A", 1, 10.0, True), (None, 2, None, False), (None, 3, None, False),
                   (None, None, None, False), (None, 1, None, False), (" a b ", 4, 7.5, True),
                   ("B", None, -3.0, True), ("C", 1, 2.0, True), (None, 1, None, False)]


def test_stream_equals_batch(spark, sf_dir, tmp_path):
    table = pr.run_usage_stream(spark, sf_dir, str(tmp_path / "run"))
    streamed = rd.read_keyed_table(spark, table)
    assert_same_rows(streamed, [tuple(r) for r in pr.current_usage(spark, sf_dir).collect()], rel=1e-9)
    quarantined = spark.read.parquet(str(tmp_path / "run" / "quarantine")).count()
    assert quarantined == pr.rejected_messages(spark, sf_dir).count()


def test_upsert_keeps_latest_batch(spark):
    from datetime import datetime

    table = spark.createDataFrame([("A", 5.0, None), ("B", 1.0, datetime(2026, 3, 1, 0, 0, 10))],
                                  rd.TABLE_SCHEMA)
    sums = spark.createDataFrame(
        [(datetime(2026, 3, 1, 0, 0, 5), "B", 9.0), (datetime(2026, 3, 1, 0, 0, 0), "C", 2.0),
         (datetime(2026, 3, 1, 0, 0, 5), "C", 3.0)],
        "batch_start timestamp, location string, usage double")
    got = {r.location: (r.usage, r.last_batch) for r in rd.apply_batches(table, sums).collect()}
    assert got["A"] == (5.0, None)
    assert got["B"] == (1.0, datetime(2026, 3, 1, 0, 0, 10))
    assert got["C"] == (3.0, datetime(2026, 3, 1, 0, 0, 5))


def test_publish_keys(spark, odd_dir):
    import re

    rows = pr.readings_publish(spark, odd_dir).collect()
    payloads = [r.payload for r in spark.read.parquet(f"{odd_dir}/reading_messages.parquet").collect()]
    assert Counter(r.value for r in rows) == Counter(payloads)
    pat = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pat.match(r.key) for r in rows) and len({r.key for r in rows}) == len(rows)


def test_window_split_across_micro_batches(spark, tmp_path):
    """Messages minutes out of order over several micro-batches, the last one delivered twice."""
    from datetime import datetime, timedelta

    t0 = datetime(2026, 3, 1, 0, 0, 0)

    def msg(i, payload, seconds):
        return (f"k{i}", payload, 0, i, t0 + timedelta(seconds=seconds))

    # Made-up meter messages: location A's window [0, 5) is split over all three files.
    files = [
        [msg(0, "A,1,10", 0.5), msg(1, "B,1,7", 1.0), msg(2, "A,2,5", 2.0)],
        [msg(3, "A,3,1", 4.0), msg(4, "B,2,3", 6.0), msg(5, "bad", 6.5)],
        [msg(6, "A,4,100", 3.0), msg(7, "B,3,1", 900.0)],
        [msg(8, "C,1,2", 12.0), msg(9, "B,4,50", 6.0), msg(10, "A,5,1", 1.0)],
    ]
    stored = spark.createDataFrame([("A", "9"), ("Z", "n/a")], "location string, usage string")
    table = str(tmp_path / "table")
    rd.initialise_table(stored, table)
    all_msgs = spark.createDataFrame([r for f in files for r in f], rd.MESSAGE_SCHEMA)
    staged = tmp_path / "flat"
    # Each file is added and processed before the next, so each is its own micro-batch.
    for rows in files:
        spark.createDataFrame(rows, rd.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(staged))
        q = rd.start_upsert(rd.message_stream(spark, str(staged)), table, str(tmp_path / "ckpt"))
        q.awaitTermination()
    # As after a crash between writing the table and committing the batch.
    for name in ("3", ".3.crc"):
        (tmp_path / "ckpt" / "commits" / name).unlink()
    rd.start_upsert(rd.message_stream(spark, str(staged)), table, str(tmp_path / "ckpt")).awaitTermination()
    got = {r.location: (r.usage, r.last_batch) for r in rd.read_keyed_table(spark, table).collect()}
    want = {r.location: (r.usage, r.last_batch) for r in rd.final_usage(all_msgs, stored).collect()}
    assert got == want
    assert got["A"] == (117.0, t0)
    assert got["B"] == (1.0, t0 + timedelta(seconds=900))
    assert got["C"] == (2.0, t0 + timedelta(seconds=10))
    assert got["Z"] == (None, None)


def test_text_stream_batches_by_file_arrival(spark, tmp_path):
    import os
    from datetime import datetime

    folder = tmp_path / "in"
    folder.mkdir()
    # Made-up payloads in one delivered file.
    (folder / "a.txt").write_text("A,1,10\nA,2,5\nbad\n")
    stamp = 1_772_323_200  # 2026-03-01 00:00:00 UTC
    os.utime(folder / "a.txt", (stamp, stamp))
    table = str(tmp_path / "table")
    rd.initialise_table(spark.createDataFrame([], "location string, usage string"), table)
    rd.start_upsert(rd.text_stream(spark, str(folder)), table, str(tmp_path / "ckpt")).awaitTermination()
    rows = [tuple(r) for r in rd.read_keyed_table(spark, table).collect()]
    assert len(rows) == 1 and rows[0][0] == "A" and rows[0][1] == 15.0
    assert rows[0][2] == datetime.fromtimestamp(stamp)


def test_keyed_store_writer_keeps_newest_batch(spark, sf_dir, tmp_path):
    """The keyed-store writer, run against a stand-in store kept in memory for the test."""
    store = {}

    def read_current(session):
        return session.createDataFrame(list(store.values()), rd.STORE_SCHEMA)

    def write_rows(df):
        store.update({r.location: tuple(r) for r in df.collect()})

    for r in rd.stored_usage(spark.read.parquet(f"{sf_dir}/power_usage.parquet")).collect():
        store[r.location] = (*r, None, None, None)
    messages = spark.read.parquet(f"{sf_dir}/reading_messages.parquet")
    sink = rd.KeyedStoreUpsert(read_current, write_rows)
    # Three deliveries that cut through batches and times; the second comes twice.
    for batch_id, part in [(0, 0), (1, 1), (1, 1), (2, 2)]:
        sink(messages.where(f"pmod(hash(msg_key, topic_offset), 3) = {part}"), batch_id)
    want = {r.location: (r.usage, r.last_batch) for r in pr.current_usage(spark, sf_dir).collect()}
    assert store.keys() == want.keys()
    for k, (u, b) in want.items():
        assert store[k][2] == b
        assert (u is None and store[k][1] is None) or abs(store[k][1] - u) < 1e-9


def test_peaks_follow_late_and_replayed_messages(spark, tmp_path):
    from datetime import datetime

    def at(second):
        return datetime(2026, 3, 1, 0, 0, second)

    def deliver(batch_id, *messages):  # made-up payloads
        rows = spark.createDataFrame([(p, at(s)) for p, s in messages], "payload string, received_at timestamp")
        sink(rows, batch_id)
        table = rd.read_keyed_table(spark, str(tmp_path / "peaks"), rd.PEAK_SCHEMA)
        return {r.location: (r.peak_usage, r.peak_batch) for r in table.collect()}

    sink = rd.PeakUpsert(str(tmp_path / "sums"), str(tmp_path / "peaks"))
    assert deliver(0, ("A,1,5", 1), ("A,2,9", 6), ("B,1,-3", 1), ("B,2,x", 6)) == {"A": (9.0, at(5)), "B": (-3.0, at(0))}
    late = [("A,3,-7", 7), ("B,3,4", 20)]
    want = {"A": (5.0, at(0)), "B": (4.0, at(20))}
    assert deliver(1, *late) == want
    assert deliver(1, *late) == want
    assert deliver(2, ("A,4,0", 31)) == want


def test_peak_stream_matches_sql(spark, odd_dir):
    assert_same_rows(pr.readings_peak_usage(spark, odd_dir), duckdb_rows(odd_dir, pr.READINGS_PEAK_USAGE_SQL), rel=1e-9)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_metered_totals_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(pr.readings_metered_totals(spark, base), duckdb_rows(base, pr.READINGS_METERED_TOTALS_SQL), rel=1e-9)


def test_text_store_keeps_untouched_texts(spark, sf_dir):
    stored = {r.location: r.usage for r in spark.read.parquet(f"{sf_dir}/power_usage.parquet").collect()}
    want = {r.location: r for r in pr.current_usage(spark, sf_dir).collect()}
    got = {r.location: r for r in pr.readings_keyed_store_sink(spark, sf_dir).collect()}
    assert got.keys() == want.keys()
    for location, row in got.items():
        if want[location].last_batch is None:
            assert row.usage == stored[location]
        assert row.amount == want[location].usage or abs(row.amount - want[location].usage) < 1e-6
        assert row.amount is None or float(row.usage) == row.amount


def test_sums_as_text(spark):
    rows = spark.createDataFrame([(1.5,), (12345678.25,), (-3.0,), (1e35,)], "usage double")
    assert [r[0] for r in rows.select(rd.usage_text(rows.usage)).collect()] == ["1.500000000", "12345678.250000000", "-3.000000000", "1.0E35"]
