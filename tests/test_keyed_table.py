"""The bucketed table that streams update in part."""

from __future__ import annotations

import os

import pytest

from tessera.streaming import keyed_table
from tessera.streaming.keyed_table import KeyedTable, replace_rows

SCHEMA = "location string, n bigint"


@pytest.fixture
def table(tmp_path):
    return KeyedTable(str(tmp_path / "t"), SCHEMA, buckets=8)


def _rows(spark, **values):
    return spark.createDataFrame(list(values.items()), SCHEMA)


def _content(spark, table, **kw):
    return {r.location: r.n for r in table.read(spark, **kw).collect()}


def test_only_touched_buckets_are_rewritten(spark, table):
    replace = replace_rows("location")
    assert _content(spark, table) == {}
    start = {f"k{i}": i for i in range(40)}
    table.write(_rows(spark, **start), 0, replace)
    before = table.folders(spark)
    change = _rows(spark, k1=-1, new=5)
    table.write(change, 1, replace)
    after, touched = table.folders(spark), table.buckets_of(change)
    assert 1 <= len(touched) <= 2 and {b for b in after if after[b] != before.get(b)} == set(touched)
    assert _content(spark, table) == start | {"k1": -1, "new": 5} and _content(spark, table, before=1) == start
    table.write(_rows(spark), 2, replace)
    assert table.versions(spark) == [0, 1]


def test_a_batch_delivered_again_changes_nothing(spark, table):
    def add(old, new):
        return old.unionByName(new).groupBy("location").sum("n").toDF("location", "n")

    table.write(_rows(spark, a=1, b=2), 0, add)
    for _ in range(3):
        table.write(_rows(spark, a=10), 1, add)
        assert _content(spark, table) == {"a": 11, "b": 2}
    again = KeyedTable(table.path, SCHEMA, buckets=8)  # as after a restart
    again.write(_rows(spark, a=10), 1, add)
    again.write(_rows(spark, b=1), 2, add)
    assert _content(spark, again) == {"a": 11, "b": 3}


def test_appended_rows_are_compacted_and_old_files_removed(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 3)
    merged = []

    def add(old, new):
        merged.append(old.count())
        return old.unionByName(new)

    for i in range(8):
        table.write(_rows(spark, a=i), i, add, append=True)
    assert merged == [0, 0, 0, 3, 0, 0, 6, 0]
    assert sorted(r.n for r in table.read(spark).collect()) == list(range(8))
    folders = {f for fs in table.folders(spark).values() for f in fs}
    on_disk = [d for d, _, files in os.walk(f"{table.path}/data") if any(f.endswith(".parquet") for f in files)]
    assert len(folders) == 2 and len(on_disk) <= 4 and len(table.versions(spark)) == 2
