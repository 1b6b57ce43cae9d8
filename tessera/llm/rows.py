"""Running a Python row function over Arrow batches in bounded slices, and storing tables between steps."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.session import scratch_path

SLICE_ROWS = 512


def stored(df: DataFrame, label: str, **options: int) -> DataFrame:
    """``df`` written to a scratch table, with Parquet ``options``, and read again.

    It takes less space than a checkpoint, and its size is known to later joins.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def map_rows(df: DataFrame, make: Callable[[], Callable[..., list]], schema: str,
             slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Apply ``make()`` to each slice of at most ``slice_rows`` rows of ``df``.

    ``make`` runs once per task and returns a function of one list per input
    column that returns the output rows as tuples. Only one slice's values
    are Python objects at a time, so memory does not grow with the partition.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        convert = make()
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                rows = convert(*(c.to_pylist() for c in batch.slice(at, slice_rows).columns))
                columns = zip(*rows) if rows else [()] * len(arrow)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)
