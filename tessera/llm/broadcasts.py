"""Broadcasting a join side only after counting its rows and bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 << 20


def counted_side(df: DataFrame, most: int = BROADCAST_ROWS, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df``, materialised, with a broadcast hint if it has at most ``most`` rows and ``most_bytes`` as JSON.

    Larger ones are left to an ordinary shuffled join.
    """
    stored = cut_lineage(df)
    if stored.count() > most:
        return stored
    size = stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("bigint"))).first()[0]
    return F.broadcast(stored) if (size or 0) <= most_bytes else stored
