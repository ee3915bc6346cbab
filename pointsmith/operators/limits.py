"""Size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we broadcast; beyond it joins fall back to a shuffle.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` for a shuffle join.

    The count reads only the (small) side itself. Catalogs and settings are
    fixed-size, so this normally broadcasts; a catalog that grew past the
    limit is joined by shuffle instead of exhausting executor memory.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
