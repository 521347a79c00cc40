"""Previews and repeatable exact-size samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows (all rows when there are fewer); the limit is the feature."""
    return df.limit(n)


def sample_n(df: DataFrame, n: int, key: Sequence[str], seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, repeatable for a seed.

    Each row gets a pseudo-random rank from a hash of the seed and its key;
    the ``n`` smallest ranks are kept.  Spark plans this as
    ``TakeOrderedAndProject``: every task keeps its own ``n`` best rows and
    only those reach the final merge, so no data is gathered in one place.
    ``key`` must identify rows (ties fall back to the key itself).
    """
    rank = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return df.orderBy(rank, *[F.col(k) for k in key]).limit(n)
