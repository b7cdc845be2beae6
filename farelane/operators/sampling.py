"""Exact-size seeded samples drawn by a hash of each row's key.

A row's draw is the MD5 of ``'<seed>|key...'``, so the sample does not depend
on partitioning, row order or the engine.  Large samples keep the rows whose
distributed rank is within ``n`` instead of sorting everything in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions import md5_key
from farelane.operators.ranking import number_rows

CAP_ROWS = 1_000_000
CAP_SEED = 42


def cap_rows(
    df: DataFrame,
    key: Sequence[str],
    tie_order: Sequence[str] = (),
    n: int = CAP_ROWS,
    seed: int = CAP_SEED,
) -> DataFrame:
    """Return ``df`` whole if it has at most ``n`` rows, else the ``n`` rows with the smallest hash.

    Rows sharing a hash are taken in ``tie_order`` at the cut.
    """
    if df.count() <= n:
        return df
    hashed = df.withColumn("_h", md5_key(seed, *key))
    ranked = number_rows(hashed, ["_h", *tie_order], name="_r")
    return ranked.where(F.col("_r") <= n).drop("_h", "_r")
