"""A bit filter of fixed size that tells tasks which 64-bit keys are worth passing on."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter's size (4 MiB), whatever the input's.
FILTER_BITS = 1 << 25


def shared_filter(keys: DataFrame, column: str) -> Broadcast:
    """The non-null keys of ``column`` as a filter for :func:`holds`, on all executors.

    Spark sets the bits; the driver only receives the finished filter.  The more
    keys, the more others pass too, so users must stay right with wrong hits.
    """
    place = F.pmod(F.col(column), F.lit(FILTER_BITS))
    words = (
        keys.where(F.col(column).isNotNull())
        .select((place / 64).cast("int").alias("word"), F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[np.asarray(words["word"])] = np.asarray(words["bits"])
    return keys.sparkSession.sparkContext.broadcast(bits)


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the signed 64-bit ``keys`` the filter lets through."""
    places = keys % FILTER_BITS
    return (bits[places >> 6] >> (places & 63) & 1).astype(bool)
