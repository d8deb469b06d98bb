"""Exact duplicates by progressive refinement.

Texts can only be equal if they have the same length and the same first
characters.  Both are cheap to compare, so only texts that agree in both with
another one are hashed in full.  They are hashed where they are read: which
lengths and beginnings repeat is known to every task from a bit table of fixed
size, where a wrong hit merely costs one more hash.  No text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import saved, text_of

PREFIX_CHARACTERS = 128
#: Bits of the table of repeated beginnings: at most 2**19 rows of 64 bits each.
TABLE_BITS = 1 << 25


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carried: tuple[str, ...] = ()
) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, and the row's own ``carried`` columns.

    Rows with equal texts form a group, and the largest id of a group stays.  A
    null text equals the empty one.  Null ids lose to any other; rows that repeat
    both id and text are kept or dropped together.
    """
    own = F.struct(*carried) if carried else F.lit(None)
    rows = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"), own.alias("own"))
    head = F.xxhash64(F.octet_length("text"), F.substring("text", 1, PREFIX_CHARACTERS))
    place = F.pmod("head", F.lit(TABLE_BITS))
    word, bit = (place / 64).cast("int"), F.expr("shiftleft(1L, cast(pmod(head, 64) as int))")

    heads = rows.select(head.alias("head")).groupBy("head").count().where("count > 1")
    table = saved(heads.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")))
    headed = rows.withColumn("head", head).withColumn("word", word).withColumn("bit", bit)
    repeats = F.col("bits").bitwiseAND(F.col("bit")) != 0
    hashed = headed.join(F.broadcast(table), "word", "left").select("doc_id", "own", F.when(repeats, F.sha2("text", 256)).alias("content"))
    hashed = saved(hashed)

    compared = hashed.where("content is not null")
    groups = compared.groupBy("content").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    compared = compared.join(groups, "content").select("doc_id", "own", "keep_id", "group_size")
    alone = hashed.where("content is null").select(
        "doc_id", "own", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return compared.unionByName(alone).select("doc_id", "keep_id", "group_size", kept, *(F.col("own")[c].alias(c) for c in carried))
