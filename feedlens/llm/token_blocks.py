"""Token ids in compressed block files: patched frame of reference.

A dataset holds documents in ascending id order, each with an end token.  It is
a Parquet table with one row per block; a block holds whole documents, so any
task can read any block by itself:

====================  ===========================================================
part, block           place in the order: parts follow each other, and blocks within a part
start                 tokens of the part before this block
doc_ids, lengths      the block's documents and their numbers of tokens
base, width           smallest id of the block; bits of each packed difference to it
packed                the differences' low ``width`` bits, eight values in ``width`` bytes
exception_at          places of the differences that need more bits (unsigned 32-bit)
exceptions            their full values (unsigned 32-bit)
====================  ===========================================================

``width`` is what the differences at a chosen percentile need, so a few large ids
don't widen the block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.common import slices, text_of
from feedlens.llm.encoding import ENCODED_BYTES, encoder, share_tokenizer

#: A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 16_384
#: Share of the differences that must fit into the packed width.
PERCENTILE = 0.95

BLOCK_SCHEMA = (
    "part int, block int, start long, doc_ids array<long>, lengths array<int>,"
    " base long, width int, packed binary, exception_at binary, exceptions binary"
)


def pack(values: np.ndarray, percentile: float = PERCENTILE) -> tuple[int, int, bytes, bytes, bytes]:
    """Compress unsigned 32-bit ids into (base, width, packed, exception_at, exceptions)."""
    if not len(values):
        return 0, 0, b"", b"", b""
    base = int(values.min())
    rest = (values - np.uint32(base)).astype(np.uint64)
    fitting = max(math.ceil(percentile * len(rest)), 1) - 1
    width = int(np.partition(rest, fitting)[fitting]).bit_length()
    outliers = np.flatnonzero(rest >> np.uint64(width))
    low = np.zeros(-(-len(rest) // 8) * 8, np.uint64)
    low[: len(rest)] = rest & np.uint64((1 << width) - 1)
    out = np.zeros((len(low) // 8, width), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        moved = low[lane::8] << np.uint64(shift)
        for k in range(-(-(shift + width) // 8)):
            out[:, byte + k] |= (moved >> np.uint64(8 * k)).astype(np.uint8)
    return base, width, out.tobytes(), outliers.astype("<u4").tobytes(), rest[outliers].astype("<u4").tobytes()


def unpack(count: int, base: int, width: int, packed: bytes, exception_at: bytes, exceptions: bytes) -> np.ndarray:
    """The ``count`` ids that :func:`pack` compressed."""
    groups = np.frombuffer(packed, np.uint8).reshape(-(-count // 8), width)
    out = np.zeros(len(groups) * 8, np.uint64)
    for lane in range(8 if width else 0):
        byte, shift = divmod(lane * width, 8)
        value = np.zeros(len(groups), np.uint64)
        for k in range(-(-(shift + width) // 8)):
            value |= groups[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[lane::8] = (value >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    out[np.frombuffer(exception_at, "<u4")] = np.frombuffer(exceptions, "<u4")
    return (out[:count] + np.uint64(base)).astype("<u4")


def write_token_blocks(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_token: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode each text, append ``end_token`` and write the blocks to the new dataset ``path``.

    A null text holds just the end token.  Rows that repeat an id stand side by
    side, null ids come first.  A task holds one block of ids at a time.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_token], "<u4").tobytes()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = encoder(shared), TaskContext.get().partitionId()
        start, block, size = 0, 0, 0
        held: list[tuple[int | None, bytes]] = []

        def closed() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(ids for _, ids in held), "<u4")
            row = [part, block, start, [i for i, _ in held], [len(ids) // 4 for _, ids in held], *pack(values)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCK_ARROW)], schema=BLOCK_ARROW)

        for batch in slices(batches, "text", ENCODED_BYTES):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), own.encode(batch.column("text").to_pylist())):
                held.append((doc_id, ids + end))
                size += len(ids) // 4 + 1
                if size >= BLOCK_TOKENS:
                    yield closed()
                    start, block, size = start + size, block + 1, 0
                    held.clear()
        if held:
            yield closed()

    (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(blocks, BLOCK_SCHEMA)
        .write.parquet(path)
    )


BLOCK_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("base", pa.int64()),
        ("width", pa.int32()),
        ("packed", pa.binary()),
        ("exception_at", pa.binary()),
        ("exceptions", pa.binary()),
    ]
)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The dataset's blocks with ``start`` counted from the dataset's first token."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)")).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def document_digests(blocks: DataFrame) -> DataFrame:
    """Unpack blocks: per document its first token's place, its number of tokens and their CRC-32."""

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(sum(row["lengths"]), *(row[c] for c in ("base", "width", "packed", "exception_at", "exceptions")))
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(starts + row["start"], pa.int64()),
                        "n_tokens": pa.array(row["lengths"], pa.int64()),
                        "ids_crc32": pa.array(crcs, pa.int64()),
                    }
                )

    return blocks.mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
