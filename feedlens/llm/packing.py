"""Packing documents into training sequences of fixed length.

Documents arrive one after the other.  Each goes into the open sequence that it
fills best.  The open sequences stand in a bit set by their free space, so
finding that one takes a shift.  Their number is fixed: when a document fits in
none and all are in use, the fullest one is closed to open another.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import saved, slices, text_of
from feedlens.llm.encoding import ENCODED_BYTES, encoder, share_tokenizer

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 1024
#: Tokens that one task packs; it leaves at most a few of its sequences part full.
GROUP_TOKENS = 1 << 26


class BestFitPacker:
    """Places lengths into sequences of ``capacity``, at most ``open_limit`` of them open at a time."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, open_limit: int = OPEN_SEQUENCES):
        self.capacity, self.open_limit = capacity, open_limit
        self.free_bits = 0  # bit f: some open sequence has f places left
        self.by_free: dict[int, list[int]] = defaultdict(list)
        self.open = self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a document of ``length`` tokens (1 to capacity) and its offset there."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.open_limit:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)  # closes the fullest
            free, sequence = self.capacity, self.sequences
            self.sequences += 1
        if free > length:
            self.by_free[free - length].append(sequence)
            self.free_bits |= 1 << (free - length)
            self.open += 1
        return sequence, self.capacity - free

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        sequence = same.pop()
        if not same:
            self.free_bits ^= 1 << free
        self.open -= 1
        return sequence


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_token: int,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each text, append ``end_token``, and cut what exceeds ``capacity`` tokens.

    One row per piece: doc_id, piece (from 0), start (the document's tokens before
    it), length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    A null text is one piece with the end token; repeated rows each give theirs.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_token], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared)
        for batch in slices(batches, "text", ENCODED_BYTES):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), own.encode(batch.column("text").to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_limit: int = OPEN_SEQUENCES, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity`` tokens.

    Offsets leave no gap within a sequence.  Tasks pack about ``group_tokens``
    tokens each, so a larger input means more tasks, not larger ones.
    ``pieces`` is computed once.
    """
    pieces = saved(pieces)
    total = pieces.agg(F.sum("length")).first()[0] or 0
    names = pieces.columns
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base = BestFitPacker(capacity, open_limit), TaskContext.get().partitionId() << 36
        for batch in batches:
            placed = [packer.place(length) for length in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                [*names, "sequence_id", "offset"],
            )

    order = F.xxhash64(*names)
    return (
        pieces.repartition(-(-total // group_tokens) or 1, order)
        .sortWithinPartitions(order, *names)  # the same order, and so the same sequences, when a task runs again
        .mapInArrow(packed, f"{schema}, sequence_id long, offset long")
    )
