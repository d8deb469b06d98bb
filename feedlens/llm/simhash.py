"""Near duplicates by SimHash fingerprints, with pigeonring filtering.

Two fingerprints link when few of their 64 bits differ.  Lay t + 1 segments of
a fingerprint in a ring.  If two fingerprints differ in at most t bits, then
from some segment onwards every chain of l consecutive segments differs in at
most l * t / (t + 1) bits.  So the first segment of that chain is equal, the
first two differ in one bit at most, and so on.

Candidates therefore share a bucket: a first segment, and one half of the
segment after it.  Within a bucket the budgets of the longer chains discard most
pairs before all bits are compared.

Equal fingerprints are compared once.  A bucket yields the members of each
linked cluster tied to one of them, not all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import saved, slices, text_of
from feedlens.llm.components import component_roots

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Larger buckets are compared in pairs of blocks of this many fingerprints, by different tasks.
BLOCK_ROWS = 50_000


def fingerprint(data: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text: a bit is set if it is in over half of the shingles' hashes."""
    words = data.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    if len(words) <= width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str, text_column: str, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([fingerprint(x, width) for x in batch.column("text").to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, fingerprint long")


class Ring:
    """Segments of a fingerprint in a ring, and the budgets of their chains."""

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        self.segments = max_distance + 1
        self.edges = [64 * i // self.segments for i in range(self.segments + 1)]
        #: chains[i]: masks of the chains from segment i with their budgets.
        self.chains = [self._chains(i) for i in range(self.segments)]

    def _chains(self, first: int) -> list[tuple[np.uint64, int]]:
        mask, out = 0, []
        for length in range(1, self.segments + 1):
            k = (first + length - 1) % self.segments
            mask |= (1 << self.edges[k + 1]) - (1 << self.edges[k])
            out.append((np.uint64(mask), length * self.max_distance // self.segments))
        return out

    def buckets(self, fingerprint: Column) -> Column:
        """An array of (chain, half, bits) for each first segment and half of the next one."""

        def bits(low: int, high: int) -> Column:
            return F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))

        out = []
        for i in range(self.segments):
            k = (i + 1) % self.segments
            low, high = self.edges[k], self.edges[k + 1]
            middle = (low + high) // 2
            for half, (a, b) in enumerate(((low, middle), (middle, high))):
                first = F.shiftleft(bits(self.edges[i], self.edges[i + 1]), b - a)
                out.append(F.struct(F.lit(2 * i + half).alias("chain"), first.bitwiseOR(bits(a, b)).alias("bits")))
        return F.array(*out)

    def near(self, differences: np.ndarray, chain: int) -> np.ndarray:
        """Places of the XORed pairs that stay within every budget of the chain; the last one covers all bits."""
        left = np.arange(len(differences))
        for mask, budget in self.chains[chain][1:]:
            left = left[np.bitwise_count(differences[left] & mask) <= budget]
        return left

    def clusters(self, members: np.ndarray, chain: int) -> Iterator[tuple[np.ndarray, int]]:
        """Linked members of one bucket, each cluster's others with its first.

        Searches outwards and compares with members not reached so far only, so
        a dense cluster takes few comparisons.
        """
        unseen = members
        while len(unseen) > 1:
            first, unseen = unseen[0], unseen[1:]
            frontier, reached = [first], []
            while frontier and len(unseen):
                near = self.near(unseen ^ frontier.pop(), chain)
                if len(near):
                    found = unseen[near]
                    reached.append(found)
                    frontier.extend(found)
                    unseen = np.delete(unseen, near)
            if reached:
                yield np.concatenate(reached), first


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``max_distance`` bits of each other."""
    ring = Ring(max_distance)
    rows = distinct.select("fingerprint", F.inline(ring.buckets(F.col("fingerprint"))))
    # At most one row for every block_rows of the input, so it can be broadcast.
    large = rows.groupBy("chain", "bits").count().where(F.col("count") > block_rows)
    blocks = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1))
    own, other = F.pmod(F.xxhash64("fingerprint"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = (
        rows.join(F.broadcast(large), ["chain", "bits"], "left")
        .withColumn("blocks", blocks)
        .select("chain", "bits", "fingerprint", own.alias("own"), other.alias("other"))
        .select("chain", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    keys = ["chain", "bits", "low", "high"]

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 5), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.column_stack([np.asarray(c, np.int64) for c in batch.columns])])
            starts = np.flatnonzero(np.any(held[1:, :4] != held[:-1, :4], axis=1)) + 1
            last = int(starts[-1]) if len(starts) else 0  # the last bucket may go on in the next batch
            yield from found(held[:last])
            held = held[last:]
        yield from found(held)

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, np.any(rows[1:, :4] != rows[:-1, :4], axis=1)]) if len(rows) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(rows)])
        prints = np.ascontiguousarray(rows[:, 4]).view(np.uint64)
        first, other = [], []
        two = starts[sizes == 2]
        for i in range(ring.segments):  # most buckets with company hold two
            pairs = two[rows[two, 0] // 2 == i]
            near = pairs[ring.near(prints[pairs] ^ prints[pairs + 1], i)]
            first.append(prints[near])
            other.append(prints[near + 1])
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            for others, one in ring.clusters(prints[start : start + size], int(rows[start, 0]) // 2):
                first.append(np.full(len(others), one))
                other.append(others)
        columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (first, other)]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    spread = rows.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "fingerprint")
    return spread.mapInArrow(linked, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that links reach, the own one included.
    Texts without words, null ones too, have fingerprint zero and link like any
    other.  A text of fewer words than a shingle is one shingle.
    """
    prints = saved(fingerprints(docs, id_column, text_column, width))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    roots = component_roots(links(distinct, max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = rooted.join(least, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(components, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
