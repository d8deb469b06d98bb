"""BPE encoding with reuse of content-defined chunks.

A rolling hash over the bytes of a text decides where chunks end, so equal
passages of different documents fall into equal chunks wherever they stand.

1. Count the chunk hashes of all texts.  Hashes met more than once go into a
   bit filter of fixed size.
2. Texts without such a chunk share nothing: they are encoded where they are
   read.
3. The repeated chunks of the other texts are collected by content, and each
   distinct one is encoded once in the whole corpus.  The stretches between them
   are encoded where they are read.
4. Chunks end anywhere, also inside words, where BPE would merge across the
   joint.  Joining a text's chunks therefore encodes the stretch around each
   joint again, widened on both sides (over whole chunks if need be) to the
   nearest space.  There, the tokenizer splits in any case, so the ids agree
   exactly with those of the whole text.

The filter only picks the route.  A wrong hit, or a filter filled up by a huge
corpus, sends more texts through step 3 and changes no id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.common import slices, text_of
from feedlens.llm.encoding import WordEncoder, encoder, share_tokenizer

#: Chunks take 512 bytes on average.
CHUNK_BITS = 9
#: The filter's size (4 MiB), whatever the input's.
FILTER_BITS = 1 << 25

#: One pseudo-random number for each byte value, for the rolling hash.
BYTE_WEIGHTS = np.random.RandomState(7).randint(0, 2**32, 256, dtype=np.uint64).astype(np.uint32)

#: Turns the ids of texts (as little-endian unsigned 32-bit integers) into result columns.
Render = Callable[["object", list[bytes]], dict[str, list]]


def chunk_ends(data: bytes, bits: int = CHUNK_BITS) -> list[int]:
    """Where chunks end: after bytes whose hash over the last 32 bytes has ``bits`` leading zeros.

    Never inside a UTF-8 character.  The text's end is always the last entry.
    """
    raw = np.frombuffer(data, np.uint8)
    if len(raw) < 32:
        return [len(raw)]
    rolled = BYTE_WEIGHTS[raw]
    for span in (1, 2, 4, 8, 16):  # each turn doubles the bytes that a hash covers
        longer = rolled.copy()
        longer[span:] += rolled[:-span] << np.uint32(span)
        rolled = longer
    ends = np.flatnonzero(rolled[:-1] >> np.uint32(32 - bits) == 0) + 1
    ends = ends[(raw[ends] & 0xC0) != 0x80]
    return [*ends.tolist(), len(raw)]


def chunks(data: bytes, bits: int = CHUNK_BITS) -> list[bytes]:
    start, out = 0, []
    for end in chunk_ends(data, bits):
        out.append(data[start:end])
        start = end
    return out


def _chunk_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = [xxhash.xxh3_64_intdigest(c) >> 1 for data in batch.column("text").to_pylist() for c in set(chunks(data))]
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(found, pa.int64())})


def _shared_filter(texts: DataFrame) -> Broadcast:
    """The hashes of chunks that occur in several texts, as a bit filter of FILTER_BITS bits."""
    place = F.pmod("chunk", F.lit(FILTER_BITS))
    words = (
        texts.mapInArrow(_chunk_hashes, "chunk long")
        .groupBy("chunk")
        .count()
        .where("count > 1")
        .groupBy((place / 64).cast("int").alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(chunk, {FILTER_BITS}) % 64 as int)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[np.asarray(words["word"])] = np.asarray(words["bits"])
    return texts.sparkSession.sparkContext.broadcast(bits)


def _shared(cut: list[bytes], bits: np.ndarray) -> list[bool]:
    """Which chunks the filter holds."""
    places = np.array([(xxhash.xxh3_64_intdigest(c) >> 1) % FILTER_BITS for c in cut], np.int64)
    return (bits[places >> 6] >> (places & 63) & 1).astype(bool).tolist()


def _shares(data: bytes, bits: np.ndarray) -> bool:
    return any(_shared(chunks(data), bits))


def encode_documents(
    docs: DataFrame,
    tokenizer: str,
    render: Render,
    render_schema: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The id of each row and the columns that ``render`` makes of its text's token ids.

    ``render(encoder, ids)`` gets the ids of some texts and returns lists of
    values for the columns of ``render_schema``.  A null text counts as empty;
    rows that repeat each stay; a null id stays null; an empty table gives an
    empty one.  ``tokenizer`` is the path of a tokenizer file whose words end at
    white space.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)
    texts = docs.select(F.col(id_column).alias("_id"), text_of(text_column).cast("binary").alias("text"))
    bits = _shared_filter(texts)
    rendered = T.StructType.fromDDL(render_schema)
    id_field = T.StructField("_id", texts.schema["_id"].dataType)

    def encode_alone(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared)
        for batch in slices(batches, "text"):
            keep = pa.array([not _shares(data, bits.value) for data in batch.column("text").to_pylist()], pa.bool_())
            batch = batch.filter(keep)
            ids = own.encode([data.decode() for data in batch.column("text").to_pylist()])
            yield _with_columns(batch.select(["_id"]), render(own, ids), rendered)

    def digest_sharing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data = batch.column("text").to_pylist()
            digests = pa.array([xxhash.xxh3_128_digest(x) if _shares(x, bits.value) else None for x in data], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("_id"), digests], ["_id", "digest"]).filter(digests.is_valid())

    def repeated_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            cuts = [chunks(data) for data in batch.column("text").to_pylist()]
            found = list({c for cut in cuts for c, hit in zip(cut, _shared(cut, bits.value)) if hit})
            digests = [xxhash.xxh3_128_digest(c) for c in found]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(found, pa.binary())], ["chunk", "data"])

    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared)
        for batch in slices(batches, "data"):
            heads, ids, tails = _encode_inside(own, batch.column("data").to_pylist())
            columns = [batch.column("chunk"), *(pa.array(x, pa.binary()) for x in (heads, ids, tails))]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "head", "ids", "tail"])

    def outline_sharing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts with repeated chunks in order: their digests, and what lies between them encoded."""
        own = encoder(shared)
        for batch in slices(batches, "text"):
            rows, between = [], []
            for data in set(batch.column("text").to_pylist()):
                cut = chunks(data)
                hits = _shared(cut, bits.value)
                if any(hits):
                    digest = xxhash.xxh3_128_digest(data)
                    for place, (hit, run) in enumerate(groupby(zip(hits, cut), key=itemgetter(0))):
                        for k, (_, part) in enumerate(run if hit else [(hit, b"".join(c for _, c in run))]):
                            # A stretch in between gets a key that no chunk has.
                            key = xxhash.xxh3_128_digest(part) if hit else digest + place.to_bytes(4, "big")
                            rows.append((digest, place, k, key))
                            between.append(None if hit else part)
            inside = iter(zip(*_encode_inside(own, [x for x in between if x is not None])))
            parts = [next(inside) if x is not None else (None, None, None) for x in between]
            columns = [*(zip(*rows) if rows else [[]] * 4), *(zip(*parts) if parts else [[]] * 3)]
            types = [pa.binary(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], OUTLINE)

    alone = texts.mapInArrow(encode_alone, T.StructType([id_field, *rendered.fields]))
    once = (
        texts.mapInArrow(repeated_chunks, "chunk binary, data binary")
        .groupBy("chunk")
        .agg(F.first("data").alias("data"))
        .mapInArrow(encode_chunks, "chunk binary, head binary, ids binary, tail binary")
    )
    outlines = texts.mapInArrow(
        outline_sharing, "digest binary, place int, k int, chunk binary, own_head binary, own_ids binary, own_tail binary"
    )
    filled = outlines.join(once, "chunk", "left").select(
        "digest", "place", "k", *(F.when(F.col("own_head").isNull(), F.col(c)).otherwise(F.col(f"own_{c}")).alias(c) for c in ("head", "ids", "tail"))
    )
    joined = (
        filled.repartition("digest")
        .sortWithinPartitions("digest", "place", "k")
        .mapInArrow(_joiner(shared, render, rendered), T.StructType([T.StructField("digest", T.BinaryType()), *rendered.fields]))
    )
    sharing = texts.mapInArrow(digest_sharing, T.StructType([id_field, T.StructField("digest", T.BinaryType())]))
    together = sharing.join(joined, "digest").select("_id", *rendered.names)
    return alone.unionByName(together).withColumnRenamed("_id", id_column)


def _with_columns(batch: pa.RecordBatch, columns: dict[str, list], schema: T.StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_type

    arrays = [pa.array(columns[f.name], to_arrow_type(f.dataType)) for f in schema.fields]
    return pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, *schema.names])


OUTLINE = ["digest", "place", "k", "chunk", "own_head", "own_ids", "own_tail"]


def _encode_inside(own: WordEncoder, parts: list[bytes]) -> tuple[list[bytes], list[bytes], list[bytes | None]]:
    """Heads, ids and tails of parts of texts.

    The head goes up to the first space and the tail starts at the last one; the
    ids are of what lies between.  A part without a space is all head, and its
    tail is None.
    """
    places = [_joint_free(data) for data in parts]
    ids = own.encode([data[a:b].decode() for data, (a, b) in zip(parts, places)])
    narrow = [np.frombuffer(x, "<u4").astype(own.id_type).tobytes() for x in ids]
    tails = [data[b:] if a < len(data) else None for data, (a, b) in zip(parts, places)]
    return [data[:a] for data, (a, _) in zip(parts, places)], narrow, tails


def _joint_free(data: bytes) -> tuple[int, int]:
    """The stretch of a chunk whose ids no neighbour can change: between two spaces that follow a word."""
    ends = [i for i in _word_ends(data, data.find(b" ", 1), 1)][:1]
    if not ends:
        return len(data), len(data)
    last = next(_word_ends(data, data.rfind(b" "), -1))
    return ends[0], last


def _word_ends(data: bytes, at: int, step: int) -> Iterator[int]:
    """Places of spaces right after a visible ASCII character, onwards from ``at``."""
    while at > 0:
        if 0x20 < data[at - 1] < 0x7F:
            yield at
        at = data.find(b" ", at + 1) if step > 0 else data.rfind(b" ", 0, at)


def _joiner(shared: Broadcast, render: Render, rendered: T.StructType):
    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared)
        digest, pending, ids, last = None, b"", [], None
        done: list[tuple[bytes, bytes]] = []
        size = 0

        def closed() -> None:
            nonlocal size
            ids.extend(own.encode([pending.decode()]))
            done.append((digest, b"".join(ids)))
            size += len(done[-1][1])

        def flushed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array([d for d, _ in done], pa.binary())], ["digest"])
            return _with_columns(batch, render(own, [x for _, x in done]), rendered)

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("digest", "place", "k", "head", "ids", "tail"))
            for at, place, k, head, middle, tail in zip(*columns):
                if (at, place, k) == last:  # the same text, met by another task
                    continue
                last = at, place, k
                if at != digest:
                    if digest is not None:
                        closed()
                    digest, pending, ids = at, b"", []
                    if size > 1 << 22:
                        yield flushed()
                        done.clear()
                        size = 0
                pending += head
                if tail is not None:
                    ids.extend(own.encode([pending.decode()]))
                    ids.append(np.frombuffer(middle, own.id_type).astype("<u4").tobytes())
                    pending = tail
        if digest is not None:
            closed()
        yield flushed()

    return join
