"""Removal of passages that an earlier document holds already.

A passage is a window of consecutive words.  Suffix automata over reference
passages find them: documents stream through an automaton, which keeps the
length of the longest match that ends at each word.

1. Each window has an anchor, the smallest hash among its short word groups, so
   equal windows have equal anchors.  Only anchors met in several documents can
   stand for repeated windows.
2. A document is cut into cells, runs of windows with one anchor.  Cells whose
   anchor repeats are dealt out by anchor.
3. A task takes an anchor's cells in order of their documents.  Each streams
   through the automaton of the earlier cells, then joins it.
4. An anchor with very many cells, such as that of a notice on every page, is
   dealt to several tasks.  Only its windows met in several documents count, and
   each task starts with an automaton of all distinct stretches of these.

Words decide, not hashes: the automaton compares the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import saved, slices, text_of
from feedlens.llm.key_filter import holds, shared_filter
from feedlens.llm.suffix_automaton import SuffixAutomaton

WINDOW_WORDS = 50
#: Words in the groups whose smallest hash anchors a window.
GROUP_WORDS = 8
#: Documents of one anchor that a task takes at most, about.
ANCHOR_CELLS = 5_000

#: What a cell does in its task: build up the automaton, be searched, or both.
REFERENCE, QUERY, BOTH = 0, 1, 2

#: Null ids count as larger than all others.
NO_ID = 2**63 - 1

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, from the words' own hashes."""
    powers = np.full(len(words) + 1, _BASE, np.uint64)
    back = np.full(len(words) + 1, _INVERSE, np.uint64)
    powers[0] = back[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers)[:-1], dtype=np.uint64)])
    runs = (sums[width:] - sums[:-width]) * np.cumprod(back)[: len(words) - width + 1]
    return (runs ^ (runs >> np.uint64(31))) * np.uint64(_BASE)


def window_anchors(words: np.ndarray, width: int = WINDOW_WORDS, group: int = GROUP_WORDS) -> np.ndarray:
    """The anchor of each window of ``width`` words."""
    least = run_hashes(words, min(group, width))
    span, wanted = 1, width - min(group, width) + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least >> np.uint64(1)).astype(np.int64)


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _document_anchors(width: int):
    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            anchors, owners = [np.zeros(0, np.int64)], []
            for doc, data in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                words = data.split()
                if len(words) >= width:
                    anchors.append(np.unique(window_anchors(_hashed(words), width)))
                    owners += [doc] * len(anchors[-1])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(anchors)), pa.array(owners, pa.int64())], ["anchor", "doc"])

    return found


CELL_ARROW = pa.schema(
    [
        ("anchor", pa.int64()),
        ("part", pa.int32()),
        ("role", pa.int32()),
        ("doc", pa.int64()),
        ("content", pa.int64()),
        ("start", pa.int32()),
        ("words", pa.binary()),
    ]
)
CELL_SCHEMA = "anchor long, part int, role int, doc long, content long, start int, words binary"


class _Cells:
    """The windows of a text in runs with one anchor, as far as a filter holds the anchor."""

    def __init__(self, data: bytes, width: int, anchors: np.ndarray):
        self.words = data.split()
        self.runs: list[tuple[int, int, int]] = []
        if len(self.words) < width:
            return
        self.width = width
        self.hashed = _hashed(self.words)
        found = window_anchors(self.hashed, width)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(found)) + 1])
        ends = np.append(starts[1:], len(found))
        hits = holds(anchors, found[starts])
        self.runs = list(zip(*(x[hits].tolist() for x in (found[starts], starts, ends))))

    def windows(self) -> np.ndarray:
        return run_hashes(self.hashed, self.width).view(np.int64)

    def text(self, start: int, end: int) -> bytes:
        return b" ".join(self.words[start : end + self.width - 1])


def _busy_windows(width: int, busy: Broadcast):
    """The windows with a busy anchor."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            windows, owners = [np.zeros(0, np.int64)], []
            for doc, data in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                cells = _Cells(data, width, busy.value)
                if cells.runs:
                    every = cells.windows()
                    windows.append(np.unique(np.concatenate([every[a:b] for _, a, b in cells.runs])))
                    owners += [doc] * len(windows[-1])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(windows)), pa.array(owners, pa.int64())], ["window", "doc"])

    return found


def _placed_cells(width: int, anchors: Broadcast, busy: Broadcast, common: Broadcast | None, parts: int):
    """Cells with their words; of those with a busy anchor only the stretches of common windows."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc, content, data in zip(*(batch.column(c).to_pylist() for c in ("doc", "content", "text"))):
                cells = _Cells(data, width, anchors.value)
                if not cells.runs:
                    continue
                crowded = [False] * len(cells.runs)
                if common:
                    crowded = holds(busy.value, np.array([anchor for anchor, _, _ in cells.runs]))
                    shared = holds(common.value, cells.windows()) if crowded.any() else None
                for (anchor, a, b), many in zip(cells.runs, crowded):
                    if not many:
                        rows.append((anchor, 0, BOTH, doc, content, a, cells.text(a, b)))
                        continue
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], shared[a:b], [False]]))) + a
                    for low, high in edges.reshape(-1, 2).tolist():
                        rows.append((anchor, content % parts, QUERY, doc, content, low, cells.text(low, high)))
            columns = zip(*rows) if rows else [[]] * len(CELL_ARROW)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CELL_ARROW)], schema=CELL_ARROW)

    return found


def _covered(width: int):
    """Stream cells in order of their documents through the automaton of the earlier ones."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton, held = None, SuffixAutomaton(), set()
        for batch in batches:
            out = []
            for anchor, part, role, doc, content, start, data in zip(*(batch.column(c).to_pylist() for c in CELL_ARROW.names)):
                if (anchor, part) != shard:
                    shard, automaton, held = (anchor, part), SuffixAutomaton(), set()
                words = data.split()
                if role != REFERENCE:
                    low = high = None
                    for end, owner in enumerate(automaton.owners(words, width), start + 1):
                        if owner is not None and owner < doc:
                            if high is None or end - width > high:
                                if high is not None:
                                    out.append((doc, content, low, high))
                                low = end - width
                            high = end
                    if high is not None:
                        out.append((doc, content, low, high))
                if role != QUERY and data not in held:
                    held.add(data)
                    automaton.add(words, doc)
            arrays = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, [pa.int64()] * 2 + [pa.int32()] * 2)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc", "content", "low", "high"])

    return found


def repeated_spans(texts: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Stretches of words, from ``low`` to before ``high``, that lie in windows of an earlier document.

    Takes rows of (doc, content, text): the document's place in the order, a hash
    of its text, and the text in UTF-8.
    """

    def repeated(rows: DataFrame, key: str) -> DataFrame:
        found = rows.groupBy(key).agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("*").alias("n"))
        return found.where("first < last").select(key, "n")

    anchors = saved(repeated(texts.mapInArrow(_document_anchors(width), "anchor long, doc long"), "anchor"))
    parts = 1 + (anchors.agg(F.max("n")).first()[0] or 0) // ANCHOR_CELLS
    wanted = shared_filter(anchors, "anchor")
    busy = shared_filter(anchors.where(F.col("n") > ANCHOR_CELLS), "anchor")
    if parts == 1:
        placed = texts.mapInArrow(_placed_cells(width, wanted, busy, None, parts), CELL_SCHEMA)
    else:
        common = shared_filter(repeated(texts.mapInArrow(_busy_windows(width, busy), "window long, doc long"), "window"), "window")
        placed = texts.mapInArrow(_placed_cells(width, wanted, busy, common, parts), CELL_SCHEMA)
        stretches = texts.mapInArrow(_placed_cells(width, busy, busy, common, parts), CELL_SCHEMA).where(F.col("role") == QUERY)
        references = stretches.groupBy("anchor", "words").agg(F.min("doc").alias("doc")).select(
            "anchor", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(REFERENCE).alias("role"), "doc", "words"
        )
        placed = placed.unionByName(references, allowMissingColumns=True)
    return (
        placed.repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", "role", "doc")
        .mapInArrow(_covered(width), "doc long, content long, low int, high int")
    )


def _without_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        kept, counts, removed = [], [], []
        for data, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words = data.split()
            counts.append(len(words))
            if spans:
                stays = np.ones(len(words), bool)
                for span in spans:
                    stays[span["low"] : span["high"]] = False
                words = [words[i] for i in np.flatnonzero(stays)]
            kept.append(b" ".join(words).decode())
            removed.append(counts[-1] - len(words))
        arrays = [batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "kept_text", "n_words", "n_removed"])


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WINDOW_WORDS
) -> DataFrame:
    """Texts without the words in windows of ``width`` words that a document with a smaller id holds too.

    One row per input row: doc_id, kept_text (words joined by one space), n_words
    and n_removed.  Windows are judged on the texts given, not on what is left of
    them.  A null text has no words.  Null ids count as larger than all others;
    rows with one id don't remove each other's words.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).cast("binary").alias("text"))
    texts = texts.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("content"), "text")
    spans = repeated_spans(texts.drop("doc_id"), width).groupBy("doc", "content").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    return (
        texts.join(spans, ["doc", "content"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_without_spans, "doc_id long, kept_text string, n_words long, n_removed long")
    )
