"""Phrases whose words occur together more often than their parts would by chance.

Counting every phrase of a corpus is out of reach, but a phrase is never more
frequent than its parts:

1. Words, then pairs of frequent words, are counted by hash.  The frequent ones
   go into bit filters of fixed size.  A wrong hit only costs work.
2. Each task turns a shard of text into an automaton of the phrases made of
   frequent pairs, with their counts in the shard, cut up by ranges of the hash
   of a phrase's first words.
3. For each range, the shards' automata are united, which sums their counts and
   leaves out rare phrases.
4. Phrases in order run along the paths of such an automaton: the phrases that a
   phrase begins with come right before it.  So one pass in order gives the counts
   of all first parts, and one pass over the reversed phrases those of all last parts.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import saved, slices, text_of
from feedlens.llm.count_automaton import build, union
from feedlens.llm.key_filter import holds, shared_filter

LEAST_COUNT = 100
MOST_WORDS = 5
#: A phrase goes if a longer one around it has at least this share of its occurrences.
ABSORBED_PERCENT = 100
MOST_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"

#: Words that a task gathers into a shard.
SHARD_WORDS = 4_000_000
#: Frequent pairs in a range, about.
RANGE_PAIRS = 2_000

#: A-Z in lower case, marks that end a piece as line feeds, tabs as spaces.
MARKS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")
#: Stands between pieces; no UTF-8 text has this byte.
BREAK = b"\xff"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Texts of one language as (language, distinct words, places in that list); place 0 ends a piece."""
    held: dict[str, tuple[defaultdict, list]] = {}
    size = 0

    def closed():
        for lang, (places, parts) in held.items():
            yield lang, list(places), np.concatenate(parts)
        held.clear()

    for batch in slices(batches, "text"):
        for lang, data in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            if lang not in held:
                places: defaultdict = defaultdict()
                places.default_factory = places.__len__
                places[BREAK]
                held[lang] = places, []
            places, parts = held[lang]
            words = data.translate(MARKS).replace(b"\n", b" \xff ").split()
            words.append(BREAK)
            parts.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
            size += len(words)
        if size > SHARD_WORDS:
            yield from closed()
            size = 0
    yield from closed()


def _word_keys(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * _MIX) ^ (second >> np.uint64(7)) + second
    return ((mixed ^ (mixed >> np.uint64(32))) * _MIX).view(np.int64)


def _counted(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts.astype(np.int64))], ["key", "n"])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, text in _shards(batches):
        yield _counted(_word_keys(lang, words).view(np.int64)[1:], np.bincount(text, minlength=len(words))[1:])


def _frequent_places(text: np.ndarray, keys: np.ndarray, frequent_words) -> np.ndarray:
    """Where two frequent words follow each other in a piece."""
    frequent = holds(frequent_words.value, keys.view(np.int64))
    frequent[0] = False
    here = frequent[text]
    return np.flatnonzero(here[:-1] & here[1:])


def _count_pairs(frequent_words):
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, text in _shards(batches):
            keys = _word_keys(lang, words)
            at = _frequent_places(text, keys, frequent_words)
            pairs, counts = np.unique(text[at] * np.int64(len(words)) + text[at + 1], return_counts=True)
            yield _counted(_pair_keys(keys[pairs // len(words)], keys[pairs % len(words)]), counts)

    return counted


def _shard_automata(frequent_words, frequent_pairs, ranges: int, most_words: int):
    """Each shard's automata, one for each range of first words, and its number of words."""

    def automata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, text in _shards(batches):
            size = np.int64(len(words))
            keys = _word_keys(lang, words)
            frequent = np.flatnonzero(holds(frequent_words.value, keys.view(np.int64))[1:]) + 1
            counts = np.bincount(text, minlength=len(words))

            at = _frequent_places(text, keys, frequent_words)
            at = at[holds(frequent_pairs.value, _pair_keys(keys[text[at]], keys[text[at + 1]]))]
            joined = np.zeros(len(text) + most_words, bool)
            joined[at] = True
            phrases, phrase, n = np.unique(text[at] * size + text[at + 1], return_inverse=True, return_counts=True)
            pair_range = _pair_keys(keys[phrases // size], keys[phrases % size]) % ranges
            labels = [words[a] + b" " + words[b] for a, b in zip((phrases // size).tolist(), (phrases % size).tolist())]

            # Paths: the phrase's number among those of each length up to its own.
            paths = np.full((len(phrases), most_words - 1), -1, np.int64)
            paths[:, 0] = np.arange(len(phrases))
            levels, lasts, numbers = [paths], [np.arange(len(phrases))], [n]
            for length in range(3, most_words + 1):
                goes_on = joined[at + length - 2]
                at, phrase = at[goes_on], phrase[goes_on]
                phrases, phrase, n = np.unique(phrase * size + text[at + length - 1], return_inverse=True, return_counts=True)
                paths = paths[phrases // size]
                paths[:, length - 2] = np.arange(len(phrases))
                levels.append(paths)
                lasts.append(phrases % size)
                numbers.append(n)
            paths, lasts, n = map(np.concatenate, (levels, lasts, numbers))
            depth = (paths >= 0).sum(axis=1)
            of = pair_range[paths[:, 0]]
            order = np.lexsort((*paths.T[::-1], of))

            rows: dict[int, list] = defaultdict(list)
            for w, r in zip(frequent.tolist(), (keys.view(np.int64)[frequent] % ranges).tolist()):
                rows[r].append((1, words[w], int(counts[w])))
            for r, d, last, count in zip(*(x[order].tolist() for x in (of, depth, lasts, n))):
                rows[r].append((d, labels[last] if d == 1 else words[last], count))
            total = int(len(text) - counts[0])
            blobs = [pickle.dumps(build(items)) for items in rows.values()]
            columns = [[lang] * (len(rows) + 1), [*rows, None], [*blobs, None], [None] * len(rows) + [total]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SHARD_ARROW)], schema=SHARD_ARROW)

    return automata


SHARD_ARROW = pa.schema([("lang", pa.string()), ("range", pa.int64()), ("automaton", pa.binary()), ("n", pa.int64())])
PHRASE_ARROW = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("count", pa.int64())])


def _united(least: int):
    def united(table: pa.Table) -> pa.Table:
        found = union((pickle.loads(x) for x in table.column("automaton").to_pylist()), least)
        phrases = [(b" ".join(labels).decode().split(" "), count) for labels, count in found]
        columns = [[table.column("lang")[0].as_py()] * len(phrases), [p for p, _ in phrases], [c for _, c in phrases]]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, PHRASE_ARROW)], schema=PHRASE_ARROW)

    return united


def frequent_phrases(texts: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases met ``least`` times or more, (lang, words, count), and each language's number of words, (lang, n).

    Takes rows of (lang, text) with the text in UTF-8.
    """

    def frequent(counts: DataFrame) -> DataFrame:
        return counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key")

    words = shared_filter(frequent(texts.mapInArrow(_count_words, "key long, n long")), "key")
    pairs = saved(frequent(texts.mapInArrow(_count_pairs(words), "key long, n long")))
    ranges = 64 + pairs.count() // RANGE_PAIRS
    automata = _shard_automata(words, shared_filter(pairs, "key"), ranges, most_words)
    shards = saved(texts.mapInArrow(automata, "lang string, range long, automaton binary, n long"))
    phrases = shards.where("range is not null").groupBy("lang", "range").applyInArrow(_united(least), "lang string, words array<string>, count long")
    return saved(phrases), shards.where("range is null").groupBy("lang").agg(F.sum("n").alias("n"))


def _beginnings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the counts of all that a phrase begins with; phrases come in order."""
    path: list[int] = []
    for batch in batches:
        firsts = []
        for words, count in zip(pc.list_value_length(batch.column("words")).to_pylist(), batch.column("count").to_pylist()):
            path[words - 1 :] = [count]
            firsts.append(path.copy())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(firsts, pa.list_(pa.int64()))], [*batch.schema.names, "counts"])


def _with_beginnings(phrases: DataFrame, name: str) -> DataFrame:
    schema = "lang string, words array<string>, count long, counts array<long>"
    ordered = phrases.repartition("lang", F.col("words")[0]).sortWithinPartitions("lang", "words")
    return ordered.mapInArrow(_beginnings, schema).withColumnRenamed("counts", name)


def _scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest score over all cuts, in exact integers."""
    for batch in batches:
        rows = []
        for a, n, firsts, lasts in zip(*(batch.column(c).to_pylist() for c in ("count", "n", "firsts", "lasts"))):
            # firsts[k - 1] counts the first k words, lasts[k - 1] the last k.
            cuts = ((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(zip(firsts, lasts[-2::-1])))
            score, _, l, r = min(cuts)
            rows.append((l, r, score))
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)]
        yield pa.RecordBatch.from_arrays([*batch.select(["lang", "words", "count", "n"]).columns, *columns], ["lang", "words", "a", "n", "l", "r", "score"])


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    least: int = LEAST_COUNT,
    most_words: int = MOST_WORDS,
    top: int = MOST_PHRASES,
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``n`` all words of the language; ``l`` and ``r`` count
    the two parts of the phrase's weakest cut, whose score 1000 a n / (l r) ranks
    it.  Phrases that nearly always stand in a longer one are left out.  Phrases
    end at punctuation and line ends.  A null language is ``und``; null texts have
    no words; repeated rows count each time.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    phrases, totals = frequent_phrases(docs.select(lang, text_of(text_column).cast("binary").alias("text")), least, most_words)
    firsts = _with_beginnings(phrases, "firsts").where(F.size("words") > 1)
    turned = phrases.select("lang", F.reverse("words").alias("words"), "count")
    lasts = _with_beginnings(turned, "lasts").select("lang", F.reverse("words").alias("words"), "lasts")
    parts = firsts.join(lasts, ["lang", "words"]).join(totals, "lang")
    schema = "lang string, words array<string>, a long, n long, l long, r long, score long"
    found = saved(parts.mapInArrow(_scored, schema))

    size = F.size("words")
    runs = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: F.slice("words", i, k))))
    longer = found.where(size > 2).select("lang", "a", F.explode(runs).alias("words")).groupBy("lang", "words").agg(F.max("a").alias("longer"))
    kept = found.join(longer, ["lang", "words"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("a")))
    kept = kept.withColumn("phrase", F.array_join("words", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
