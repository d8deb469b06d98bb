"""Spelling variants of a corpus' words, grouped under their most frequent form.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  One error leaves at least one half of a word as it is.  So each word
is looked up twice: with its second half unchanged and the error in front, and,
over reversed words, with its first half unchanged.

Words are dealt out by the halves that they can share, and each group gets an
FM-index of its own.  No task holds the whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import saved, slices, text_of
from feedlens.llm.fm_index import WordIndex

LEAST_LENGTH = 5
LEAST_COUNT = 3
#: How much more frequent a form must be than its variant.
FORM_RATIO = 2
#: Words in a group's index, about.
GROUP_WORDS = 50_000
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000

#: Latin letters up to U+00FF as they are, A-Z in lower case, all else a space.
LETTERS = bytes(c if c >= 0xC0 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 32 for c in range(256))


def latin_words(text: str) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in UTF-8, with only A-Z lower-cased."""
    plain = text.encode("latin-1", "replace").translate(LETTERS)
    return (plain if plain.isascii() else plain.decode("latin-1").encode()).split()


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flushed() -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in slices(batches, "text"):
        for text in batch.column("text").to_pylist():
            counts.update(latin_words(text))
        if len(counts) > HELD_WORDS:
            yield flushed()
            counts.clear()
    yield flushed()


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The words of all texts with their numbers of occurrences: word, n."""
    texts = docs.select(text_of(text_column).alias("text"))
    return texts.mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ends(word: Column, lengths: list[Column]) -> Column:
    """The distinct ends of a word with the given lengths."""
    return F.array_distinct(F.array(*[F.substring(word, -n, n) for n in lengths]))


def _lookups(words: DataFrame, groups: int) -> DataFrame:
    """Each word as a query and as an entry of the indexes, in the groups of the halves it can share.

    ``side`` 1 has the words as they are, side 0 has them reversed; ``exact`` is
    the length of the half that a query must end with.
    """
    size = F.char_length("word")

    def half(side: int, length: Column) -> Column:
        first = F.floor(length / 2)
        return (length - first if side else first).cast("int")

    sides = []
    for side in (0, 1):
        text = F.col("word") if side else F.reverse("word")
        exact = half(side, size)
        entries = F.transform(_ends(text, [half(side, size + d) for d in (-1, 0, 1)]), lambda end: F.struct(end.alias("end"), F.lit(0).alias("exact")))
        query = F.array(F.struct(F.substring(text, -exact, exact).alias("end"), exact.alias("exact")))
        sides.append(words.select(F.lit(side).alias("side"), text.alias("word"), "n", F.inline(F.concat(entries, query))))
    group = F.pmod(F.xxhash64("end"), F.lit(groups)).alias("group")
    return sides[0].unionByName(sides[1]).select("side", group, "word", "n", "exact").distinct()


def _near_in_group(table: pa.Table) -> pa.Table:
    """Links of one group; those that keep both halves are left to side 0."""
    side = table.column("side")[0].as_py()
    word, n, exact = (table.column(c).to_pylist() for c in ("word", "n", "exact"))
    entries = [i for i, e in enumerate(exact) if not e]
    queries = [i for i, e in enumerate(exact) if e]
    rows = []
    if entries and queries:
        index = WordIndex([word[i] for i in entries])
        a, b = index.one_error([word[i] for i in queries], np.array([exact[i] for i in queries]))
        for i, k in zip(a.tolist(), b.tolist()):
            i, k = queries[i], entries[k]
            if side == 0:
                rows.append((word[i][::-1], word[k][::-1], n[k]))
            elif not word[k].startswith(word[i][: len(word[i]) // 2]):
                rows.append((word[i], word[k], n[k]))
    columns = zip(*rows) if rows else [[]] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """All ordered pairs of near words among ``words`` (word, n): word, near, near_n."""
    # A word has two to three entries and one query on each side.
    groups = 1 + 3 * words.count() // group_words
    return _lookups(words, groups).groupBy("side", "group").applyInArrow(_near_in_group, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one: (word, root).  Each turn doubles the steps taken."""
    steps = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = saved(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")


def spelling_variants(
    docs: DataFrame, text_column: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT
) -> DataFrame:
    """Each word with the more frequent word that it is a variant of: word, form, root, n, n_near, form_n.

    ``form`` is the near word with most occurrences (the first in code-point
    order among equals), if it has at least twice as many; ``root`` is where the
    chain of forms ends.  Words shorter or rarer than the limits are left out.
    Null texts have no words; repeated rows count each time.
    """
    words = saved(count_words(docs, text_column).where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    found = saved(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
