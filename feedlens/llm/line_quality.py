"""Quality rules on documents and on lines that many documents of a host share.

Menus, footers and notices repeat on page after page of a host.  A line is
common when more of the host's documents hold it than a limit allows.  The limit
is the same for every host: a menu on some pages of a huge one is still a menu.
Common lines are removed, and a document that keeps too little is rejected.

Copies of one text count once: they say nothing about its lines, and
deduplication deals with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import saved, text_of

#: A line is common when more of a host's texts than this hold it.
LINE_LIMIT = 20
#: A document needs this share of its words outside common lines.
LEAST_SHARE = 0.3
SPACES = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words between ASCII white space."""
    return F.filter(F.split(F.translate(text, SPACES, " " * 6), " "), lambda w: w != "")


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more.

    Windows are hashed and sorted with their places.  Equal neighbours mark
    repeats, and sorted places give the words that these windows cover together.
    """
    windows = F.size(words) - (width - 1)
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def bound(column: Column, use) -> Column:
        """``use(column)``, with the column computed once instead of once for each element."""
        return F.element_at(F.transform(F.array(column), use), 1)

    def window_hashes(h: Column) -> Column:
        out = F.slice(h, 1, windows)
        for k in range(1, width):
            out = F.zip_with(out, F.slice(h, k + 1, windows), lambda a, b: F.xxhash64(a, b))
        return out

    def placed(h: Column) -> Column:
        return F.sort_array(F.transform(h, lambda x, place: F.struct(x.alias("h"), place.alias("at"))))

    def repeats(s: Column) -> Column:
        after = F.concat(F.slice(s, 2, windows), F.array(F.lit(None).cast("struct<h:bigint,at:int>")))
        same = F.zip_with(s, after, lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])))
        return F.array_sort(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull()))))

    def covered(at: Column) -> Column:
        after = F.concat(F.slice(at, 2, F.size(at)), F.array(F.lit(2**31 - 1)))
        gaps = F.zip_with(at, after, lambda a, b: F.least(b - a, F.lit(width)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x)

    def counted(h: Column) -> Column:
        """Only texts in which some window repeats need the sort."""
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(bound(bound(bound(h, placed), repeats), covered))

    return F.when(windows > 1, bound(bound(hashes, window_hashes), counted)).otherwise(0).cast("long")


def quality_verdicts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    line_limit: int = LINE_LIMIT,
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """One row per document with its counts and the verdict.

    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_common_words (words in common lines), common_lines (hashes of these lines,
    for :func:`without_lines`; null if none), base_failed and kept.  A null text has
    no words and fails; rows with a null host form one host; every row is judged by
    its own text, whatever its id.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"), text_of(text_column).alias("text"))
    split = rows.select("doc_id", "host", "text", words_of(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(F.translate(x, SPACES, " " * 6)) != "")
    counts = split.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "host",
        F.xxhash64("text").alias("copy"),
        hashed_lines(F.col("text")).alias("lines"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.element_at(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), 1).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
    )
    counts = saved(counts)  # row numbers must not change between the reads

    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_common_words")
    return (
        counts.drop("host", "copy", "lines")
        .join(common_line_words(counts, line_limit), "row", "left")
        .drop("row")
        .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0).cast("long")))
        .withColumn("base_failed", base)
        .withColumn("kept", ~F.col("base_failed") & (left >= least_share * F.col("n_words")))
    )


def plain(text: Column) -> Column:
    """Text in lower case with single spaces, its line ends kept."""
    return F.regexp_replace(F.translate(F.lower(text), SPACES.replace("\n", ""), " " * 5), "  +", " ")


def hashed_lines(text: Column) -> Column:
    """Hash and number of words of each line that has any, in lower case with single spaces."""
    lines = F.filter(F.transform(F.split(plain(text), "\n"), lambda x: F.trim(x)), lambda x: x != "")
    return F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), F.size(F.split(x, " ")).alias("words")))


def without_lines(text: Column, hashes: Column) -> Column:
    """The text without the lines that ``hashes`` names; all of it, unchanged, where that is null."""
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(hashes, F.xxhash64(F.trim(plain(x)))))
    return F.when(hashes.isNull(), text).otherwise(F.array_join(kept, "\n"))


def common_line_words(rows: DataFrame, line_limit: int) -> DataFrame:
    """Rows (``row``) with common lines, the words in them (``n_common_words``) and their hashes (``common_lines``)."""
    lines = rows.select("row", "host", "copy", F.inline("lines"))
    texts = lines.groupBy("host", "line", "copy").count().groupBy("host", "line").count()
    common = texts.where(F.col("count") > line_limit)
    found = lines.alias("a").join(common.alias("b"), F.expr("a.line = b.line and a.host <=> b.host"), "left_semi")
    return found.groupBy("row").agg(F.sum("words").alias("n_common_words"), F.collect_set("line").alias("common_lines"))
