"""What fetched pages were worth: outcomes that URL reputation learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.url_filter import host_of

LEAST_WORDS = 20
MOST_MARKED_WORDS = 0.3


def body_text(html: Column) -> Column:
    """The text of a page's paragraphs and headings, without scripts, styles, navigation and tags."""
    body = F.regexp_replace(html, r"(?is)<(script|style|nav|head|footer|aside)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.trim(F.regexp_replace(F.regexp_replace(body, r"(?s)<[^>]*>", " "), r"&\w+;|\s+", " "))


def page_outcomes(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """host and good of each fetched page: whether it holds running text.

    A good page has at least 20 words, and at most 30 % of them carry signs that
    prose lacks.  A null page has a null outcome.
    """
    text = body_text(F.col(html_column))
    measured = pages.select(host_of(F.col(url_column)).alias("host"), text.alias("text")).select(
        "host", F.size(F.split("text", " +")).alias("words"), F.regexp_count("text", F.lit(r"[#*$%&|<>{}\\]+")).alias("marked")
    )
    return measured.select("host", ((F.col("words") >= LEAST_WORDS) & (F.col("marked") <= MOST_MARKED_WORDS * F.col("words"))).alias("good"))
