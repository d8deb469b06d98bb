"""Licence recognition by known sentences and rules over their order.

A text is split into sentences.  Those that equal a known licence sentence,
case and punctuation aside, become identifiers.  Rules then look for their
identifiers side by side in the document's sequence.

Sentences can run over several lines, and lines can lack a full stop, so the
text is read twice: with line ends as spaces, and with line ends as sentence
ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import text_of
from feedlens.llm.license_sentences import RULES, SENTENCES, SHORT_NAMES

#: Punctuation that ends a sentence; not in "v. 2.0", nor before the version in "Free Software Foundation; version 2".
ENDS = r"[.;:!?]+(?=\s|$)(?!(?<=\bv\.)\s+\d)(?!(?<=software foundation;)\s+(?:either\s+)?version\s)"
#: All that stands between words, save for single spaces, which can stay.
BETWEEN = r" *[^a-z0-9| ][^a-z0-9|]*| {2,}"
#: The clause that names the holder, who can be anyone and end in a full stop ("Inc.").
HOLDER = r"neither the names? of [a-z0-9 |]{1,200}? ?nor the names of (?:its|their|the) contributors"
ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"
#: What stands around the licence's name in a short notice.
NOTICE = (
    r"^(?:.* (?:is|are) )?(?:dual )?(?:licensed|released|distributed|(?:made )?available) under"
    r" (?:either (?:of )?)?(?:the |an? )?(?:terms of (?:the |an? )?)?"
    r"|(?: see (?:the )?(?:file )?(?:licen[sc]e|copying).*| which (?:is available|accompanies) .*| at your option)$"
)
#: Lines that name the licence after a tag, behind comment marks if any.
TAG = r"(?m)(?:spdx-license-identifier|^[^\p{L}\n]*licen[sc]e)\s*:[ \t]*(?=\S)"
#: Between licences to choose from, but not in "or later".
CHOICE = r" (?:or|and) (?:the )?(?!later|any later)"


def sentence_ids(text: Column, sentences: dict[str, str], lines_end: bool) -> Column:
    """The identifiers of the known sentences in a lower-case text, in order."""
    ends = ENDS + (r"|\n" if lines_end else "")
    plain = F.translate(text, "|", " ")
    named = F.contains(plain, F.lit("license")) | F.contains(plain, F.lit("licence"))
    tagged = F.when(named, F.regexp_replace(plain, TAG, "|licensed under ")).otherwise(plain)
    marked = F.regexp_replace(F.regexp_replace(tagged, ends, "|"), BETWEEN, " ")
    marked = F.regexp_replace(marked, HOLDER, ANY_HOLDER)
    known = F.create_map(*(F.lit(x) for name, sentence in sentences.items() for x in (sentence, name)))
    short = F.create_map(*(F.lit(x) for name, license in SHORT_NAMES.items() for x in (name, f"under_{license}")))

    nothing = F.array().cast("array<string>")

    def identified(s: Column) -> Column:
        names = F.transform(F.split(F.regexp_replace(s, NOTICE, ""), CHOICE), lambda name: F.try_element_at(short, name))
        notice = F.when(F.contains(s, F.lit(" under ")) & F.forall(names, lambda x: x.isNotNull()), names)
        return F.coalesce(F.when(s.isin(*sentences.values()), F.array(F.try_element_at(known, s))), notice, nothing)

    return F.flatten(F.transform(F.transform(F.split(marked, r"\|"), lambda s: F.trim(s)), identified))


def matched_licenses(ids: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """The licences whose rules match, in the order of the rules; a sentence serves the first rule only."""
    table = F.array(
        *(F.struct(F.lit(x).alias("license"), F.lit("".join(f"<{n}>" for n in names)).alias("needs")) for x, names in rules)
    )
    start = F.struct(
        F.array_join(F.transform(ids, lambda x: F.concat(F.lit("<"), x, F.lit(">"))), "").alias("rest"),
        F.array().cast("array<string>").alias("found"),
    )

    def applied(state: Column, rule: Column) -> Column:
        taken = F.struct(
            F.replace(state["rest"], rule["needs"], F.lit("|")).alias("rest"),
            F.concat(state["found"], F.array(rule["license"])).alias("found"),
        )
        return F.when(F.contains(state["rest"], rule["needs"]), taken).otherwise(state)

    return F.when(F.size(ids) > 0, F.aggregate(table, start, applied, lambda state: state["found"])).otherwise(
        F.array().cast("array<string>")
    )


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sentences: dict[str, str] = SENTENCES,
    rules: list[tuple[str, list[str]]] = RULES,
) -> DataFrame:
    """One row per input row: doc_id, sentence_ids (known sentences in order) and licenses.

    Texts without a known sentence, null texts among them, have empty lists.
    """
    text = F.lower(text_of(text_column))
    ids = docs.select(
        F.col(id_column).alias("doc_id"),
        sentence_ids(text, sentences, lines_end=False).alias("_running"),
        sentence_ids(text, sentences, lines_end=True).alias("_by_line"),
    )
    licenses = F.array_distinct(F.concat(matched_licenses(F.col("_running"), rules), matched_licenses(F.col("_by_line"), rules)))
    longer = F.when(F.size("_running") >= F.size("_by_line"), F.col("_running")).otherwise(F.col("_by_line"))
    return ids.select("doc_id", longer.alias("sentence_ids"), licenses.alias("licenses"))
