"""From raw documents to training sequences.

Each stage takes and returns a DataFrame; all but the last keep the columns of
``documents``.  Stages decide row by row, so a missing or repeated ``doc_id``
neither shields a text nor condemns another one, and exactly one row of each
group of copies stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import exact_dedup, language_id, line_quality, packing, simhash
from feedlens.llm.common import default_tokenizer, read_table, saved, shared_folder, text_of

#: Texts whose language is less certain than this go.
LEAST_LANGUAGE_SCORE = 0.5
END_TOKEN = 1


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, stored so that every read finds the same one, and its column."""
    row = _unused(docs, "row")
    return saved(docs.withColumn(row, F.monotonically_increasing_id())), row


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones have; without any label, all that have letters."""
    model = language_id.fit_languages(docs)
    if model is None:
        return docs.where(text_of("text").rlike(r"\p{L}"))
    language, score = _unused(docs, "language"), _unused(docs, "certainty")
    found = language_id.identify_languages(docs, model, prediction=language, score=score)
    kept = (F.col(language) != language_id.UNKNOWN) & (F.col(score) >= LEAST_LANGUAGE_SCORE)
    return found.where(kept).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules, and their host's common lines from the others.

    A column ``n_chars`` follows the text.
    """
    rows, row = _numbered(docs)
    change = _unused(rows, "change")
    verdicts = line_quality.quality_verdicts(rows, id_column=row).where(~F.col("kept") | F.col("common_lines").isNotNull())
    changes = verdicts.select(F.col("doc_id").alias(row), F.struct("kept", "common_lines").alias(change))
    kept = rows.join(changes, row, "left").where(F.coalesce(F.col(change)["kept"], F.lit(True)))
    lines = F.col(change)["common_lines"]
    kept = kept.withColumn("text", line_quality.without_lines(F.col("text"), lines))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(lines.isNull(), F.col("n_chars")).otherwise(length))
    return kept.select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group with equal texts, and one row of it."""
    rows, row = _numbered(docs)
    verdicts = exact_dedup.exact_duplicates(rows.select(F.struct("doc_id", row).alias("key"), "text"), id_column="key")
    rejected = verdicts.where(~F.col("kept")).select(F.col("doc_id")[row].alias(row))
    return rows.join(rejected, row, "left_anti").select(*docs.columns)


def distinct_enough(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of it."""
    rows, row = _numbered(docs)
    groups = simhash.near_duplicates(rows, id_column=row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    first = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first")[row].alias(row)), row, "left_semi").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return packing.pack_pieces(packing.token_pieces(docs, default_tokenizer("word_bpe_49k.json"), END_TOKEN))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_enough),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder and read again."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
