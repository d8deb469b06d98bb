"""The operators applied to a folder of tables, with digests in place of bulky results."""

from __future__ import annotations

import hashlib
import uuid
from array import array

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    chunk_encoding,
    collocations,
    exact_dedup,
    language_id,
    license_scan,
    line_quality,
    neural_lm,
    packing,
    page_outcomes,
    repeated_passages,
    simhash,
    token_blocks,
    url_filter,
)
from feedlens.llm.common import default_tokenizer, read_table
from feedlens.sources.sinks import output_root


#: Sites with a fixed verdict; the longest rule that covers a page counts.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _held_out(folds: int) -> Column:
    """A fixed share of the documents (those with remainder 2) that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def _encoding_digests(encoder, ids: list[bytes]) -> dict[str, list]:
    numerals = list(map(str, range(len(encoder.tokens))))
    decimal = (" ".join(map(numerals.__getitem__, array("I", x))) for x in ids)
    return {
        "n_tokens": [len(x) // 4 for x in ids],
        "ids_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decimal],
        "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in encoder.decode(ids)],
    }


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text decoded from these."""
    return chunk_encoding.encode_documents(
        read_table(spark, folder, "documents"),
        tokenizer or default_tokenizer("word_bpe_49k.json"),
        _encoding_digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def stored_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, end_token: int = 2) -> DataFrame:
    """Write all documents as a new dataset of token blocks and read every document's ids back."""
    path = f"{output_root(spark, folder)}/token-blocks-{uuid.uuid4().hex}"
    tokenizer = tokenizer or default_tokenizer("byte_bpe_50k.json")
    token_blocks.write_token_blocks(read_table(spark, folder, "documents"), path, tokenizer, end_token)
    return token_blocks.document_digests(token_blocks.read_token_blocks(spark, path))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, end_token: int = 1) -> DataFrame:
    """Where each document's tokens go in training sequences of 4096 tokens."""
    tokenizer = tokenizer or default_tokenizer("word_bpe_49k.json")
    return packing.pack_pieces(packing.token_pieces(read_table(spark, folder, "documents"), tokenizer, end_token))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url, by site rules or by what its host's fetched pages were worth."""
    pages = read_table(spark, folder, "pages")
    return url_filter.filter_urls(pages, page_outcomes.page_outcomes(pages), SITE_RULES)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under the log-bilinear model, which learns from six of seven folds."""
    return neural_lm.score_texts(read_table(spark, folder, "documents"), _held_out(7))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the groups that near copies form."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and whether it stays, with the SHA-256 of its text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    docs = read_table(spark, folder, "documents").withColumn("text_sha256", digest)
    return exact_dedup.exact_duplicates(docs, carried=("text_sha256",))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from three of four folds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", _held_out(4).alias("held_out"))
    model = language_id.fit_languages(docs.where(~F.col("held_out")).select("doc_id", "text", "lang"))
    return language_id.identify_languages(docs.select("doc_id", "text", "held_out"), model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line statistics of every document and the verdict of the quality rules."""
    return line_quality.quality_verdicts(read_table(spark, folder, "documents")).drop("common_lines")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and licences found in every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's strongest phrases with the counts behind their scores."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to passages of earlier documents, with the SHA-256 of the text that stays."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
