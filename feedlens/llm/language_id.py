"""Language identification in two steps: the family first, then the language within it.

A linear support vector machine for each family separates it from the others.
Within a family, one for each pair of languages tells close relatives apart, and
the language that wins most of its pairs is taken.  Texts are described by the
frequencies of hashed byte trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.common import Shared, slices, text_of

#: Families of ISO 639-1 codes.  Any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
    "baltic": ["lt", "lv"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indic": ["hi", "bn", "mr", "ne", "ur", "pa", "gu"],
    "semitic": ["ar", "he", "mt"],
    "malayic": ["id", "ms"],
}
FEATURES = 4096
#: Labelled texts that the classifiers are fitted on, for each language.
SAMPLE_TEXTS = 600
UNKNOWN = "und"


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of the lower-case UTF-8 bytes occurs."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    codes = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)


def features(counts: np.ndarray) -> np.ndarray:
    """Square roots of the counts, scaled to length one, and a constant."""
    rooted = np.sqrt(counts, dtype=np.float32)
    rooted /= np.maximum(np.linalg.norm(rooted, axis=-1, keepdims=True), 1e-9)
    return np.concatenate([rooted, np.ones((*rooted.shape[:-1], 1), np.float32)], axis=-1)


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, steps: int = 300) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, both classes weighted alike.

    Accelerated gradient descent.  The weights come scaled so that a logistic
    function of the margin fits the probability of the class.
    """
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    balance = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32) * cost * 100
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature, by power iteration
        probe = x.T @ (balance * (x @ probe))
        largest = float(np.linalg.norm(probe))
        probe /= largest
    rate = 1 / (1 + 2 * 1.1 * largest)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(1 - sign * (x @ ahead), 0)
        moved = ahead - rate * (ahead - 2 * (x.T @ (balance * short * sign)))
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    margins = sign * (x @ weights)
    slopes = np.linspace(0.5, 8, 16)
    loss = [float(np.sum(balance * np.logaddexp(0, -s * margins))) for s in slopes]
    return weights * slopes[int(np.argmin(loss))]


class LanguageModel:
    """Family classifiers, and pairwise ones within each family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        names = {language: family for family, members in FAMILIES.items() for language in members}
        self.families: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            self.families.setdefault(names.get(language, language), []).append(language)
        groups = list(self.families.values())
        self.family_weights = np.stack([fit_svm(x, np.isin(languages, g)) for g in groups]) if len(groups) > 1 else None
        self.pairs = {}
        for group in groups:
            for a, b in combinations(group, 2):
                rows = np.isin(languages, [a, b])
                self.pairs[a, b] = fit_svm(x[rows], languages[rows] == a)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row, and a score from 0 to 1."""
        groups = list(self.families.values())
        best, score = np.zeros(len(x), int), np.ones(len(x))
        if self.family_weights is not None:
            sure = _logistic(x @ self.family_weights.T)
            best, score = sure.argmax(axis=1), sure.max(axis=1)
        out = np.empty(len(x), object)
        for k, group in enumerate(groups):
            rows = np.flatnonzero(best == k)
            votes = np.zeros((len(rows), len(group)), int)
            chances = np.zeros((len(rows), len(group)))
            for (i, a), (j, b) in combinations(enumerate(group), 2):
                sure = _logistic(x[rows] @ self.pairs[a, b])
                votes[:, i] += sure > 0.5
                votes[:, j] += sure <= 0.5
                chances[:, i] += sure
                chances[:, j] += 1 - sure
            first = (votes + chances / (len(group) + 1)).argmax(axis=1)  # chances settle equal votes
            out[rows] = np.array(group, object)[first]
            if len(group) > 1:
                score[rows] *= chances[np.arange(len(rows)), first] / (len(group) - 1)
        return out, score


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def fit_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang", texts: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Fit the classifiers on about ``texts`` labelled texts of each language.

    A hash of the text and its row decides which ones, so it is the same sample
    each time, spread over the whole table.  Rows without a language or without a
    letter don't count.  None if no row is left.
    """
    labelled = docs.select(F.struct(*docs.columns).alias("row"), text_of(text_column).alias("text"), F.col(language_column).alias("language"))
    labelled = labelled.where(F.col("language").isNotNull())
    sizes = {r["language"]: r["count"] for r in labelled.groupBy("language").count().toLocalIterator()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for language, size in sizes.items():
        share = F.when(F.col("language") == language, texts / size).otherwise(share)
    drawn = labelled.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < share * 1_000_000).select("language", "text")

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [(a, trigram_counts(b)) for a, b in zip(*(batch.column(i).to_pylist() for i in (0, 1))) if has_letter(b)]
            places = [np.flatnonzero(counts) for _, counts in rows]
            yield pa.RecordBatch.from_pydict(
                {
                    "language": pa.array([a for a, _ in rows], pa.string()),
                    "places": pa.array([p.astype("<u2").tobytes() for p in places], pa.binary()),
                    "counts": pa.array([c[p].astype("<u4").tobytes() for (_, c), p in zip(rows, places)], pa.binary()),
                }
            )

    rows = drawn.mapInArrow(described, "language string, places binary, counts binary").collect()
    if not rows:
        return None
    rows.sort()
    counts = np.zeros((len(rows), FEATURES), np.uint32)
    for line, row in zip(counts, rows):
        line[np.frombuffer(row["places"], "<u2")] = np.frombuffer(row["counts"], "<u4")
    return LanguageModel(features(counts), np.array([row["language"] for row in rows], object))


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, text_column: str = "text", prediction: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Add the columns ``prediction`` and ``score`` (0 to 1) to each row, in place of any with these names.

    The text alone decides.  Texts without a letter, null ones too, are ``und``
    with score 0, and so is everything without a model.
    """
    docs = docs.drop(prediction, score)
    shared = Shared(docs.sparkSession, model)
    names = [*docs.columns, prediction, score]
    place = docs.columns.index(text_column)

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in slices(batches, text_column):
            texts = [x or "" for x in batch.column(place).to_pylist()]
            known = [i for i, text in enumerate(texts) if own and has_letter(text)]
            languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known:
                languages[known], scores[known] = own.predict(features(np.stack([trigram_counts(texts[i]) for i in known])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores)], names)

    added = [T.StructField(prediction, T.StringType()), T.StructField(score, T.DoubleType())]
    return docs.mapInArrow(predicted, T.StructType([*docs.schema.fields, *added]))
