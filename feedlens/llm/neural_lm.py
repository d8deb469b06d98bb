"""Scoring texts with a log-bilinear language model.

The model predicts a token's class from the two tokens before it.  Classes are
the most frequent words, the end of a text, and one class for all other words.
A context's vector is the sum of its words' vectors, weighted by position, and
a class scores its product with the class's own vector, plus a bias.

Training uses noise-contrastive estimation: the model learns to tell each token
from tokens drawn by frequency, which needs no sum over all classes.  Every task
trains on its own part of the corpus from the same start, and the parameters
are averaged by the number of tokens behind them.

There are few distinct contexts of classes, so matrix products over all of them
give the exact normalisers, and with them proper probabilities.  A word of the
shared class gets that class's probability times its smoothed share of the
class's counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import Shared, saved, slices, text_of

CLASSES = 1024
DIMENSIONS = 32
NOISE_SAMPLES = 64
BATCH_TOKENS = 4096
LEARNING_RATE = 0.15
#: Words whose counts every task holds; the counts of all others are joined.
HELD_WORDS = 200_000
#: Tasks that add up the parameters of all trainers, one after the other; as many rows reach the driver.
AVERAGING_TASKS = 16
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
OTHER, END = 0, 1


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case (bytes methods touch ASCII only)."""
    return text.lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """word and n over the binary column ``text``."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                held.update(words_of(text))
            if len(held) > COUNTED_WORDS:
                yield _columns(word=(held.keys(), pa.binary()), n=(held.values(), pa.int64()))
                held.clear()
        yield _columns(word=(held.keys(), pa.binary()), n=(held.values(), pa.int64()))

    return texts.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _columns(**columns: tuple[Iterable, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(v), t) for v, t in columns.values()], list(columns))


@dataclass
class LogBilinear:
    """Parameters: vectors of context words, weights of the two positions, vectors and biases of classes."""

    context: np.ndarray
    positions: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, frequency: np.ndarray, dimensions: int = DIMENSIONS) -> LogBilinear:
        """Predicts each class by its frequency, whatever the context."""
        draw = np.random.default_rng(5)
        size = (len(frequency), dimensions)
        return cls(
            draw.normal(0, 0.1, size).astype(np.float32),
            np.ones((2, dimensions), np.float32),
            draw.normal(0, 0.1, size).astype(np.float32),
            np.log(frequency).astype(np.float32),
        )

    def contexts(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self.context[before] * self.positions[0] + self.context[last] * self.positions[1]

    def normalisers(self) -> np.ndarray:
        """Log of the summed exponents over all classes, for every context (before, last)."""
        out = np.empty((len(self.bias),) * 2, np.float32)
        last = np.arange(len(self.bias))
        for before in last:
            scores = self.contexts(np.full(len(last), before), last) @ self.target.T + self.bias
            top = scores.max(axis=1)
            out[before] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        return out


class NoiseContrastiveTrainer:
    """Adagrad on the noise-contrastive loss, with noise shared by the tokens of a batch."""

    def __init__(self, model: LogBilinear, frequency: np.ndarray, seed: int):
        self.model = LogBilinear(*(x.copy() for x in vars(model).values()))
        self.steps = [np.full(x.shape, 1e-2, np.float32) for x in vars(model).values()]
        self.noise = np.random.default_rng(seed)
        self.cumulated = np.cumsum(frequency)
        self.log_noise = np.log(frequency).astype(np.float32)

    def train(self, before: np.ndarray, last: np.ndarray, word: np.ndarray) -> None:
        m, n = self.model, len(word)
        drawn = np.searchsorted(self.cumulated, self.noise.random(NOISE_SAMPLES) * self.cumulated[-1]).clip(0, len(m.bias) - 1)
        vectors = m.contexts(before, last)
        # Chance that a token comes from the text rather than from NOISE_SAMPLES draws of noise.
        own = (vectors * m.target[word]).sum(axis=1) + m.bias[word] - self.log_noise[word]
        other = vectors @ m.target[drawn].T + m.bias[drawn] - self.log_noise[drawn]
        weight = np.log(np.float32(NOISE_SAMPLES))
        own_error = _sigmoid(own - weight) - 1
        other_error = _sigmoid(other - weight)

        back = own_error[:, None] * m.target[word] + other_error @ m.target[drawn]
        size = len(m.bias)
        target = _sums(word, own_error[:, None] * vectors, size)
        np.add.at(target, drawn, other_error.T @ vectors)
        bias = np.bincount(word, own_error, size)
        np.add.at(bias, drawn, other_error.sum(axis=0))
        context = _sums(before, back * m.positions[0], size) + _sums(last, back * m.positions[1], size)
        positions = np.stack([(back * m.context[x]).sum(axis=0) for x in (before, last)])
        for value, gradient, seen in zip(vars(m).values(), (context, positions, target, bias), self.steps):
            gradient = (gradient / n).astype(np.float32) * 50
            seen += gradient * gradient
            value -= LEARNING_RATE * gradient / np.sqrt(seen)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the values' lines by row number."""
    width = values.shape[1]
    places = (rows[:, None] * width + np.arange(width)).ravel()
    return np.bincount(places, values.ravel(), size * width).reshape(size, width)


class Vocabulary:
    """The most frequent words by rank, with their counts; the first ones are classes of their own."""

    def __init__(self, words: list[bytes], counts: np.ndarray, texts: int, total: int, distinct: int, classes: int = CLASSES):
        self.ranks = dict(zip(words, range(len(words))))
        self.own = min(len(words), classes - 2)  # classes from 2 on
        self.log_counts = np.log10(counts + 1.0)
        self.log_end = np.log10(texts + 1.0)
        self.texts, self.total, self.distinct = texts, total + texts, distinct + (texts > 0)
        shared = total - counts[: self.own].sum()
        #: Smoothed count of all words without a class of their own, and of the unseen one.
        self.shared_mass = float(shared + distinct - self.own + 1)
        frequency = np.concatenate([[shared, texts], counts[: self.own]]) + 1.0
        self.frequency = frequency / frequency.sum()

    def stream(self, texts: list[bytes]) -> Stream:
        words = [words_of(text) for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ranks = np.fromiter(map(self.ranks.get, chain.from_iterable(words), repeat(-1)), np.int64, int(sizes.sum()))
        return Stream(words, sizes, ranks, np.where((ranks >= 0) & (ranks < self.own), ranks + 2, OTHER))


class Stream:
    """The tokens of some texts in a row, each text closed by its end."""

    def __init__(self, words: list[list[bytes]], sizes: np.ndarray, ranks: np.ndarray, classes: np.ndarray):
        self.words, self.sizes, self.ranks = words, sizes, ranks
        self.text = np.repeat(np.arange(len(sizes)), sizes)  # of each word
        ends = np.cumsum(sizes + 3)
        line = np.full(int(ends[-1]) if len(ends) else 0, END)  # two ends stand before each text
        line[np.arange(len(ranks)) + 3 * self.text + 2] = classes
        at = np.ones(len(line), bool)
        at[ends - sizes - 3] = at[ends - sizes - 2] = False
        at = np.flatnonzero(at)
        self.before, self.last, self.word = line[at - 2], line[at - 1], line[at]
        self.text_of_token = np.repeat(np.arange(len(sizes)), sizes + 1)


def collect_vocabulary(counts: DataFrame, texts: int, held: int = HELD_WORDS) -> Vocabulary:
    """The vocabulary from a table of word counts; at most ``held`` words come to the driver."""
    # By the binary digits of their counts, so that only words near the top are sorted and gathered.
    digits = F.length(F.bin("n"))
    by_digits = counts.groupBy(digits.alias("digits")).agg(F.sum("n"), F.count("*")).orderBy(F.desc("digits")).collect()
    total, distinct = (sum(row[i] for row in by_digits) for i in (1, 2))
    least = next((row.digits for row, n in zip(by_digits, accumulate(row[2] for row in by_digits)) if n >= held), 0)
    top = counts.where(digits >= least).orderBy(F.desc("n"), "word").limit(held).toArrow()
    order = np.lexsort((np.arange(len(top)), -np.asarray(top["n"], np.int64)))
    words = top["word"].to_pylist()
    return Vocabulary([bytes(words[i]) for i in order], np.asarray(top["n"], np.int64)[order], texts, total, distinct)


def train(texts: DataFrame, vocabulary: Vocabulary, rounds: int = 1) -> LogBilinear:
    """Train on all texts (binary column ``text``), each task on its own part, and average."""
    model = LogBilinear.start(vocabulary.frequency)
    for turn in range(rounds):
        start = Shared(texts.sparkSession, (vocabulary, model))

        def trained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, first = start.value
            trainer = NoiseContrastiveTrainer(first, words.frequency, seed=TaskContext.get().partitionId() + 1)
            seen = 0
            for batch in slices(batches, "text"):
                stream = words.stream(batch.column("text").to_pylist())
                for at in range(0, len(stream.word), BATCH_TOKENS):
                    part = slice(at, at + BATCH_TOKENS)
                    trainer.train(stream.before[part], stream.last[part], stream.word[part])
                seen += len(stream.word)
            yield _weighted([(seen, np.concatenate([x.ravel() for x in vars(trainer.model).values()]).astype(np.float64))])

        def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in (0, 1))))
            yield _weighted((n, np.frombuffer(values)) for n, values in rows)

        schema = "tokens long, parameters binary"
        parts = texts.mapInArrow(trained, schema).repartition(AVERAGING_TASKS).mapInArrow(added, schema).collect()
        summed = _weighted((row["tokens"], np.frombuffer(row["parameters"])) for row in parts).to_pylist()[0]
        if summed["tokens"]:
            model = _unflattened(np.frombuffer(summed["parameters"]), model)
    return model


def _weighted(rows: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """One row with the mean of parameter lists, weighted by tokens."""
    tokens, total = 0, np.zeros(0)
    for n, values in rows:
        if n:
            total = total + n * values if tokens else n * values
            tokens += n
    return _columns(tokens=([tokens], pa.int64()), parameters=([(total / max(tokens, 1)).tobytes()], pa.binary()))


def _unflattened(values: np.ndarray, like: LogBilinear) -> LogBilinear:
    parts = np.split(values.astype(np.float32), np.cumsum([x.size for x in vars(like).values()])[:-1])
    return LogBilinear(*(part.reshape(x.shape) for part, x in zip(parts, vars(like).values())))


def score_texts(
    docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", held_words: int = HELD_WORDS
) -> DataFrame:
    """Learn from the rows that are not ``held_out``, and score every row.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that
    training rows hold), train_tokens, base_score (smoothed word frequencies) and
    score (the model), both as log10 probability of the whole text.  A null text
    has just its end; a null condition counts as false.  Rows that repeat are
    scored each.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_of(text_column).cast("binary").alias("text"),
    )
    training = texts.where(~F.col("held_out")).select("text")
    counts = saved(word_counts(training))
    vocabulary = collect_vocabulary(counts, training.count(), held_words)
    model = train(training, vocabulary)
    shared = Shared(docs.sparkSession, (vocabulary, model, model.normalisers()))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, own, normalisers = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            stream = words.stream(batch.column("text").to_pylist())
            size = len(stream.sizes)
            logs = _log_probabilities(own, normalisers, stream)
            held = stream.ranks >= 0
            base = np.where(held, words.log_counts[stream.ranks], 0) if len(words.log_counts) else np.zeros(len(held))
            other = np.where(stream.ranks >= words.own, base, 0)
            in_class = np.bincount(stream.text, (stream.ranks < 0) | (stream.ranks >= words.own), size)
            score = np.bincount(stream.text_of_token, logs, size) / np.log(10)
            score += np.bincount(stream.text, other, size) - in_class * np.log10(words.shared_mass)
            rows = np.arange(row, row + size)
            row += size
            yield _columns(
                row=(rows, pa.int64()),
                word=([b" %d" % r for r in rows], pa.binary()),  # no word has a space, so it joins nothing
                k=(np.zeros(size, np.int64), pa.int64()),
                doc_id=(batch.column("doc_id").to_pylist(), pa.int64()),
                held_out=(batch.column("held_out").to_pylist(), pa.bool_()),
                n_tokens=(stream.sizes + 1, pa.int64()),
                n_known=(np.bincount(stream.text, held, size).astype(np.int64) + (words.texts > 0), pa.int64()),
                base=(np.bincount(stream.text, base, size) + words.log_end, pa.float64()),
                score=(score, pa.float64()),
            )
            flat = list(chain.from_iterable(stream.words))
            rare = Counter((int(stream.text[i]), flat[i]) for i in np.flatnonzero(~held).tolist())
            none = [None] * len(rare)
            yield _columns(
                row=([int(rows[text]) for text, _ in rare], pa.int64()),
                word=([word for _, word in rare], pa.binary()),
                k=(rare.values(), pa.int64()),
                **{c: (none, t) for c, t in zip(("doc_id", "held_out", "n_tokens", "n_known", "base", "score"), NONE_TYPES)},
            )

    schema = "row long, word binary, k long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"
    least = int(round(10 ** vocabulary.log_counts[-1])) - 1 if len(vocabulary.log_counts) else 0
    log_count = F.col("k") * F.log10(F.coalesce("n", F.lit(0)) + 1)
    sums = (
        texts.mapInArrow(scored, schema)
        .join(counts.where(F.col("n") <= least), "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("held_out").alias("held_out"),
            F.max("n_tokens").alias("n_tokens"),
            (F.max("n_known") + F.sum(F.when(F.col("n") > 0, F.col("k")).otherwise(0))).alias("n_known"),
            (F.max("base") + F.sum(log_count)).alias("base"),
            (F.max("score") + F.sum(log_count)).alias("score"),
        )
    )
    everything = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * everything).alias("base_score"),
        "score",
    )


NONE_TYPES = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())


def _log_probabilities(model: LogBilinear, normalisers: np.ndarray, stream: Stream) -> np.ndarray:
    out = np.empty(len(stream.word))
    for at in range(0, len(out), 1 << 15):
        before, last, word = (x[at : at + (1 << 15)] for x in (stream.before, stream.last, stream.word))
        scores = np.einsum("ij,ij->i", model.contexts(before, last), model.target[word]) + model.bias[word]
        out[at : at + (1 << 15)] = scores - normalisers[before, last]
    return out
