import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from feedlens.llm import neural_lm

from .conftest import ODD


def phrases(seed, count):
    """Made-up text in which each word decides the next one."""
    after = {"the": "cat", "cat": "sat", "sat": "on", "on": "a", "a": "mat", "mat": "the"}
    state, word, out = seed, "the", []
    for _ in range(count):
        state = (state * 1103515245 + 12345) % 2**31
        word = after[word] if state % 10 else list(after)[state // 10 % 6]
        out.append(word)
    return " ".join(out)


def test_scores_match_counts_and_beat_frequencies(make_docs):
    rows = [*ODD, *((100 + k, phrases(k, 400)) for k in range(120)), (300, "Rare rare words the")]
    held = F.col("doc_id") % 5 == 0
    got = neural_lm.score_texts(make_docs(rows), held).collect()
    assert len(got) == len(rows)
    tokens = [(i, [*(text or "").encode().lower().split(), None]) for i, text in rows]
    counts = Counter(w for i, words in tokens if i is None or i % 5 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    want = Counter()
    for i, words in tokens:
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        want[i, i is not None and i % 5 == 0, len(words), sum(w in counts for w in words), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    fresh = [r for r in got if r.held_out and r.doc_id >= 100 and r.doc_id < 300]
    assert sum(r.score for r in fresh) > 0.9 * sum(r.base_score for r in fresh)


def test_rare_words_are_joined_with_their_counts(make_docs):
    rows = [(k, f"the cat number {k % 4} {'x' * (k % 3)}") for k in range(1, 30)]
    few = {r.doc_id: r for r in neural_lm.score_texts(make_docs(rows), F.lit(False), held_words=3).collect()}
    all_held = {r.doc_id: r for r in neural_lm.score_texts(make_docs(rows), F.lit(False)).collect()}
    assert all(math.isclose(few[k].base_score, all_held[k].base_score, rel_tol=1e-9) and few[k].n_known == all_held[k].n_known for k in few)


def test_probabilities_of_a_context_sum_to_one():
    model = neural_lm.LogBilinear.start(np.array([0.5, 0.3, 0.2]))
    before, last = np.array([0, 2]), np.array([1, 1])
    scores = model.contexts(before, last) @ model.target.T + model.bias
    assert np.allclose(np.exp(scores - model.normalisers()[before, last][:, None]).sum(axis=1), 1, atol=1e-5)


def test_nothing_to_learn_from(make_docs):
    assert neural_lm.score_texts(make_docs([]), F.lit(True)).count() == 0
    got = neural_lm.score_texts(make_docs([(1, "a b")]), F.lit(True)).first()
    assert (got.n_tokens, got.n_known, got.train_tokens) == (3, 0, 0)
    assert got.base_score == 0.0
