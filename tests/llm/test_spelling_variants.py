import re
from collections import Counter

import numpy as np
import pytest

from feedlens.llm import spelling_variants
from feedlens.llm.fm_index import WordIndex
from tests.llm.conftest import ODD


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_brute_force(texts, least_length=5, least_count=3):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= least_length and c >= least_count}
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


# Made-up misspellings.
WORDS = {
    "received": 40, "recieved": 9, "receved": 9, "receeved": 4, "receive": 18, "eceived": 3, "receivedd": 3,
    "Straße": 12, "strasse": 4, "Strase": 5, "straÿe": 3, "aaaaa": 20, "aaaaaa": 9, "aaaaaaa": 4, "baaaaa": 3,
    "tests": 8, "texts": 4, "tesst": 3, "nexts": 4, "ÉCOLE": 6, "éCOLE": 3, "lone": 50, "single": 5, "seldom": 2,
}


@pytest.mark.parametrize("group_words", [spelling_variants.GROUP_WORDS, 10])
def test_variants_match_brute_force(make_docs, monkeypatch, group_words):
    monkeypatch.setattr(spelling_variants.near_words, "__defaults__", (group_words,))
    texts = [" ".join([w] * n) for w, n in WORDS.items()] + [text for _, text in ODD] + ["一tests二tests", "x" * 3000 + " x" * 3]
    found = spelling_variants.spelling_variants(make_docs(list(enumerate(texts))).withColumnRenamed("lang", "word"))
    assert sorted(map(tuple, found.collect())) == by_brute_force(texts)


def test_no_words(make_docs):
    assert spelling_variants.spelling_variants(make_docs([])).collect() == []
    assert spelling_variants.spelling_variants(make_docs([(1, None), (2, "a b")])).collect() == []


def test_index_finds_all_words_with_one_error_in_front():
    letters = np.random.RandomState(3)
    words = sorted({"".join(letters.choice(list("abc"), letters.randint(3, 8))) for _ in range(400)})
    index = WordIndex(words)
    queries = [*words[::3], "abdab", "zzzzz"]
    exact = np.array([len(q) - len(q) // 2 for q in queries])
    found = set(zip(*(x.tolist() for x in index.one_error(queries, exact))))
    expected = set()
    for i, (q, e) in enumerate(zip(queries, exact.tolist())):
        start, end = q[: len(q) - e], q[len(q) - e :]
        expected |= {(i, k) for k, w in enumerate(words) if w.endswith(end) and one_apart(start, w[: len(w) - e])}
    assert found == expected
