import random
import re
from collections import Counter

import pytest

from feedlens.llm import collocations
from feedlens.llm.count_automaton import build, union
from tests.llm.conftest import ODD, SCHEMA


def by_brute_force(rows, least, top):
    """Count every run of up to five words within pieces."""
    counts, n = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, of in counts.items():
        found = {p: a for p, a in of.items() if a >= least and len(p) > 1}
        inside = {p[i : i + k] for p in found for k in range(2, len(p)) for i in range(len(p) - k + 1) if found[p] >= of[p[i : i + k]]}
        ranked = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [5, 2000])
def test_phrases_match_brute_force(spark, monkeypatch, top):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 500)
    draw = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "été", "ß", "a\x1cb", "<b>", "in", "time"]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", " ", "\t", "  ", ", ", "\r\n", ".", "\x0b"]) for _ in range(30))
        rows.append((draw.choice(["en", "fr", None]), text + " in new york city the"))
    rows += [("en", text) for _, text in ODD]
    docs = spark.createDataFrame([(i, text, lang, None, None, None) for i, (lang, text) in enumerate(rows)], SCHEMA)
    found = collocations.collocations(docs.withColumnRenamed("source", "n"), least=12, top=top)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, 12, top)


def test_no_phrases(make_docs):
    assert collocations.collocations(make_docs([])).collect() == []
    assert collocations.collocations(make_docs(ODD[:5])).collect() == []


def test_union_sums_counts_and_drops_rare_phrases():
    one = build([(1, b"a", 4), (2, b"b", 3), (3, b"c", 1), (1, b"d", 4), (2, b"b", 3), (3, b"c", 1)])
    two = build([(1, b"a", 2), (2, b"b", 1), (2, b"x", 1), (1, b"e", 1)])
    assert len(one) == 4  # equal endings are kept once
    every = {(b"a",): 6, (b"a", b"b"): 4, (b"a", b"b", b"c"): 1, (b"a", b"x"): 1, (b"d",): 4, (b"d", b"b"): 3, (b"d", b"b", b"c"): 1, (b"e",): 1}
    assert list(union([one, two])) == sorted(every.items())
    assert dict(union([one, two], 3)) == {phrase: n for phrase, n in every.items() if n >= 3}
