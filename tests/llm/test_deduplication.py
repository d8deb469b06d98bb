import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedlens.llm import exact_dedup, queries, simhash
from feedlens.llm.components import component_roots

from .conftest import ODD, sentence


def test_exact_groups_match_comparison_of_whole_texts(make_docs):
    same_start = sentence(1, 200)
    rows = [*ODD, (20, same_start + "a"), (21, same_start + "b"), (22, same_start + "a"), *((k, "copy " * 60) for k in range(30, 70))]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    want = Counter()
    for i, text in rows:
        ids = groups[text or ""]
        keep = max((x for x in ids if x is not None), default=None)
        want[i, keep, len(ids), i == keep] += 1
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(make_docs(rows)).collect())
    assert got == want


def test_exact_duplicates_of_an_empty_table(make_docs):
    assert exact_dedup.exact_duplicates(make_docs([])).count() == 0


def test_each_row_has_the_digest_of_its_own_text(spark, make_docs, tmp_path):
    rows = [*ODD, (None, "no id either"), (5, "another text under the same id")]
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.duplicate_documents(spark, str(tmp_path)).collect()
    want = Counter((i, hashlib.sha256((text or "").encode()).hexdigest()) for i, text in rows)
    assert Counter((r.doc_id, r.text_sha256) for r in got) == want


def linked(prints, distance):
    """Each fingerprint's smallest reachable one, by comparing all pairs."""
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("distance, block_rows", [(3, 50_000), (3, 7), (5, 50_000)])
def test_links_connect_what_all_pairs_connect(spark, distance, block_rows):
    draw = np.random.default_rng(distance)
    prints = set()
    for _ in range(25):  # made-up families around a centre, with up to distance + 2 bits changed
        centre = int(draw.integers(0, 2**63))
        for _ in range(6):
            bits = draw.choice(63, int(draw.integers(0, distance + 3)), replace=False)
            prints.add(centre ^ sum(1 << int(b) for b in bits))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    edges = simhash.links(frame, distance, block_rows)
    assert all((r.a ^ r.b).bit_count() <= 64 for r in edges.collect())
    found = {r.node: r.root for r in component_roots(edges).collect()}
    assert {p: found.get(p, p) for p in prints} == linked(prints, distance)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in component_roots(edges).collect()}
    assert found == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}


def test_near_duplicates_group_copies_and_odd_rows(make_docs):
    text = sentence(4, 400)
    rows = [*ODD, (20, text), (21, text.upper()), (22, text.replace(" ", "\n")), (23, sentence(5, 400))]
    got = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(make_docs(rows)).collect()]
    assert len(got) == len(rows)
    found = {i: (f, c) for i, f, c in got}
    assert found[1] == found[2] == found[3] == ("0" * 16, 1)
    assert {found[i][1] for i in (20, 21, 22)} == {20}
    assert found[23][1] == 23
    assert found[5][1] == 4
    assert simhash.near_duplicates(make_docs([])).count() == 0


def test_dense_bucket_yields_no_pairs():
    ring = simhash.Ring(3)
    members = np.array([1 << k for k in range(16, 64)] + [0], np.uint64)
    ties = [(len(others), first) for others, first in ring.clusters(members, 0)]
    assert sum(n for n, _ in ties) < len(members)
