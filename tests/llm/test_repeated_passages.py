from feedlens.llm import repeated_passages
from feedlens.llm.suffix_automaton import SuffixAutomaton
from tests.llm.conftest import ODD, sentence


def by_brute_force(rows, width):
    """Compare every window with those of all documents with smaller ids; null ids count as largest."""
    def order(i):
        return float("inf") if i is None else i

    out = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        earlier = set()
        for other, other_text in rows:
            if order(other) < order(doc_id):
                them = (other_text or "").encode().split()
                earlier |= {tuple(them[i : i + width]) for i in range(len(them) - width + 1)}
        gone = set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in earlier:
                gone.update(range(i, i + width))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc_id, kept, len(words), len(gone)))
    return sorted(out, key=repr)


def test_passages_match_brute_force(make_docs):
    shared, other = sentence(1, 60), sentence(2, 55)
    rows = [
        *ODD,
        (20, f"{sentence(3, 40)} {shared} {sentence(4, 30)}"),
        (21, f"{shared} {sentence(5, 80)} {other}"),
        (22, f"{sentence(6, 10)} {other} {shared} {other}"),
        (23, f"{sentence(6, 10)} {other} {shared} {other}"),
        (24, sentence(1, 49)),
        (25, "again " * 300),
        (26, "once " + "again " * 120),
        (-3, f"{other} tail"),
        (None, shared),
        (None, shared),
    ]
    found = repeated_passages.remove_repeated_passages(make_docs(rows).withColumnRenamed("lang", "words"))
    assert sorted(map(tuple, found.collect()), key=repr) == by_brute_force(rows, 50)


def test_a_busy_anchor_is_dealt_to_several_tasks(make_docs, monkeypatch):
    monkeypatch.setattr(repeated_passages, "ANCHOR_CELLS", 3)
    rows = [(i, f"{sentence(100 + i, 12)} {sentence(1, 60)} {sentence(200 + i, 12)}") for i in range(12)]
    found = repeated_passages.remove_repeated_passages(make_docs(rows))
    assert sorted(map(tuple, found.collect()), key=repr) == by_brute_force(rows, 50)


def test_no_documents(make_docs):
    assert repeated_passages.remove_repeated_passages(make_docs([])).collect() == []


def test_automaton_knows_the_first_owner_of_each_run():
    sequences = {1: "abcabxabcd", 2: "bcabca", 5: "xabcdx", 7: "aaaa"}
    automaton = SuffixAutomaton()
    for owner, text in sequences.items():
        automaton.add(text, owner)
    for text in ("abcabcabxabcdxaaa", "xaabbccdd", "zzabz", ""):
        for width in (1, 2, 3, 4):
            expected = []
            for end in range(1, len(text) + 1):
                run = text[end - width : end] if end >= width else None
                expected.append(next((o for o, s in sequences.items() if run and run in s), None))
            assert list(automaton.owners(text, width)) == expected
