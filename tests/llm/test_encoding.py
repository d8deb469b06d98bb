import os
import zlib
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlens.llm import chunk_encoding, packing, token_blocks
from feedlens.llm.encoding import WordEncoder

from .conftest import ODD, sentence

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected(name, texts):
    found = Tokenizer.from_file(path_of(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [x.ids for x in found]


@pytest.fixture(scope="module", params=FILES)
def encoder(request):
    with open(path_of(request.param), encoding="utf-8") as file:
        json = file.read()
    return WordEncoder(json, memory_words=500), Tokenizer.from_str(json)


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("aB cé. \n\t'sİΣ!$<|>1\0́　中"), max_size=40), max_size=5))
def test_words_encode_like_whole_texts(encoder, texts):
    own, library = encoder
    texts = [*texts, "<|endoftext|>. The 'll They'll we're."]
    assert [array("I", x).tolist() for x in own.encode(texts)] == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("aé.\n\n  \r\x1c\x85\xa0\u1680\u2003\u2028\u3000\u3042ſ"), max_size=12), max_size=6))
def test_white_space_of_any_kind_encodes_like_whole_texts(encoder, texts):
    own, library = encoder
    assert [array("I", x).tolist() for x in own.encode(texts)] == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_a_word_is_looked_up_once_for_all_texts(encoder):
    own, _ = encoder
    asked = []

    class Counted(dict):
        def get(self, word):
            asked.append(word)
            return super().get(word)

    own.memory = Counted(own.memory)
    own.encode(["so is this and so is that.\nso is it"] * 50)
    assert len(asked) == len(set(asked))


def test_decodes_like_the_library(encoder):
    own, library = encoder
    ids = library.encode("Some text, with <|endoftext|> and é.", add_special_tokens=False).ids
    assert own.decode([array("I", ids).tobytes()]) == [library.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize("name", FILES)
def test_chunked_texts_encode_like_whole_ones(make_docs, name):
    shared = sentence(5, 600)
    rows = [*ODD, *((20 + k, f"{sentence(k, 50 + k)} {shared} {sentence(k + 50, 90)}") for k in range(12)), (50, shared), (51, shared)]
    got = chunk_encoding.encode_documents(
        make_docs(rows), path_of(name), lambda own, ids: {"ids": [array("I", x).tolist() for x in ids]}, "ids array<long>"
    ).collect()
    want = sorted((str(i), ids) for (i, _), ids in zip(rows, expected(name, [t for _, t in rows])))
    assert sorted((str(r.doc_id), r.ids) for r in got) == want


def test_chunks_follow_content():
    passage = sentence(3, 800).encode()
    one, two = chunk_encoding.chunks(b"start " + passage), chunk_encoding.chunks(b"another beginning " + passage)
    assert b"".join(one) == b"start " + passage
    assert len(set(one) & set(two)) >= len(one) - 2


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=90))
def test_blocks_unpack_to_what_was_packed(values):
    import numpy as np

    packed = token_blocks.pack(np.array(values, np.uint32))
    assert token_blocks.unpack(len(values), *packed).tolist() == values


def test_stored_tokens_come_back_in_order(spark, make_docs, tmp_path):
    rows = [(k, t) for k, (_, t) in enumerate(ODD)]
    token_blocks.write_token_blocks(make_docs(rows[::-1]), str(tmp_path / "t"), path_of(FILES[1]), 2)
    got = token_blocks.document_digests(token_blocks.read_token_blocks(spark, str(tmp_path / "t"))).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(got, expected(FILES[1], [t for _, t in rows])):
        ids = [*ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)
    assert len(got) == len(rows)


def test_empty_table_gives_empty_results(spark, make_docs, tmp_path):
    none = make_docs([])
    token_blocks.write_token_blocks(none, str(tmp_path / "t"), path_of(FILES[1]), 2)
    assert token_blocks.document_digests(token_blocks.read_token_blocks(spark, str(tmp_path / "t"))).count() == 0
    assert packing.pack_pieces(packing.token_pieces(none, path_of(FILES[0]), 1)).count() == 0
    assert chunk_encoding.encode_documents(none, path_of(FILES[0]), lambda own, ids: {"h": ids}, "h binary").count() == 0


def test_packing_places_every_token_once(make_docs):
    rows = [*ODD, *((100 + k, sentence(k, 40 + 37 * k)) for k in range(60)), (200, sentence(9, 9000))]
    pieces = packing.pack_pieces(packing.token_pieces(make_docs(rows), path_of(FILES[0]), 1)).collect()
    total = sum(len(x) + 1 for x in expected(FILES[0], [t for _, t in rows]))
    assert sum(p.length for p in pieces) == total
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    filled = []  # by first fit, the longest first, which sees all lengths beforehand
    for length in sorted((p.length for p in pieces), reverse=True):
        place = next((k for k, size in enumerate(filled) if size + length <= packing.SEQUENCE_TOKENS), None)
        if place is None:
            filled.append(length)
        else:
            filled[place] += length
    assert len(by_sequence) <= 1.05 * len(filled)


def test_fullest_sequence_closes_first():
    packer = packing.BestFitPacker(capacity=10, open_limit=2)
    assert [packer.place(n) for n in (6, 7, 9, 3, 4, 1)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0), (2, 9)]
