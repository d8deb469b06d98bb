"""Fast exact encoding of many texts with one tokenizer file.

BPE tokenizers split a text into words before they merge, so the ids of a text
are those of its words in order.  A worker remembers the ids of the words it
has met and calls the tokenizer for new ones only.  Texts are cut and joined as
Arrow columns, so that Python handles each distinct word of a batch once.  The
result equals encoding each whole text.

The tokenizer reaches the workers as a broadcast of its JSON, so only the
driver needs the file.  The broadcast's value stays in a reused worker, and the
word memory with it.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Words remembered by a worker; about 200 bytes each.
MEMORY_WORDS = 1_500_000
#: Bytes of text to encode at once: the more, the fewer words are looked up again.
ENCODED_BYTES = 4 << 20
#: Longer words are encoded each time, so a few of them can't fill the memory.
LONGEST_WORD = 64
#: Signs that tokenizers split from a letter before them, and that end no special token.
MARKS = ".,;:!?*#$%&()"
#: Latin letters, maybe after a space.
LATIN_WORD = re.compile(" ?[A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]+")
#: Byte-level tokenizers write the bytes that print as themselves, and the others, in order, as letters from U+0100.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {byte: 0x100 + k for k, byte in enumerate(b for b in range(256) if b not in PRINTED)}
#: The letter of every byte; line feeds stay, as they separate the words that are spelled together.
SPELLING = "".join("\n" if byte == 0x0A else chr(BYTE_LETTERS.get(byte, byte)) for byte in range(256))

#: White space in UTF-8: single bytes, the last bytes of longer characters, and the first bytes of those.
WHITE, WHITE_END, WHITE_START = (np.zeros(256, bool) for _ in range(3))
WHITE[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
WHITE_END[[*range(0x80, 0x8B), 0x8E, 0x9A, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
WHITE_START[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"json": file.read()})


def encoder(shared: Broadcast) -> "WordEncoder":
    """This worker's encoder of a broadcast tokenizer."""
    value = shared.value
    if "encoder" not in value:
        value["encoder"] = WordEncoder(value["json"])
    return value["encoder"]


class WordEncoder:
    """Encodes texts word by word; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, json: str, memory_words: int = MEMORY_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.memory_words = memory_words
        self.memory: dict[str, bytes] = {"": b""}
        one = self.tokenizer.encode("a", add_special_tokens=False).ids
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        #: The smallest integer type that holds every id.
        self.id_type = "<u2" if len(self.tokens) <= 1 << 16 else "<u4"
        #: Whether white space only separates words (else a word carries the space before it).
        self.drops_space = self.tokenizer.encode(" a\na ", add_special_tokens=False).ids == one + one
        self.lowers = self.tokenizer.encode("A", add_special_tokens=False).ids == one

        sample = ["a", "zebra", "caf\u00e9", "stra\u00dfe", *([] if self.drops_space else [" the", " caf\u00e9s"])]
        #: Whether the model alone gives the same ids for plain words: so for byte-level tokenizers.
        self.plain = self._merge(sample) == [
            array("I", self.tokenizer.encode(x, add_special_tokens=False).ids).tobytes() for x in sample
        ]
        if self.plain:  # new words are never in the library's own cache, which costs more than merging them
            self.model._resize_cache(0)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Places in UTF-8 text where the tokenizer always cuts it too."""
        at = np.flatnonzero((data == 0x20) | (data == 0x0A))
        if self.drops_space:
            return at
        # Before a space, and around a line feed, that touches no other white space; runs of white space stay whole.
        last, second, third = (data.take(at - k, mode="wrap") for k in (1, 2, 3))
        wide = WHITE_END[last] & ((second == 0xC2) | WHITE_START[third])
        at = at[~(WHITE[last] | wide)]
        feeds = data[at] == 0x0A
        after = data.take(at + 1, mode="wrap")
        lone = feeds & ~(WHITE[after] | WHITE_START[after])
        return np.concatenate([at[~feeds | lone], at[lone] + 1])

    def parts(self, word: str) -> tuple[str, str]:
        """A word as stem and closing marks, which are encoded apart; the stem in the form that the tokenizer sees."""
        if self.drops_space:
            word = word.lstrip(" \n")
        stem = word.rstrip(MARKS)
        if len(stem) < len(word) and not stem[-1:].lower().isalpha():  # some capitals become a letter and a mark
            stem = word
        marks = word[len(stem) :]
        return (stem.lower() if self.lowers and stem.isascii() else stem), marks

    def encode(self, texts: list[str]) -> list[bytes]:
        column = pa.array(texts, pa.large_string())
        _, offsets, letters = column.buffers()
        if not letters:
            return [b""] * len(texts)
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        data = np.frombuffer(letters, np.uint8, offsets[-1])
        if not len(data):
            return [b""] * len(texts)
        starts = np.zeros(len(data) + 1, bool)
        starts[self.cuts(data)] = True
        starts[offsets] = True
        bounds = np.flatnonzero(starts)
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), letters).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # far faster than to_pylist
        ids = pa.array(self._ids(distinct), pa.large_binary()).take(words.indices)
        _, ends, values = ids.buffers()
        places = np.frombuffer(ends, np.int64, len(bounds))[np.searchsorted(bounds, offsets)]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(places), values]).to_pylist()

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, from memory where they are known."""
        known = self.memory
        found = list(map(known.get, words))
        new = [word for word, ids in zip(words, found) if ids is None]
        if new:
            self._learn(new)
            found = list(map(known.__getitem__, words))
        if len(known) > self.memory_words:
            known.clear()
            known[""] = b""
        for word in new:
            if len(word) > LONGEST_WORD:
                known.pop(word, None)
        return found

    def _learn(self, words: list[str]) -> None:
        """Encode new words into the memory."""
        known = self.memory
        parts = list(map(self.parts, words))
        unmet = {part for pair in parts for part in pair if part not in known}
        plain = [part for part in unmet if self.is_plain(part)] if self.plain else []
        known.update(zip(plain, self._merge(plain)))
        rest = list(unmet.difference(plain))
        encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        known.update((part, array("I", x.ids).tobytes()) for part, x in zip(rest, encoded))
        known.update((word, known[stem] + known[marks]) for word, (stem, marks) in zip(words, parts) if word is not stem)

    def is_plain(self, word: str) -> bool:
        """Whether a word is Latin letters that the tokenizer neither changes nor splits before it merges."""
        return LATIN_WORD.fullmatch(word) is not None and (not self.lowers or word.islower())

    def _merge(self, words: list[str]) -> list[bytes]:
        """Merge plain words with the tokenizer's BPE model, past the steps that don't concern them."""
        spelled = codecs.charmap_decode("\n".join(words).encode(), "strict", SPELLING)[0].split("\n") if words else []
        merge = self.model.tokenize
        return [array("I", [token.id for token in merge(word)]).tobytes() for word in spelled]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The texts as the tokenizer decodes them, special tokens included."""
        lists = [array("I", x).tolist() for x in ids]
        if self.tokenizer.decoder is None:  # then the library puts spaces between the tokens
            return [" ".join(map(self.tokens.__getitem__, x)) for x in lists]
        return self.tokenizer.decode_batch(lists, skip_special_tokens=False)
