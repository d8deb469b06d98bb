import pytest

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, host string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with null columns whose names operators also use."""

    def make(rows, lang=None, source="site"):
        return spark.createDataFrame([(i, text, lang, source, None, None) for i, text in rows], SCHEMA)

    return make


def sentence(seed: int, words: int) -> str:
    """Made-up words, different for each seed."""
    state, out = seed * 7919 + 17, []
    for _ in range(words):
        state = (state * 1103515245 + 12345) % 2**31
        out.append("".join("abcdefghiklmnoprstuvw"[(state >> k) % 21] for k in (3, 7, 11, 15, 19)))
    return " ".join(out)


#: Rows that every operator must take: null and empty texts, a null id, repeats, odd characters, a long text.
ODD = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "One two three."),
    (5, "One two three."),
    (5, "One two three."),
    (None, "no id here"),
    (7, "\0 zero  double  space   é É İ. <|endoftext|> 中文字 don't!!"),
    (8, "x" * 5000),
    (9, sentence(1, 3000)),
    (10, "\n".join(["same line here"] * 40)),
]
