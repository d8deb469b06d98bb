import corpus_pipeline
from pyspark.sql import functions as F

from .conftest import ODD, sentence


def test_stages_keep_clean_documents_and_drop_the_rest(spark, make_docs, tmp_path):
    clean = [(k, sentence(k, 120)) for k in range(20, 40)]
    copies = [(k, sentence(20, 120)) for k in range(50, 60)]
    near = [(60, sentence(21, 120).replace(" ", "  "))]
    rows = make_docs([*ODD, *clean, *copies, *near, (70, "#### 1234")], lang="en").withColumn("n_chars", F.length("text"))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == rows.columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    language, quality, exact, close = left
    assert not language & {1, 2, 3, 70}
    assert not quality & {4, 5, 8, 10} and {k for k, _ in [*clean, *copies, *near]} <= quality
    assert exact & {20, *range(50, 60)} == {59} and {60, 21} <= exact
    assert close & {21, 60} == {21} and {k for k, _ in clean[1:]} <= close
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == close
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


def test_rows_with_missing_and_repeated_ids_are_judged_one_by_one(spark, make_docs, tmp_path):
    texts = {k: sentence(k, 120) for k in range(20, 32)}
    rows = [
        *((k, texts[k]) for k in range(20, 26)),
        *((None, texts[k]) for k in (20, 26, 26)),
        (None, texts[21].replace(" ", "  ")),
        (None, "too short"),
        *[(27, texts[27])] * 3,  # delivered again
        (28, texts[28]),
        (28, "too short as well"),
        (29, texts[29]),
        (29, texts[20]),
    ]
    make_docs(rows, lang="en").write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    got = sorted((r.text, r.doc_id) for r in docs.collect())
    ids = {20: 29, 26: None}
    assert got == sorted((texts[k], ids.get(k, k)) for k in range(20, 30))


def test_texts_with_letters_stay_when_no_language_is_labelled(spark, make_docs):
    docs = make_docs([(1, "plain words"), (2, "中文字"), (3, "123 !?"), (4, None)])
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_empty_table_passes_all_stages(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_keep_columns_with_any_name(spark, make_docs, tmp_path):
    docs = make_docs([(k, sentence(k, 120)) for k in range(20, 24)], lang="en")
    names = ("row", "Row_", "language", "certainty", "component_id", "kept", "content", "head", "word")
    docs = docs.withColumns({name: F.lit(f"own {name}") for name in names})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = sorted(map(tuple, docs.collect()), key=repr)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert sorted(map(tuple, docs.collect()), key=repr) == expected


def test_common_lines_leave_kept_documents(spark, make_docs):
    menu = "Home |  About | CONTACT"
    rows = [(k, f"{sentence(k, 70)}\n{menu if k % 2 else menu.lower()}\t\n\n{sentence(k + 100, 20)}") for k in range(25)]
    other = [(50, f"{sentence(50, 70)}\n{menu}")]
    docs = make_docs(rows).unionByName(make_docs(other, source="elsewhere")).withColumn("n_chars", F.length("text"))
    kept = {r.doc_id: r for r in corpus_pipeline.good_quality(spark, docs, "").collect()}
    want = {k: f"{sentence(k, 70)}\n\n{sentence(k + 100, 20)}" for k in range(25)} | dict(other)
    assert {k: r.text for k, r in kept.items()} == want
    assert all(r.n_chars == len(r.text) for r in kept.values())
