"""The corpus pipeline over a small corpus."""

import corpus_pipeline
from tests.llm.rows import DOCUMENTS, sentence


def test_unlabelled_documents_with_letters_stay(spark, scratch_dir):
    rows = [(1, "amber brook"), (2, "été"), (3, "12 34 !"), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, text, None, "web", len(text or "")) for i, text in rows], DOCUMENTS)
    left = corpus_pipeline.known_language(spark, docs, scratch_dir)
    assert left.columns == docs.columns
    assert {row["doc_id"] for row in left.collect()} == {1, 2}


def test_each_stage_works_on_what_the_last_one_left(spark, scratch_dir):
    shared = sentence(77, 12)
    rows = [(i, f"{sentence(i, 90)}\n{shared}\n{sentence(500 + i, 9)}") for i in range(40)]
    rows += [(100 + i, text.replace("\n", " \n", 1)) for i, text in rows[:3]] + [(200, None), (201, ""), (202, "too short")]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], DOCUMENTS)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch_dir)
        assert left.columns == docs.columns
    texts = {row["doc_id"]: row for row in left.collect()}
    assert set(texts) == set(range(40))
    assert all(row["n_chars"] == len(row["text"]) for row in texts.values())
    assert sum(shared in row["text"] for row in texts.values()) <= 1
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {row["doc_id"] for row in pieces} == set(range(40))
