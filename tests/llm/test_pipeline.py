import corpus_pipeline
from tests.llm.test_corpus_jobs import _documents


def test_stages_keep_clean_documents_and_drop_the_rest(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    first = corpus_pipeline.keep_known_languages(spark, docs, sf001)
    assert first.columns == docs.columns and first.count() >= 0.99 * docs.count()
    result = corpus_pipeline.run(spark, sf001)
    assert result.where("not decodes or n_tokens = 0").isEmpty()
    assert 0.7 * docs.count() <= result.count() < docs.count()


def test_stages_take_empty_and_odd_tables(spark, sf001):
    for rows in ([], [(1, None), (2, ""), (None, "some words of no one"), (2, "other words")]):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, _documents(spark, rows), sf001).collect()


def test_near_duplicates_are_dropped_by_row_when_ids_repeat(spark, sf001):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (2, long + " more"), (2, "a clean text under a used id"), (3, "twice the same"), (3, "twice the same"), (4, long[::-1]), (4, long[::-1] + " end"), (None, "x"), (None, "x")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, _documents(spark, rows), sf001).collect()
    got = sorted((r["doc_id"] or 0, r["text"][:20]) for r in kept)
    assert got == sorted([(1, long[:20]), (2, rows[2][1][:20]), (3, "twice the same"), (4, long[::-1][:20]), (0, "x"), (0, "x")])
