import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_shrink(spark, tables_tiny):
    docs = spark.read.parquet(f"{tables_tiny}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables_tiny)
        assert kept.columns == docs.columns, name
        ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
        assert ids <= {r["doc_id"] for r in docs.select("doc_id").collect()}, name
        assert len(ids) == kept.count() > 0, name


def test_pipeline_on_odd_tables(spark, tables_odd):
    pieces = corpus_pipeline.run(spark, tables_odd)
    assert pieces.count() > 0 and pieces.where("length != octet_length(ids) / 4").count() == 0


def test_texts_in_languages_never_learned_are_dropped(spark):
    # Made-up texts.
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, "the dog", None),
            (4, "кошка и собака", None), (5, "猫和狗", None), (6, "123", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted((r["doc_id"], r["lang"]) for r in kept.collect()) == [(1, "en"), (2, "de"), (3, "en")]


@pytest.fixture
def unlabelled(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_all_documents_stay_where_nothing_can_be_learned(spark, unlabelled):
    # Made-up texts.
    rows = [(1, "the cat and the dog", None, "a", 19), (2, "", None, "a", 0), (3, None, None, None, None), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.keep_good_quality):
        assert sorted(map(tuple, stage(spark, docs, unlabelled).collect()), key=str) == sorted(rows, key=str)


def test_one_kind_of_label_is_nothing_to_learn_from(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"text number {k}", "en", "a", 13) for k in range(20)], DOCUMENTS)
    docs.selectExpr("doc_id", "0 AS quality", "NULL AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == 20


def test_no_documents_make_no_sequences(spark, unlabelled):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{unlabelled}/documents.parquet")
    packed = corpus_pipeline.run(spark, unlabelled)
    assert packed.count() == 0 and {"doc_id", "ids", "sequence_id"} <= set(packed.columns)
