"""The corpus pipeline from documents to pieces, over a small generated corpus."""

from corpus_pipeline import STAGES, run


def test_pipeline_keeps_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    coded = run(spark, small)
    assert [name for name, _ in STAGES][-1] == "pieces"
    assert coded.columns == ["doc_id", "pieces", "decoded"]
    assert 0.5 * docs.count() < coded.count() < docs.count()
    assert coded.where("decoded is null").count() == 0
