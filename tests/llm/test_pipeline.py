"""The stages one after another: each keeps whole rows of the one before and does its own work."""

import corpus_pipeline


def test_stages(spark, sf01, tmp_path):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    kept = [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        before = docs
        stage(spark, docs, sf01).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.columns == before.columns
        assert docs.exceptAll(before).isEmpty(), name
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > kept[0] / 3
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert pieces.select("doc_id").distinct().count() == kept[-1]
