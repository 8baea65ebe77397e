"""Neighbour voting: held-out accuracy and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cleanslate.llm.jobs import quality_scores
from cleanslate.llm.quality_votes import score_quality


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_scores(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    judged = scored.join(labels, "doc_id").where("held_out and quality is not null").collect()
    for label, least in ((0, 0.8), (1, 0.95)):
        own = [r.predicted == label for r in judged if r.quality == label]
        assert sum(own) >= least * len(own) > 0


def test_odd_rows(spark):
    texts = ["calm plain words here", "LOUD!! NOISE!! HERE!!", None, "", " \n ", "calm words " * 20_000]
    docs = spark.createDataFrame([(i % 6, t, 1) for i, t in enumerate(texts * 2)],
                                 "doc_id int, text string, label int")
    labels = spark.createDataFrame([(0, 1), (1, 0), (5, 1), (2, None), (None, 1), (0, 1)],
                                   "doc_id int, label int")
    found = score_quality(docs, labels, voters=1)
    assert found.columns == ["doc_id", "label", "score"]
    scores = [(r.doc_id, r.score) for r in found.collect()]
    assert len(scores) == 12
    by_id = dict(scores)
    assert by_id[0] == by_id[5] == 1 and by_id[1] == 0
    assert by_id[2] == by_id[3] == by_id[4]  # no words: the share of label 1
    none = score_quality(docs, labels.where(F.lit(False))).collect()
    assert {r.score for r in none} == {0.5}
    assert score_quality(docs.limit(0), labels).collect() == []
