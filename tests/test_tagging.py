"""The task tagger beats the stated quality bar on held-out papers."""

import os

from pyspark.sql import functions as F

from paperlake import jobs
from paperlake.operators import tagging


def test_tagger_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    papers = jobs.papers(spark, folder)
    predicted = jobs.task_tagging_model(spark, folder)
    truth = tagging.test_truth(papers)
    f1 = tagging.micro_f1(predicted, truth)
    baseline = tagging.micro_f1(tagging.most_frequent_label_baseline(papers), truth)
    assert f1 >= 0.40 and f1 >= baseline + 0.10, (f1, baseline)
    # One row per test paper; every predicted label was seen in training.
    assert predicted.count() == predicted.select("paper_url").distinct().count()
    assert predicted.count() == tagging.test_papers(papers).select("paper_url").distinct().count()
    seen = {r.label for r in tagging.training_papers(papers)
            .select(F.explode("tasks").alias("label")).distinct().collect()}
    assert {t for r in predicted.collect() for t in r.tasks} <= seen


def test_phrases_are_found_anywhere_in_long_texts(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(5000)) + " deep learning"
    docs = spark.createDataFrame([("long", text), ("other", "deep water, learning"), ("empty", "")], "id string, t string")
    lexicon = tagging.save_model(spark.createDataFrame(
        [("deep learning", "Deep Learning"), ("deep learning", "Deep-Learning"), ("water", "Water"), ("w7", "W7")],
        "phrase string, label string"), str(tmp_path / "lexicon"))
    docs = docs.select("id", tagging.word_tokens(F.col("t")).alias("tokens"))
    assert sorted(map(tuple, tagging._phrase_hits(docs, lexicon, 2, "id").collect())) == [
        ("long", "Deep Learning"), ("long", "Deep-Learning"), ("long", "W7"), ("other", "Water")]


def test_repeated_training_papers_count_each_time(spark, tmp_path):
    row = ("p", "Pose estimation", "text", None, ["Pose"])
    train = spark.createDataFrame([row, row], "paper_url string, title string, abstract string, date timestamp, tasks array<string>")
    model, longest = tagging.train_phrase_model(train, str(tmp_path / "model"), min_support=2)
    assert longest == 1 and [tuple(r) for r in model.collect()] == [("Pose", "pose", 1.0)]
