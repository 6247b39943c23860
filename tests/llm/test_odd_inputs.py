"""Inputs that once gave wrong answers or ended a job."""

import numpy as np
from pyspark.sql import functions as F

from stagehand.llm import language_id, mixing, piece_scan, secret_scan, toxicity


def test_texts_in_scripts_without_capitals_can_be_toxic(spark):
    # Made up for the test: harmless syllables stand for toxic and for clean text.
    rows = [(k, ("坏字很多 " if k % 2 else "好话不少 ") * 20, None if k % 5 == 0 else 0, k % 2) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, junk int, toxic int")
    chain = toxicity.fit_chain(docs, docs.drop("text"), ["junk", "toxic"])
    odd = spark.createDataFrame([(100, "12 !"), (101, None)], "doc_id bigint, text string")
    scored = {r.doc_id: r.p_toxic for r in toxicity.score_categories(docs.select("doc_id", "text").unionByName(odd), chain).collect()}
    assert all((scored[k] > 0.5) == (k % 2 == 1) for k in range(60)) and scored[100] == scored[101] == 0
    unlabelled = docs.select("doc_id", F.lit(None).cast("int").alias("junk"), "toxic")
    assert len(toxicity.fit_chain(docs, unlabelled, ["junk", "toxic"])) == 2


def test_emoji_are_no_letters():
    slots = language_id._slots()
    vectors = np.ones((3, language_id.LETTERS, language_id.SIZE), np.int8)
    assert language_id.profile("😀 👍", vectors, slots) is None
    assert language_id.profile("𐐀𐐁𐐂", vectors, slots) is not None


def test_columns_of_documents_may_have_any_name(spark):
    docs = spark.createDataFrame([(k, "word " * 4000, "a", 4000, 1, 2, "k") for k in range(3)], "doc_id bigint, text string, source string, size bigint, weight int, ramp int, key string")
    assert {(r.weight, r.ramp, r.key) for r in mixing.mix_sources(docs).collect()} == {(1, 2, "k")}
    assert piece_scan.encode_documents(docs, piece_scan.piece_model_file(), chunk=1000).where("size(ids) > 0 and key = 'k'").count() == 3


def test_secret_scan_without_two_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, 'token = "a1b2c3d4e5f6a7b8"', "x.py"), (2, "plain words", "y")], "doc_id bigint, text string, path string")
    found = secret_scan.find_candidates(docs)
    assert found.count() == 1
    for labelled, verdict in ((found.withColumn("is_secret", F.lit(0)), False), (found.withColumn("is_secret", F.lit(1)).limit(0), True)):
        assert [r.is_secret for r in secret_scan.scan_secrets(docs, secret_scan.train_forest(labelled)).collect()] == [verdict]
