"""The whole corpus pipeline over a few made-up documents, and over none."""

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_what_is_good(spark, tmp_path):
    rng = np.random.default_rng(4)
    texts = [" ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(120)) for _ in range(6)]
    shared = " ".join(f"shared{i}" for i in range(60))
    # The password is made up for the test.
    texts = [*texts, texts[0], "too short", None, texts[1] + f" {shared} " + texts[2][:300], texts[3][300:] + f" {shared} password = hunter2hunter2"]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, frame in (("some", documents), ("none", documents.limit(0))):
        (tmp_path / name).mkdir()
        frame.write.parquet(str(tmp_path / name / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path / "some")).collect()
    assert {r.doc_id for r in pieces} == {0, 1, 2, 3, 4, 5, 9, 10}
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
