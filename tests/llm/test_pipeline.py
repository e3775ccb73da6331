"""The pipeline removes what it should from a small made-up corpus and keeps the rest."""

import random

import corpus_pipeline


def test_stages_remove_planted_documents(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("bcdfglmnprst", k=2)) + rng.choice(["ation", "ing", "er", "ous", "al", "ent"]) for _ in range(500)]

    def text(n=60):
        return " ".join(rng.choices(words, k=n))

    docs = {i: text() for i in range(300)}
    toxic = range(300, 360)  # an insult made up for the test
    docs |= {i: f"{text(30)} grubzzlekwix {text(30)}" for i in toxic}
    item = text(30)
    docs |= {400: docs[3], 401: f"{text(30)} {item} {text(30)}", 402: "too short", 403: "again and again " * 30, 404: None}
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs.items()],
                          "doc_id long, text string, lang string, quality string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(360)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not left & {*toxic, 400, 401, 402, 403, 404}
    assert len(left & set(range(300))) >= 295
