"""The corpus stages run one after the other. All texts are made up for the tests."""

import os
import random

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, _ranges long"


def write(spark, folder, rows, items):
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))


def test_copies_and_leaks_go_and_the_rest_is_encoded(spark, scratch_dir):
    rng = random.Random(8)
    letters = [c * n for c, n in zip("etaoinshrdlucmfwypvbgk", range(22, 0, -1))]
    words = ["".join(rng.choices("".join(letters), k=rng.randint(2, 9))) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    item = text(60)
    texts = [text(150) for _ in range(12)]
    texts += [texts[0], texts[1] + " end", text(100) + " " + item + " " + text(90), "too short", "", None, "again " * 300]
    rows = [(k, t, "en", "web", len(t or ""), "k", 1) for k, t in enumerate(texts)]
    write(spark, scratch_dir, [*rows, (None, texts[3], None, None, None, None, None)], [(1, item), (2, None)])
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(got) == list(range(12))
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.n_tokens > 0 for r in got.values())
    assert all(r.decoded.decode() == texts[k] for k, r in got.items())


def test_no_documents(spark, scratch_dir):
    write(spark, scratch_dir, [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
