"""Hard negatives against a comparison of all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from surgecast.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id long, window string"  # columns named like the operator's own


def all_pairs(rows):
    """Anchor, positive, rank, negative and both scores, for rows of (id, whole vector, label)."""
    out = []
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, other) for i, v, other in rows if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            out += [(anchor, positive_id, n, i, -positive, -score) for n, (score, i, _) in enumerate(fits, 1)]
    return sorted(out)


def mined(df):
    return sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect())


@pytest.mark.parametrize("scale", [1.0, 300_000.0])
def test_negatives_of_each_positive(spark, scale):
    rng = np.random.default_rng(4)
    vectors = np.abs(rng.normal(size=(400, 20))) * np.linspace(2, 0, 20) * scale
    vectors[100:230] = vectors[100]  # many equal rows: ties go to the smaller id
    vectors[230:240] = 0
    labels = rng.integers(0, 4, 400)
    rows = [(k, v.astype(np.float32).tolist(), int(c), 0, "w") for k, (v, c) in enumerate(zip(vectors, labels, strict=True))]
    whole = [(k, [int(np.floor(256 * x)) for x in v], c) for k, v, c, *_ in rows]
    odd = [(500, None, 1, 0, ""), (510, [1.0] * 20, None, 0, ""), (520, [float("nan")] * 20, 1, 0, ""),
           (530, [float("inf")] * 20, 1, 0, ""), (540, [None] + [1.0] * 19, 2, 0, ""), (None, [1.0] * 20, 2, 0, "")]
    assert mined(spark.createDataFrame([*rows, *odd], SCHEMA).repartition(3)) == all_pairs(whole)


def test_blocks_of_anchors_and_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 3)
    monkeypatch.setattr(hard_negatives, "TASK_PAIRS", 500)
    rng = np.random.default_rng(5)
    rows = [(k, rng.normal(size=9).tolist(), int(rng.integers(0, 3)), 0, "") for k in range(200)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6).checkpoint()
    whole = [(r.vec_id, [int(np.floor(256 * x)) for x in r.embedding], r.label) for r in df.collect()]
    assert mined(df) == all_pairs(whole)


def test_few_or_no_rows(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == []
    assert mined(spark.createDataFrame([(10, [1.0], 1, 0, ""), (11, [1.0, 2.0], 1, 0, ""), (11, [], 2, 0, "")], SCHEMA)) == []
