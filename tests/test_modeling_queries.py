"""Split, label, weight and stand-in-score queries against their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from sql_check import compare
from surgecast.plans import modeling, modeling_sql


@pytest.mark.parametrize("name", ["temporal_split", "label_rates", "class_weights", "baseline_score_auc",
                                  "baseline_score_average_precision", "baseline_score_precision_at_top"])
def test_modeling_queries_match_sql(spark, small_dir, name):
    ok, msg = compare(getattr(modeling, name)(spark, small_dir), getattr(modeling_sql, name.upper()), small_dir,
                      rel=1e-9, abs_=1e-12)
    assert ok, msg


def test_approx_auc_is_close_to_exact(spark, small_dir):
    exact = modeling.baseline_score_auc(spark, small_dir).first().auc
    approx = modeling.approx_baseline_auc(spark, small_dir).first().auc
    assert approx == pytest.approx(exact, rel=0.01)


def test_cell_sample_takes_exact_distinct_cells(spark, small_dir):
    sample = modeling.cell_sample(spark, small_dir, n=500, seed=7)
    assert sample.count() == 500 and sample.distinct().count() == 500
    again = modeling.cell_sample(spark, small_dir, n=500, seed=7)
    assert sample.exceptAll(again).count() == 0


def test_design_matrix_has_no_missing_features(spark, small_dir):
    dm = modeling.design_matrix(spark, small_dir)
    feats = [c for c in dm.columns if c not in ("zip_code", "window_start") and not c.startswith("target_")]
    assert len(feats) >= 49
    bad = dm.where(F.greatest(*[F.col(c).isNull() | F.isnan(c) for c in feats]))
    assert bad.count() == 0
