"""Physical-plan checks: pushdown, no cartesian products, no Python in the grid plans."""

from surgecast.plans import surveillance
from surgecast.operators import spatial as S


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_neighbor_join_has_no_cartesian_product(spark, small_dir):
    plan = _plan(S.neighbor_edges(surveillance.load_zips(spark, small_dir)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_grid_features_stay_in_the_jvm(spark, small_dir):
    for name in ("cell_event_features", "temporal_features", "surge_labels_lookback", "neighbor_features"):
        plan = _plan(getattr(surveillance, name)(spark, small_dir))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_recent_window_filter_reaches_the_scan(spark, small_dir):
    plan = surveillance.fastest_rising_zips(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(surveillance.time_spine(spark, small_dir))
    assert "response_time_min" not in plan
