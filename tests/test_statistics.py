"""Mortality cleaning and queries, census payloads and community queries, annual answers."""

import datetime as dt

import pytest

from sql_check import compare
from surgecast.operators import annual as AN
from surgecast.operators import community as CO
from surgecast.operators import mortality as MO
from surgecast.plans import acquisition, community, statistics, statistics_sql
from surgecast.schemas import ACS_PAYLOADS, ANNUAL_PAYLOADS, MORTALITY_MONTHLY
from surgecast.sources.payloads import json_table_rows

MORTALITY_QUERIES = ["national_trend", "national_peak", "national_headline", "national_headline_same_month",
                     "state_rates_per_100k", "top_states_by_rate", "state_ranking", "state_drug_matrix",
                     "state_trends", "state_yoy_change", "state_and_year_lists", "drug_trends", "drug_toll_yoy",
                     "drug_pair_series", "annual_snapshot", "national_fall_from_peak", "drug_crossover",
                     "top10_state_share"]


@pytest.mark.parametrize("name", MORTALITY_QUERIES)
def test_mortality_queries_match_sql(spark, small_dir, name):
    ok, msg = compare(getattr(statistics, name)(spark, small_dir), getattr(statistics_sql, name.upper()), small_dir)
    assert ok, msg


@pytest.mark.parametrize("name", ["state_rates_per_100k", "top_states_by_rate", "state_ranking", "state_drug_matrix",
                                  "drug_toll_yoy", "top10_state_share"])
def test_year_queries_match_sql_for_a_complete_year(spark, odd_dir, name):
    df = getattr(statistics, name)(spark, odd_dir, year=2022)
    assert df.count() > 0
    ok, msg = compare(df, getattr(statistics_sql, f"{name}_sql")(2022), odd_dir)
    assert ok, msg


def test_state_yoy_change_with_chosen_states(spark, odd_dir):
    states = ["Ohio", "Texas", "Atlantis"]
    df = statistics.state_yoy_change(spark, odd_dir, states=states, year=2023)
    ok, msg = compare(df, statistics_sql.state_yoy_change_sql(states, 2023), odd_dir)
    assert ok, msg


def _monthly(spark, rows):
    full = [(s, n, y, m, "12 month-ending", MO.TOTAL, v, "100", "", None) for s, n, y, m, v in rows]
    return MO.clean_monthly(spark.createDataFrame(full, MORTALITY_MONTHLY))


def test_headline_compares_previous_year_end_or_same_month(spark):
    clean = _monthly(spark, [("US", "United States", "2023", "October", "120"),
                             ("US", "United States", "2023", "December", "100"),
                             ("US", "United States", "2024", "October", "90")])
    default = MO.national_headline(clean).first()
    same = MO.national_headline(clean, "same_month").first()
    assert default.change == -10 and default.direction == "down"
    assert same.change == -30
    assert default.deaths_per_day == 0 and default.states_tracked == 0


def test_numbers_are_plain_decimals_only(spark):
    clean = _monthly(spark, [("OH", "Ohio", "2023", "January", v) for v in
                             ("12,345", "Suppressed", "", "1.5", "7", "-2", "1e3", " 5")] +
                     [("OH", "Ohio", "2023", "January", None)])
    assert sorted(r.death_count for r in clean.collect()) == [-2.0, 1.5, 7.0]


def test_cleaning_drops_repeats_and_other_indicators(spark):
    raw = spark.createDataFrame([
        ("OH", "Ohio", "2023", "May", "12 month-ending", MO.TOTAL, "10", "", "", None),
        ("OH", "Ohio", "2023", "May", "12 month-ending", MO.TOTAL, "10", "", "", None),
        ("OH", "Ohio", "2023", "May", "12 month-ending", "Synthetic opioids excl methadone", "3", "", "", None),
    ], MORTALITY_MONTHLY)
    rows = MO.clean_monthly(raw).collect()
    assert len(rows) == 1 and rows[0].month_num == 5 and rows[0].date == dt.date(2023, 5, 1)


def _acs(spark, bodies):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, b, t, body) for i, (b, body) in enumerate(bodies)], ACS_PAYLOADS)


B1 = '["NAME","B01001_001E","B17001_001E","B17001_002E","B19013_001E","B23025_003E","B23025_005E",' \
     '"zip code tabulation area"]'
B2 = '["NAME","B01002_001E","B27010_001E","B27010_017E","B27010_033E","B27010_050E","zip code tabulation area"]'


def test_guarded_rates_and_score(spark):
    body1 = "[" + B1 + ',["ZCTA5 00001","100","0","0","-666666666","0","3","00001"],' \
                      '["ZCTA5 00002","100","200","60","50000","100",null,"00002"]]'
    body2 = "[" + B2 + ',["ZCTA5 00002","30.5","100","10","5",null,"00002"],["ZCTA5 00003","40","0","1","1","1","00003"]]'
    census = {r.zip_code: r for r in CO.census_table(_acs(spark, [(1, body1), (2, body2), (1, body1)])).collect()}
    assert census["00001"].poverty_rate == 0.0 and census["00001"].unemployment_rate == 300.0
    assert census["00001"].uninsured_pct is None and census["00001"].median_household_income == -666666666
    assert census["00002"].poverty_rate == 30.0 and census["00002"].unemployment_rate is None
    assert census["00002"].uninsured_pct == 15.0 and census["00002"].NAME == "ZCTA5 00002"
    assert census["00002"].vulnerability_score == pytest.approx(0.165)
    assert census["00003"].NAME is None and census["00003"].uninsured_pct == 300.0
    assert len(census) == 3


def test_vulnerability_score_example(spark):
    df = spark.createDataFrame([(30.0, 15.0, 20.0)], "p double, u double, i double")
    from pyspark.sql import functions as F
    from surgecast.functions.columns import round_half_even
    score = round_half_even(F.col("p") / 100 * 0.4 + F.col("u") / 100 * 0.3 + F.col("i") / 100 * 0.3, 3)
    assert df.select(score).first()[0] == pytest.approx(0.225)


def test_risk_tiers_and_percentiles(spark):
    census = spark.createDataFrame(
        [(f"z{i}", s, 1.0, 1.0, 1.0, 1.0) for i, s in enumerate([0.15, 0.151, 0.3, 0.301])],
        "zip_code string, vulnerability_score double, poverty_rate double, unemployment_rate double, "
        "uninsured_pct double, median_household_income double")
    tiers = [r.tier for r in CO.zip_risk_profile(census).orderBy("zip_code").collect()]
    assert tiers == ["Lower Risk", "Moderate Risk", "Moderate Risk", "High Risk"]
    census2 = spark.createDataFrame(
        [(f"z{i}", s, float(i), None, 1.0, 1.0) for i, s in enumerate([0.1, 0.2, 0.2, 0.4])],
        "zip_code string, vulnerability_score double, poverty_rate double, unemployment_rate double, "
        "uninsured_pct double, median_household_income double")
    rows = CO.zip_risk_profile(census2).orderBy("zip_code").collect()
    assert [r.percentile for r in rows] == [25, 75, 75, 100]
    assert [r.poverty_side for r in rows] == ["Below", "Below", "Above", "Above"]
    assert [r.unemployment_side for r in rows] == ["Below"] * 4


@pytest.mark.parametrize("name", ["census_ingest", "mortality_ingest"])
def test_ingest_jobs_match_sql(spark, small_dir, scratch_dir, name):
    ok, msg = compare(getattr(acquisition, name)(spark, small_dir, scratch_dir),
                      getattr(statistics_sql, name.upper()), small_dir)
    assert ok, msg


@pytest.mark.parametrize("name", ["vulnerability_summary", "score_histogram", "most_vulnerable_zips", "zip_lookup",
                                  "zip_risk_profile"])
def test_community_queries_match_sql(spark, odd_dir, name):
    ok, msg = compare(getattr(community, name)(spark, odd_dir), getattr(statistics_sql, name.upper()), odd_dir)
    assert ok, msg


def test_zip_lookup_needs_exact_zip(spark, small_dir):
    assert community.zip_lookup(spark, small_dir, "\t60007\n").count() == 1
    assert community.zip_lookup(spark, small_dir, "6000").count() == 0


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    census = acquisition.census(spark, odd_dir)
    approx = {(r.column_name, r.p): r.value for r in community.approx_score_quantiles(spark, odd_dir).collect()}
    for c in ("vulnerability_score", "median_household_income"):
        vals = sorted(r[0] for r in census.select(c).collect() if r[0] is not None)
        n = len(vals)
        for i in range(1, 10):
            p = i / 10
            v = approx[(c, p)]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n + 1


def test_annual_xml_rows(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    body = ('<response><data-table><r><c l="Ohio"/><c l="2020"/><c v="5,000"/><c v="Unreliable"/></r>'
            '<r><c l="Utah"/><c l="2021"/><c/><c v="1.5"/></r><r><c l="Total"/><c v="9"/></r>'
            '</data-table></response>')
    err = "<response><message>limit reached</message></response>"
    rows = AN.annual_from_xml(spark.createDataFrame([(1, t, body), (2, t, err)], ANNUAL_PAYLOADS)).collect()
    got = sorted((r.state_name, r.year, r.deaths, r.crude_rate, r.origin) for r in rows)
    assert got == [("Ohio", 2020, None, None, "annual"), ("Utah", 2021, None, 1.5, "annual")]


def test_annual_rows_at_any_depth(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    cells = '<c l="Ohio"/><c l="{}"/><c v="5"/><c v="1.5"/>'
    body = (f'<page><response><data-table><r>{cells.format(2020)}</r><r />'
            f'<!-- <r>{cells.format(1990)}</r> --></data-table></response>'
            f'<r id="1">{cells.format(99999999999)}</r></page>')
    rows = AN.annual_from_xml(spark.createDataFrame([(1, t, body)], ANNUAL_PAYLOADS)).collect()
    assert sorted((r.year or 0, r.deaths) for r in rows) == [(0, 5.0), (2020, 5.0)]


def test_short_and_long_json_rows_stay(spark):
    body = '[["a", "b"], ["1"], ["2", "3", "4"]]'
    rows = json_table_rows(spark.createDataFrame([(body,)], "body string")).collect()
    assert [r.fields for r in rows] == [{"a": "1", "b": None}, {"a": "2", "b": "3"}]


def test_annual_source_works_without_the_monthly_table(spark, small_dir, scratch_dir, tmp_path):
    import os
    import shutil
    shutil.copy(os.path.join(small_dir, "annual_payloads.parquet"), tmp_path)
    report = {r.source: r for r in acquisition.acquire_all_sources(spark, str(tmp_path), scratch_dir).collect()}
    assert report["annual_mortality"].rows > 0 and report["monthly_mortality"].status == "FAILED"


def test_annual_falls_back_to_monthly(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    payloads = spark.createDataFrame([(1, t, "<response><message>x</message></response>")], ANNUAL_PAYLOADS)
    clean = _monthly(spark, [("US", "United States", "2022", "December", "100"),
                             ("YC", "New York City", "2022", "December", "7"),
                             ("US", "United States", "2023", "May", "90")])
    rows = AN.annual_with_fallback(payloads, lambda: clean).collect()
    assert sorted((r.state_abbr, r.year, r.deaths, r.origin) for r in rows) == [
        ("US", 2022, 100.0, "monthly"), ("YC", 2022, 7.0, "monthly")]


def test_acquisition_reports_rows_written(spark, small_dir, scratch_dir):
    report = {r.source: r for r in acquisition.acquire_all_sources(spark, small_dir, scratch_dir).collect()}
    assert set(report) == {"monthly_mortality", "census", "annual_mortality", "total"}
    assert report["total"].rows == sum(report[s].rows for s in ("monthly_mortality", "census", "annual_mortality"))
    assert spark.read.parquet(f"{scratch_dir}/census").count() == report["census"].rows


def test_acquisition_keeps_going_past_a_failing_source(spark, scratch_dir, tmp_path):
    # A folder holding only the monthly table: the census and annual sources fail.
    import shutil
    import os
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "mortality_monthly.parquet")
    shutil.copy(src, tmp_path / "mortality_monthly.parquet")
    report = {r.source: r for r in acquisition.acquire_all_sources(spark, str(tmp_path), scratch_dir).collect()}
    assert report["monthly_mortality"].status == "OK"
    assert report["census"].rows == 0 and report["census"].status == "FAILED"
    assert report["total"].status == "OK"


def test_dataset_profile(spark, small_dir):
    rows = {r.dataset: r for r in acquisition.dataset_profile(spark, small_dir).collect()}
    assert set(rows) == {"monthly", "census", "annual"}
    assert rows["census"].distinct_states is None and rows["census"].min_score is not None


def test_drug_labels_pass_unknown_values_through(spark):
    df = spark.createDataFrame([("Heroin (T40.1)",), ("Something else",), (None,)], "indicator string")
    got = [r[0] for r in df.select(MO.drug_label()).collect()]
    assert got == ["Heroin", "Something else", None]


def test_monthly_csv_export_reads_like_the_table(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F
    from surgecast.sources.payloads import MONTHLY_CSV_COLUMNS, read_monthly_csv
    from surgecast.sources.tables import read_table
    raw = read_table(spark, small_dir, "mortality_monthly")
    export = raw.select(*[F.col(name).alias(header) for header, name in MONTHLY_CSV_COLUMNS.items()])
    export.write.mode("overwrite").option("header", True).csv(f"{scratch_dir}/monthly_csv")
    back = read_monthly_csv(spark, f"{scratch_dir}/monthly_csv")
    # CSV cannot tell an empty field from a missing one, so compare with both as null.
    def blank_as_null(df):
        return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])
    a = MO.clean_monthly(blank_as_null(raw))
    b = MO.clean_monthly(blank_as_null(back))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_missing_parquet_table_reads_as_typed_empty_frame(spark, tmp_path):
    from surgecast.schemas import STATE_POPULATIONS
    from surgecast.sources.tables import read_parquet
    df = read_parquet(spark, str(tmp_path / "absent.parquet"), STATE_POPULATIONS, missing_ok=True)
    assert df.count() == 0 and df.schema == STATE_POPULATIONS
    with pytest.raises(Exception):
        read_parquet(spark, str(tmp_path / "absent.parquet"), STATE_POPULATIONS)


def _december(spark, rows):
    """Cleaned December rows from (state, year, indicator, deaths); made up for the tests."""
    columns = "state_abbr string, state_name string, year int, month string, period string, indicator string, death_count double"
    return spark.createDataFrame([(s, s, y, "December", MO.PERIOD_12M, i, float(d)) for s, y, i, d in rows], columns)


def test_leading_drug_with_ties_and_a_missing_year(spark):
    heroin, cocaine, total = "Heroin (T40.1)", "Cocaine (T40.5)", MO.TOTAL
    rows = [("OH", 2018, heroin, 50), ("OH", 2018, cocaine, 50), ("OH", 2018, total, 400), ("OH", 2018, total, 200),
            ("OH", 2019, heroin, 70), ("OH", 2019, cocaine, 5), ("OH", 2019, total, 0),
            ("OH", 2021, heroin, 9), ("OH", 2022, heroin, 9), ("US", 2018, heroin, 9), ("UT", 2018, total, 9)]
    got = sorted(tuple(r) for r in MO.leading_drug_by_state(_december(spark, rows)).collect())
    assert got == [("OH", 2018, "Cocaine", 50.0, 12.5, None, None), ("OH", 2019, "Heroin", 70.0, None, "Cocaine", True),
                   ("OH", 2021, "Heroin", 9.0, None, None, None), ("OH", 2022, "Heroin", 9.0, None, "Heroin", False)]


def test_state_rates_of_each_year(spark, small_dir):
    trend = statistics.state_rates_trend(spark, small_dir)
    years = [r.year for r in trend.select("year").distinct().collect()]
    assert len(years) > 3
    for year in years:
        one = statistics.state_rates_per_100k(spark, small_dir, year)
        assert sorted(map(str, trend.where(trend.year == year).drop("year").collect())) == sorted(map(str, one.collect()))


def test_repeated_and_null_names_in_a_payload_header(spark):
    bodies = ['[["a", null, "b", "a"], ["1", "2", "3", "4"], ["5"]]', '[["a"], ["6"]]', '[[null], ["7"]]']
    rows = json_table_rows(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert sorted((r.fields for r in rows), key=str) == [{"a": "1", "b": "3"}, {"a": "5", "b": None}, {"a": "6"}, {}]
