"""Monthly overdose mortality: cleaning and the national, state and drug queries.

Monthly values are trailing 12-month death counts, so months are never summed
over time. Defaults such as "the latest year" are scalar subqueries
(``DataFrame.scalar()``), so every query stays one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.functions.columns import month_number, plain_integer, plain_number, round_half_even

# The overall indicator and the period of trailing 12-month values.
TOTAL = "Number of Drug Overdose Deaths"
PERIOD_12M = "12 month-ending"
# The eight tracked indicators, kept by exact match.
TRACKED_INDICATORS = (
    "Number of Drug Overdose Deaths",
    "Natural & semi-synthetic opioids (T40.2)",
    "Heroin (T40.1)",
    "Synthetic opioids, excl. methadone (T40.4)",
    "Methadone (T40.3)",
    "Opioids (T40.0-T40.4,T40.6)",
    "Cocaine (T40.5)",
    "Psychostimulants with abuse potential (T43.6)",
)
# The six drug categories of the national drug series (all but the two totals).
DRUG_CATEGORIES = (
    "Natural & semi-synthetic opioids (T40.2)",
    "Heroin (T40.1)",
    "Synthetic opioids, excl. methadone (T40.4)",
    "Methadone (T40.3)",
    "Cocaine (T40.5)",
    "Psychostimulants with abuse potential (T43.6)",
)
# The five drugs of the state-by-drug matrix.
MATRIX_DRUGS = (
    "Heroin (T40.1)",
    "Natural & semi-synthetic opioids (T40.2)",
    "Synthetic opioids, excl. methadone (T40.4)",
    "Cocaine (T40.5)",
    "Psychostimulants with abuse potential (T43.6)",
)
# Codes that are not states: the nation and New York City.
NON_STATE_CODES = ("US", "YC")
# States shown by default in the state trend views, when present.
DEFAULT_TREND_STATES = ("United States", "Ohio", "California", "Florida", "West Virginia")
SYNTHETIC_OPIOIDS = "Synthetic opioids, excl. methadone (T40.4)"
HEROIN = "Heroin (T40.1)"

# Short display names of the tracked indicators; other values pass through unchanged.
DRUG_LABELS = {
    "Number of Drug Overdose Deaths": "All drug overdoses",
    "Natural & semi-synthetic opioids (T40.2)": "Prescription opioids",
    "Heroin (T40.1)": "Heroin",
    "Synthetic opioids, excl. methadone (T40.4)": "Synthetic opioids (mainly fentanyl)",
    "Methadone (T40.3)": "Methadone",
    "Opioids (T40.0-T40.4,T40.6)": "All opioids",
    "Cocaine (T40.5)": "Cocaine",
    "Psychostimulants with abuse potential (T43.6)": "Stimulants (mainly methamphetamine)",
}

# Names of the six drug categories in plain words.
PLAIN_DRUG_NAMES = {
    "Natural & semi-synthetic opioids (T40.2)": "Prescription Painkillers (Oxy, Hydro)",
    "Heroin (T40.1)": "Heroin",
    "Synthetic opioids, excl. methadone (T40.4)": "Fentanyl & Synthetic Opioids",
    "Methadone (T40.3)": "Methadone",
    "Cocaine (T40.5)": "Cocaine",
    "Psychostimulants with abuse potential (T43.6)": "Methamphetamine & Stimulants",
}

CLEAN_COLUMNS = ("state_abbr", "state_name", "year", "month", "month_num", "date", "period", "indicator",
                 "death_count", "pct_complete", "predicted_value")


def clean_monthly(raw: DataFrame, indicators=TRACKED_INDICATORS) -> DataFrame:
    """Distinct raw rows of the tracked indicators with parsed numbers and calendar fields.

    Rows without a numeric death count are dropped.
    """
    year = plain_integer("year").try_cast("int")
    month_num = month_number("month").cast("int")
    return (raw.where(F.col("indicator").isin(*indicators))
            .dropDuplicates()
            .select(
                F.col("state").alias("state_abbr"), "state_name", year.alias("year"), "month",
                month_num.alias("month_num"),
                F.when(year.between(1, 9999) & month_num.isNotNull(), F.make_date(year, month_num, F.lit(1)))
                .alias("date"),
                "period", "indicator",
                plain_number("data_value").alias("death_count"),
                plain_number("percent_complete").alias("pct_complete"),
                plain_number("predicted_value").alias("predicted_value"))
            .where(F.col("death_count").isNotNull()))


def drug_label(c: str | Column = "indicator", labels: dict[str, str] = DRUG_LABELS) -> Column:
    """Display name of an indicator; unknown values pass through."""
    c = F.col(c) if isinstance(c, str) else c
    pairs = []
    for raw, label in labels.items():
        pairs += [F.lit(raw), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def _total_12m(clean: DataFrame) -> DataFrame:
    return clean.where((F.col("indicator") == TOTAL) & (F.col("period") == PERIOD_12M))


def _december(df: DataFrame) -> DataFrame:
    return df.where(F.col("month") == "December")


def latest_year(clean: DataFrame) -> Column:
    """The latest year in the cleaned rows, as a scalar subquery."""
    return clean.select(F.max("year")).scalar()


def _year_or_latest(clean: DataFrame, year: int | None) -> Column:
    return F.lit(year) if year is not None else latest_year(clean)


def national_trend(clean: DataFrame) -> DataFrame:
    return (_total_12m(clean).where(F.col("state_abbr") == "US")
            .select("date", "year", "month_num", "death_count"))


def national_peak(clean: DataFrame) -> DataFrame:
    """The national row with the most deaths; the earliest date wins a tie."""
    return national_trend(clean).orderBy(F.desc("death_count"), F.asc("date")).limit(1)


def _latest_row(series: DataFrame) -> DataFrame:
    return series.orderBy(F.desc("date"), F.desc("death_count")).limit(1)


def national_headline(clean: DataFrame, compare: str = "previous_year_end") -> DataFrame:
    """Latest national deaths against the previous year's last month (or the same month).

    change and pct_change are null without a previous row; direction is 'down',
    'up' or null; deaths_per_day rounds down; states_tracked excludes the nation.
    """
    series = national_trend(clean)
    latest = _latest_row(series).select(
        F.col("date").alias("latest_date"), F.col("death_count").alias("latest_deaths"),
        F.col("year").alias("_ly"), F.col("month_num").alias("_lm"))
    if compare == "previous_year_end":
        prev = (series.groupBy("year")
                .agg(F.max_by(F.struct("date", "death_count"), F.struct("date", "death_count")).alias("p"))
                .select(F.col("year").alias("_py"), F.col("p.date").alias("prev_date"),
                        F.col("p.death_count").alias("prev_deaths")))
        joined = latest.join(prev, F.col("_py") == F.col("_ly") - 1, "left")
    elif compare == "same_month":
        prev = (series.groupBy("year", "month_num")
                .agg(F.min("date").alias("prev_date"), F.max("death_count").alias("prev_deaths"))
                .select(F.col("year").alias("_py"), F.col("month_num").alias("_pm"), "prev_date", "prev_deaths"))
        joined = latest.join(prev, (F.col("_py") == F.col("_ly") - 1) & (F.col("_pm") == F.col("_lm")), "left")
    else:
        raise ValueError("compare must be 'previous_year_end' or 'same_month'")
    change = F.col("latest_deaths") - F.col("prev_deaths")
    states = clean.select((F.count_distinct("state_abbr") - 1).cast("bigint")).scalar()
    return joined.select(
        "latest_date", "latest_deaths", "prev_date", "prev_deaths",
        change.alias("change"),
        F.when(F.col("prev_deaths") != 0, change / F.col("prev_deaths") * 100).alias("pct_change"),
        F.when(change < 0, "down").when(change > 0, "up").alias("direction"),
        F.floor(F.col("latest_deaths") / 365).cast("bigint").alias("deaths_per_day"),
        states.alias("states_tracked"))


def state_december_totals(clean: DataFrame, year: int | None = None) -> DataFrame:
    """December TOTAL 12-month rows of one year, states only (no US, no YC)."""
    return (_december(_total_12m(clean))
            .where((F.col("year") == _year_or_latest(clean, year)) & ~F.col("state_abbr").isin(*NON_STATE_CODES)))


def state_rates_per_100k(clean: DataFrame, populations: DataFrame, year: int | None = None) -> DataFrame:
    rows = state_december_totals(clean, year)
    joined = rows.join(populations.select("state_abbr", "population"), "state_abbr", "left")
    rate = round_half_even(F.col("death_count") / F.col("population") * 100000, 1)
    return joined.select("state_abbr", "state_name", "death_count", "population",
                         F.when(F.col("population").isNotNull() & (F.col("population") != 0), rate)
                         .alias("rate_per_100k"))


def state_rates_trend(clean: DataFrame, populations: DataFrame) -> DataFrame:
    """The rates of ``state_rates_per_100k`` for every year with a December."""
    rows = _december(_total_12m(clean)).where(~F.col("state_abbr").isin("US", "YC"))
    joined = rows.join(populations.select("state_abbr", "population"), "state_abbr", "left")
    rate = round_half_even(F.try_divide("death_count", F.col("population")) * 100000, 1)
    return joined.select("state_abbr", "state_name", "year", "death_count", "population", rate.alias("rate_per_100k"))


def leading_drug_by_state(clean: DataFrame) -> DataFrame:
    """The drug with the most December deaths of each state and year, and whether the year before had another.

    Ties go to the first name. The change is null where the year before has no row, also
    where an earlier year has one.
    """
    rows = _december(clean).where((F.col("period") == PERIOD_12M) & ~F.col("state_abbr").isin("US", "YC"))
    name = F.when(F.col("indicator").isin(*PLAIN_DRUG_NAMES), drug_label(labels=PLAIN_DRUG_NAMES))
    total = F.max(F.when(F.col("indicator") == TOTAL, F.col("death_count")))
    leading = rows.withColumn("drug_name", name).groupBy("state_abbr", "year").agg(
        F.min(F.when(F.col("drug_name").isNotNull(), F.struct((-F.col("death_count")).alias("fewer"), "drug_name"))).alias("top"),
        total.alias("total")).where("top IS NOT NULL")
    by_year = Window.partitionBy("state_abbr").orderBy("year").rangeBetween(-1, -1)
    return leading.select(
        "state_abbr", "year", "top.drug_name", (-F.col("top.fewer")).alias("deaths"),
        F.try_divide(-100 * F.col("top.fewer"), "total").alias("share_pct"),
        F.first("top.drug_name").over(by_year).alias("previous_drug")).withColumn(
        "changed", F.col("drug_name") != F.col("previous_drug"))


def _ranked(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """Order a small result and number it from 1 (top-k when ``k`` is given)."""
    if k is not None:
        df = df.orderBy(*order).limit(k)
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_states_by_rate(clean: DataFrame, populations: DataFrame, year: int | None = None, k: int = 15) -> DataFrame:
    rates = state_rates_per_100k(clean, populations, year).where(F.col("rate_per_100k").isNotNull())
    order = [F.desc("rate_per_100k"), F.desc("death_count"), F.asc("state_abbr")]
    return _ranked(rates, order, k).select("rank", "state_abbr", "state_name", "death_count", "population",
                                           "rate_per_100k")


def state_ranking(clean: DataFrame, year: int | None = None) -> DataFrame:
    rows = state_december_totals(clean, year)
    order = [F.desc("death_count"), F.asc("state_abbr")]
    return _ranked(rows, order, None).select("rank", "state_abbr", "state_name", "death_count")


def state_drug_matrix(clean: DataFrame, year: int | None = None, drugs=MATRIX_DRUGS, top: int = 10) -> DataFrame:
    """December deaths by drug for the top states of the ranking; null where no row exists."""
    y = _year_or_latest(clean, year)
    top_states = (state_ranking(clean, year).where(F.col("rank") <= top).select("state_name").distinct())
    grid = top_states.select("state_name", F.explode(F.array(*[F.lit(d) for d in drugs])).alias("indicator"))
    sums = (_december(clean)
            .where((F.col("period") == PERIOD_12M) & (F.col("year") == y)
                   & ~F.col("state_abbr").isin(*NON_STATE_CODES) & F.col("indicator").isin(*drugs))
            .groupBy("state_name", "indicator").agg(F.sum("death_count").alias("deaths")))
    return grid.join(sums, ["state_name", "indicator"], "left").select("state_name", "indicator", "deaths")


def default_states(clean: DataFrame) -> list[str]:
    """The default trend states present in the data, else the first five names."""
    names = [r[0] for r in clean.select("state_name").where(F.col("state_name").isNotNull())
             .distinct().orderBy("state_name").collect()]
    chosen = [s for s in DEFAULT_TREND_STATES if s in set(names)]
    return chosen or names[:5]


def state_trends(clean: DataFrame, states: list[str] | None = None) -> DataFrame:
    states = states if states is not None else default_states(clean)
    return (_total_12m(clean).where(F.col("state_name").isin(*states))
            .select("state_name", "date", "death_count"))


def state_yoy_change(clean: DataFrame, states: list[str] | None = None, year: int | None = None) -> DataFrame:
    """December-to-December change per selected state; empty unless both years have rows."""
    states = states if states is not None else default_states(clean)
    y = _year_or_latest(clean, year)
    rows = (_december(_total_12m(clean))
            .where(F.col("state_name").isin(*states) & ((F.col("year") == y) | (F.col("year") == y - 1))))
    per_state = rows.groupBy("state_name").agg(
        F.avg(F.when(F.col("year") == y - 1, F.col("death_count"))).alias("prev_deaths"),
        F.avg(F.when(F.col("year") == y, F.col("death_count"))).alias("curr_deaths"))
    both = rows.select((F.count_distinct("year") == 2).alias("b")).scalar()
    change = F.col("curr_deaths") - F.col("prev_deaths")
    out = per_state.where(both).select(
        "state_name", "prev_deaths", "curr_deaths", change.alias("change"),
        F.when(change < 0, "Improving").otherwise("Worsening").alias("trend"))
    order = [F.asc_nulls_last("change"), F.asc("state_name")]
    return _ranked(out, order, None).select("rank", "state_name", "prev_deaths", "curr_deaths", "change", "trend")


def state_and_year_lists(clean: DataFrame) -> DataFrame:
    names = clean.where(F.col("state_name").isNotNull()).select("state_name").distinct()
    names = names.select(F.lit("state_name").alias("kind"),
                         F.row_number().over(Window.orderBy("state_name")).cast("int").alias("position"),
                         F.col("state_name").alias("value"))
    years = clean.where(F.col("year").isNotNull()).select("year").distinct()
    years = years.select(F.lit("year").alias("kind"),
                         F.row_number().over(Window.orderBy(F.desc("year"))).cast("int").alias("position"),
                         F.col("year").cast("string").alias("value"))
    return names.unionByName(years)


def drug_trends(clean: DataFrame, drugs=DRUG_CATEGORIES) -> DataFrame:
    return (clean.where((F.col("state_abbr") == "US") & (F.col("period") == PERIOD_12M)
                        & F.col("indicator").isin(*drugs))
            .select("indicator", "date", "death_count"))


def drug_toll_yoy(clean: DataFrame, year: int | None = None) -> DataFrame:
    """National December deaths by drug with the change from the previous December."""
    trends = clean.where((F.col("state_abbr") == "US") & (F.col("period") == PERIOD_12M)
                         & F.col("indicator").isin(*DRUG_CATEGORIES))
    y = F.lit(year) if year is not None else trends.select(F.max("year")).scalar()
    dec = _december(trends)
    curr = dec.where(F.col("year") == y).select("indicator", F.col("death_count").alias("deaths"))
    prev = (dec.where(F.col("year") == y - 1).groupBy("indicator")
            .agg(F.min_by("death_count", "date").alias("prev_deaths")))
    joined = curr.join(prev, "indicator", "left")
    pct = F.when(F.col("prev_deaths") != 0, (F.col("deaths") - F.col("prev_deaths")) / F.col("prev_deaths") * 100)
    out = joined.select("indicator", "deaths", "prev_deaths", pct.alias("pct_change"))
    out = out.withColumn("improving", F.when(F.col("pct_change").isNotNull(), F.col("pct_change") < 0))
    order = [F.desc("deaths"), F.asc("indicator")]
    return _ranked(out, order, None).select("rank", "indicator", "deaths", "prev_deaths", "pct_change", "improving")


def drug_pair_series(clean: DataFrame, a: str = SYNTHETIC_OPIOIDS, b: str = HEROIN) -> DataFrame:
    rows = clean.where((F.col("state_abbr") == "US") & (F.col("period") == PERIOD_12M)
                       & F.col("indicator").isin(a, b))
    return rows.groupBy("date").agg(
        F.sum(F.when(F.col("indicator") == a, F.col("death_count"))).alias("a_deaths"),
        F.sum(F.when(F.col("indicator") == b, F.col("death_count"))).alias("b_deaths"))


def annual_snapshot(clean: DataFrame) -> DataFrame:
    return (_december(_total_12m(clean))
            .select("state_abbr", "state_name", "year", F.col("death_count").alias("deaths")))


def national_fall_from_peak(clean: DataFrame) -> DataFrame:
    latest = _latest_row(national_trend(clean))
    joined = national_peak(clean).select(
        F.col("date").alias("peak_date"), F.col("death_count").alias("peak_deaths"),
        latest.select("date").scalar().alias("latest_date"),
        latest.select("death_count").scalar().alias("latest_deaths"))
    pct = F.when(F.col("peak_deaths") != 0,
                 (F.col("latest_deaths") - F.col("peak_deaths")) / F.col("peak_deaths") * 100)
    return joined.select("peak_date", "peak_deaths", "latest_date", "latest_deaths", pct.alias("pct_from_peak"))


def drug_crossover(clean: DataFrame, a: str = SYNTHETIC_OPIOIDS, b: str = HEROIN) -> DataFrame:
    pairs = drug_pair_series(clean, a, b)
    return (pairs.where(F.col("a_deaths").isNotNull() & F.col("b_deaths").isNotNull()
                        & (F.col("a_deaths") > F.col("b_deaths")))
            .orderBy("date").limit(1).select("date", "a_deaths", "b_deaths"))


def top10_state_share(clean: DataFrame, year: int | None = None, top: int = 10) -> DataFrame:
    ranking = state_ranking(clean, year)
    y = _year_or_latest(clean, year)
    agg = ranking.agg(
        F.sum(F.when(F.col("rank") <= top, F.col("death_count"))).alias("top10_deaths"),
        F.sum("death_count").alias("all_deaths"),
        F.count(F.lit(1)).alias("_n"))
    return agg.where(F.col("_n") > 0).select(
        y.cast("int").alias("year"), "top10_deaths", "all_deaths",
        F.when(F.col("all_deaths") != 0, F.col("top10_deaths") / F.col("all_deaths") * 100).alias("share_pct"))
