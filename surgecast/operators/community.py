"""Census payloads to the per-zip census table, and the community-vulnerability queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.functions.columns import at_least_one, plain_number, round_half_even, strip_whitespace
from surgecast.sources.payloads import json_table_rows

ZIP_FIELD = "zip code tabulation area"
# Census variables of batch 1: population, poverty universe and count, median household
# income, civilian labour force, unemployed.
BATCH1_FIELDS = {
    "B01001_001E": "total_population", "B17001_001E": "poverty_universe", "B17001_002E": "poverty_below",
    "B19013_001E": "median_household_income", "B23025_003E": "civilian_labor_force", "B23025_005E": "unemployed",
}
# Census variables of batch 2: median age, insurance universe, three uninsured age bands.
BATCH2_FIELDS = {
    "B01002_001E": "median_age", "B27010_001E": "insurance_universe", "B27010_017E": "uninsured_band_1",
    "B27010_033E": "uninsured_band_2", "B27010_050E": "uninsured_band_3",
}
# Weights of the vulnerability score.
POVERTY_WEIGHT, UNEMPLOYMENT_WEIGHT, UNINSURED_WEIGHT = 0.4, 0.3, 0.3
HIGH_SCORE = 0.3
MODERATE_SCORE = 0.15
RESOURCE_SCORE = 0.2

CENSUS_COLUMNS = ("zip_code", "NAME", "total_population", "median_household_income", "median_age",
                  "poverty_rate", "unemployment_rate", "uninsured_pct", "vulnerability_score")


def _batch(rows: DataFrame, batch: int, fields: dict[str, str], with_name: bool) -> DataFrame:
    """One row per zip of one batch; identical rows delivered twice count once."""
    m = F.col("fields")
    cols = [m[ZIP_FIELD].alias("zip_code")]
    if with_name:
        cols.append(m["NAME"].alias("NAME"))
    cols += [plain_number(m[code]).alias(name) for code, name in fields.items()]
    values = rows.where(F.col("batch") == batch).select(*cols, "fetched_at", "payload_id")
    value_cols = [c for c in values.columns if c not in ("fetched_at", "payload_id")]
    # If a zip still repeats with different values, the latest delivery wins.
    latest = F.max_by(F.struct(*value_cols), F.struct("fetched_at", "payload_id"))
    return (values.where(F.col("zip_code").isNotNull())
            .groupBy("zip_code").agg(latest.alias("_v")).select("_v.*"))


def rate(num: str, den: str) -> Column:
    """``num / max(den, 1) * 100`` rounded to 1 decimal (half to even); null in, null out."""
    return round_half_even(F.col(num) / at_least_one(F.col(den)) * 100, 1)


def census_table(payloads: DataFrame) -> DataFrame:
    """Merge both census batches per zip (full outer) and derive rates and the score."""
    rows = json_table_rows(payloads, keep=("payload_id", "batch", "fetched_at"))
    b1 = _batch(rows, 1, BATCH1_FIELDS, with_name=True)
    b2 = _batch(rows, 2, BATCH2_FIELDS, with_name=False).withColumn("_has_b2", F.lit(True))
    merged = b1.join(b2, "zip_code", "full")
    bands = sum((F.coalesce(F.col(f"uninsured_band_{i}"), F.lit(0.0)) for i in (1, 2, 3)), F.lit(0.0))
    uninsured = F.when(F.col("_has_b2"),
                       round_half_even(bands / at_least_one(F.col("insurance_universe")) * 100, 1))
    out = merged.select(
        "zip_code", "NAME", F.col("total_population").cast("bigint").alias("total_population"),
        "median_household_income", "median_age",
        rate("poverty_below", "poverty_universe").alias("poverty_rate"),
        rate("unemployed", "civilian_labor_force").alias("unemployment_rate"),
        uninsured.alias("uninsured_pct"))
    score = (F.coalesce(F.col("poverty_rate"), F.lit(0.0)) / 100 * POVERTY_WEIGHT
             + F.coalesce(F.col("unemployment_rate"), F.lit(0.0)) / 100 * UNEMPLOYMENT_WEIGHT
             + F.coalesce(F.col("uninsured_pct"), F.lit(0.0)) / 100 * UNINSURED_WEIGHT)
    return out.withColumn("vulnerability_score", round_half_even(score, 3))


def vulnerability_summary(census: DataFrame) -> DataFrame:
    agg = census.agg(
        F.count(F.lit(1)).alias("zips"),
        F.avg("poverty_rate").alias("avg_poverty_rate"),
        F.median("median_household_income").alias("median_income"),
        F.count_if(F.col("vulnerability_score") > HIGH_SCORE).alias("high_score_zips"))
    return agg.select(
        F.col("zips").cast("bigint"), "avg_poverty_rate", F.col("median_income").cast("double"),
        F.col("high_score_zips").cast("bigint"),
        F.when(F.col("zips") > 0, F.col("high_score_zips") / F.col("zips") * 100).alias("high_score_pct"))


def score_histogram(census: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins between the minimum and maximum score; empty bins have n = 0.

    The bin edges come from a scalar subquery; bins are generated, not collected.
    """
    scores = census.where(F.col("vulnerability_score").isNotNull()).select("vulnerability_score")
    bounds = scores.select(F.struct(F.min("vulnerability_score").alias("lo"),
                                    F.max("vulnerability_score").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    idx = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("vulnerability_score") - lo) / width) + 1, F.lit(bins)))
    counts = scores.select(idx.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    spark = census.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(counts, "bin", "left").where(lo.isNotNull())
    return out.select(
        "bin", (lo + (F.col("bin") - 1) * width).alias("bin_lo"), (lo + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def most_vulnerable(census: DataFrame, k: int = 50) -> DataFrame:
    order = [F.desc("vulnerability_score"), F.asc("zip_code")]
    top = census.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "zip_code", "NAME", "vulnerability_score", "poverty_rate", "unemployment_rate", "uninsured_pct",
                      "median_household_income", "total_population")


def zip_lookup(census: DataFrame, text: str) -> DataFrame:
    """The census row of the zip typed by a user (surrounding white space removed)."""
    return census.where(F.col("zip_code") == strip_whitespace(F.lit(text))).select(*CENSUS_COLUMNS)


def zip_risk_profile(census: DataFrame) -> DataFrame:
    """Tier, resource flag, score percentile and side of each national median, per zip.

    The percentile counts zips per distinct score and takes running sums over the
    (small) table of distinct scores, joined back to the zips.
    """
    score = F.col("vulnerability_score")
    n_all = census.select(F.count(F.lit(1))).scalar()
    per_score = census.where(score.isNotNull()).groupBy("vulnerability_score").agg(F.count(F.lit(1)).alias("_c"))
    cum = per_score.select("vulnerability_score",
                           F.sum("_c").over(Window.orderBy("vulnerability_score")
                                            .rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_le"))
    compared = ("poverty_rate", "unemployment_rate", "uninsured_pct", "median_household_income")
    # Exact medians in one pass; the census has one row per zip code, so it stays small.
    all_medians = census.select(F.struct(*[F.median(c).alias(c) for c in compared])).scalar()
    medians = {c: all_medians.getField(c) for c in compared}

    def side(c: str) -> Column:
        return F.when(F.col(c) > medians[c], "Above").otherwise("Below")

    joined = census.join(cum, "vulnerability_score", "left")
    return joined.select(
        "zip_code", "vulnerability_score",
        F.when(score > HIGH_SCORE, "High Risk").when(score > MODERATE_SCORE, "Moderate Risk")
        .otherwise("Lower Risk").alias("tier"),
        F.coalesce(score > RESOURCE_SCORE, F.lit(False)).alias("needs_resources"),
        (F.coalesce(F.col("_le"), F.lit(0)) * 100.0 / n_all).alias("percentile"),
        side("poverty_rate").alias("poverty_side"), side("unemployment_rate").alias("unemployment_side"),
        side("uninsured_pct").alias("uninsured_side"), side("median_household_income").alias("income_side"))


def approx_score_quantiles(census: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of the score and of median income (Greenwald-Khanna sketches).

    Relative rank error is about 1 / accuracy, well inside 0.01.
    """
    ps = [round(0.1 * i, 1) for i in range(1, 10)]
    cols = ("vulnerability_score", "median_household_income")
    agg = census.agg(*[F.percentile_approx(c, ps, accuracy).alias(c) for c in cols])
    parts = [agg.select(F.lit(c).alias("column_name"),
                        F.posexplode(F.col(c)).alias("_i", "value")) for c in cols]
    out = parts[0].unionByName(parts[1])
    p_of = F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("_i") + 1)
    return out.select("column_name", p_of.alias("p"), F.col("value").cast("double").alias("value"))
