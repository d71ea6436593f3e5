"""DuckDB statements that state what the grid queries return, used to test them.

Tables are registered as views under their own names. Times are handled as
epoch microseconds so the statements do not depend on DuckDB's time zone.
"""

STEP_US = 21_600_000_000  # six hours in microseconds

VALID_FEEDS = """
ems AS (SELECT DISTINCT * FROM ems_runs WHERE "timestamp" IS NOT NULL AND zip_code IS NOT NULL
        AND event_type IS NOT NULL AND naloxone_administered IS NOT NULL AND outcome IS NOT NULL),
ed AS (SELECT DISTINCT * FROM ed_visits WHERE "timestamp" IS NOT NULL AND zip_code IS NOT NULL
       AND icd10_code IS NOT NULL AND disposition IS NOT NULL),
nal AS (SELECT DISTINCT * FROM naloxone_kits WHERE "timestamp" IS NOT NULL AND zip_code IS NOT NULL
        AND distribution_type IS NOT NULL AND units_distributed IS NOT NULL),
dea AS (SELECT DISTINCT * FROM drug_seizures WHERE "timestamp" IS NOT NULL AND zip_code IS NOT NULL
        AND drug_type IS NOT NULL AND quantity_grams IS NOT NULL),
"""

SPINE = f"""
all_ts AS (SELECT epoch_us("timestamp") AS t FROM ems UNION ALL SELECT epoch_us("timestamp") FROM ed
           UNION ALL SELECT epoch_us("timestamp") FROM nal UNION ALL SELECT epoch_us("timestamp") FROM dea),
bounds AS (SELECT (min(t) // {STEP_US}) * {STEP_US} AS lo,
                  ((max(t) + {STEP_US} - 1) // {STEP_US}) * {STEP_US} AS hi FROM all_ts),
spine AS (SELECT unnest(range(lo, hi + 1, {STEP_US})) AS w FROM bounds),
"""

GRID = """
grid AS (SELECT z.*, s.w FROM zip_profiles z, spine s),
"""

CELLS = f"""
ems_c AS (SELECT zip_code, (epoch_us("timestamp") // {STEP_US}) * {STEP_US} AS w,
          count(*) AS ems_dispatch_count, avg(CAST(naloxone_administered AS INTEGER)) AS ems_naloxone_rate,
          count(*) FILTER (WHERE outcome = 'fatal') AS ems_fatal_count,
          avg(response_time_min) AS ems_avg_response_time FROM ems GROUP BY ALL),
ed_c AS (SELECT zip_code, (epoch_us("timestamp") // {STEP_US}) * {STEP_US} AS w,
         count(*) AS ed_admission_count, count(*) FILTER (WHERE disposition = 'expired') AS ed_expired_count,
         avg(length_of_stay_hours) AS ed_avg_los,
         count(*) FILTER (WHERE icd10_code IN ('T40.4X1A', 'T40.3X1A')) AS ed_fentanyl_count
         FROM ed GROUP BY ALL),
nal_c AS (SELECT zip_code, (epoch_us("timestamp") // {STEP_US}) * {STEP_US} AS w,
          count(*) AS naloxone_dist_count, sum(units_distributed) AS naloxone_units_total FROM nal GROUP BY ALL),
dea_c AS (SELECT zip_code, (epoch_us("timestamp") // {STEP_US}) * {STEP_US} AS w,
          count(*) AS dea_seizure_count, sum(quantity_grams) AS dea_total_grams,
          sum(estimated_street_value) AS dea_street_value,
          count(*) FILTER (WHERE regexp_matches(drug_type, 'Fentanyl|Carfentanil')) AS dea_fentanyl_seizures
          FROM dea GROUP BY ALL),
cells AS (
  SELECT g.zip_code, g.w, g.vulnerability_score,
    coalesce(a.ems_dispatch_count, 0)::BIGINT AS ems_dispatch_count,
    coalesce(a.ems_naloxone_rate, 0)::DOUBLE AS ems_naloxone_rate,
    coalesce(a.ems_fatal_count, 0)::BIGINT AS ems_fatal_count,
    coalesce(a.ems_avg_response_time, 0)::DOUBLE AS ems_avg_response_time,
    coalesce(b.ed_admission_count, 0)::BIGINT AS ed_admission_count,
    coalesce(b.ed_expired_count, 0)::BIGINT AS ed_expired_count,
    coalesce(b.ed_avg_los, 0)::DOUBLE AS ed_avg_los,
    coalesce(b.ed_fentanyl_count, 0)::BIGINT AS ed_fentanyl_count,
    coalesce(c.naloxone_dist_count, 0)::BIGINT AS naloxone_dist_count,
    coalesce(c.naloxone_units_total, 0)::BIGINT AS naloxone_units_total,
    coalesce(d.dea_seizure_count, 0)::BIGINT AS dea_seizure_count,
    coalesce(d.dea_total_grams, 0)::DOUBLE AS dea_total_grams,
    coalesce(d.dea_street_value, 0)::DOUBLE AS dea_street_value,
    coalesce(d.dea_fentanyl_seizures, 0)::BIGINT AS dea_fentanyl_seizures
  FROM grid g
  LEFT JOIN ems_c a ON a.zip_code = g.zip_code AND a.w = g.w
  LEFT JOIN ed_c b ON b.zip_code = g.zip_code AND b.w = g.w
  LEFT JOIN nal_c c ON c.zip_code = g.zip_code AND c.w = g.w
  LEFT JOIN dea_c d ON d.zip_code = g.zip_code AND d.w = g.w),
"""

PRELUDE = "WITH " + VALID_FEEDS + SPINE + GRID + CELLS


def _ts(expr: str) -> str:
    return f"to_timestamp(({expr}) / 1000000)"


TIME_SPINE = ("WITH " + VALID_FEEDS + SPINE + "_x AS (SELECT 1)\n"
              f"SELECT {_ts('w')} AS window_start, {_ts(f'w + {STEP_US}')} AS window_end FROM spine")

BASE_GRID = ("WITH " + VALID_FEEDS + SPINE + GRID + "_x AS (SELECT 1)\n"
             f"SELECT zip_code, {_ts('w')} AS window_start, {_ts(f'w + {STEP_US}')} AS window_end, lat, lon, "
             "poverty_rate, unemployment_rate, median_income, uninsured_pct, population, vulnerability_score, "
             "is_hotspot FROM grid")

CELL_EVENT_FEATURES = PRELUDE + "_x AS (SELECT 1)\n" + f"""
SELECT zip_code, {_ts('w')} AS window_start, ems_dispatch_count, ems_naloxone_rate, ems_fatal_count,
  ems_avg_response_time, ed_admission_count, ed_expired_count, ed_avg_los, ed_fentanyl_count,
  naloxone_dist_count, naloxone_units_total, dea_seizure_count, dea_total_grams, dea_street_value,
  dea_fentanyl_seizures
FROM cells"""


def _temporal_cols(signal: str, prefix: str) -> str:
    w = "PARTITION BY zip_code ORDER BY w"
    return f"""
  sum({signal}) OVER (PARTITION BY zip_code ORDER BY w ROWS BETWEEN 111 PRECEDING AND CURRENT ROW) AS {prefix}_s4,
  count(*) OVER (PARTITION BY zip_code ORDER BY w ROWS BETWEEN 111 PRECEDING AND CURRENT ROW) AS {prefix}_n4,
  sum({signal}) OVER (PARTITION BY zip_code ORDER BY w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS {prefix}_s1,
  count(*) OVER (PARTITION BY zip_code ORDER BY w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS {prefix}_n1,
  coalesce(lag({signal}, 1) OVER ({w}), 0)::BIGINT AS {prefix}_lag_1,
  coalesce(lag({signal}, 4) OVER ({w}), 0)::BIGINT AS {prefix}_lag_4"""


def _temporal_out(prefix: str) -> str:
    return f"""
  {prefix}_s4::DOUBLE / {prefix}_n4 AS {prefix}_rolling_4w,
  {prefix}_s1::DOUBLE / {prefix}_n1 AS {prefix}_rolling_1w,
  {prefix}_lag_1, {prefix}_lag_4,
  ({prefix}_s1 * {prefix}_n4 - {prefix}_s4 * {prefix}_n1)::DOUBLE / ({prefix}_n1 * {prefix}_n4) AS {prefix}_velocity"""


SIGNALS = (("ems_dispatch_count", "ems_dispatch"), ("ed_admission_count", "ed_admission"),
           ("naloxone_units_total", "naloxone_units"), ("dea_seizure_count", "dea_seizure"))

TEMPORAL = ("temporal_raw AS (SELECT zip_code, w, " + ",".join(_temporal_cols(s, p) for s, p in SIGNALS)
            + " FROM cells),\n"
            + "temporal AS (SELECT zip_code, w, " + ",".join(_temporal_out(p) for _, p in SIGNALS)
            + " FROM temporal_raw),\n")

TEMPORAL_FEATURES = PRELUDE + TEMPORAL + "_x AS (SELECT 1)\n" + f"""
SELECT zip_code, {_ts('w')} AS window_start, * EXCLUDE (zip_code, w) FROM temporal"""

VELOCITY_ZSCORE = PRELUDE + TEMPORAL + "_x AS (SELECT 1)\n" + f"""
SELECT zip_code, {_ts('w')} AS window_start, naloxone_units_velocity,
  (naloxone_units_velocity - avg(naloxone_units_velocity) OVER (PARTITION BY zip_code))
  / (stddev_samp(naloxone_units_velocity) OVER (PARTITION BY zip_code) + 0.00000001) AS naloxone_velocity_zscore
FROM temporal"""

FASTEST_RISING_ZIPS = PRELUDE + TEMPORAL + """
latest AS (SELECT max(w) AS w FROM cells WHERE ems_dispatch_count > 0),
ranked AS (SELECT t.zip_code, t.w, t.ems_dispatch_velocity, c.ems_dispatch_count, t.ems_dispatch_rolling_1w,
             t.ems_dispatch_rolling_4w,
             row_number() OVER (ORDER BY t.ems_dispatch_velocity DESC, t.zip_code ASC) AS rank
           FROM temporal t JOIN cells c USING (zip_code, w) JOIN latest l ON t.w = l.w)
""" + f"""SELECT rank::INTEGER AS rank, zip_code, {_ts('w')} AS window_start, ems_dispatch_velocity,
  ems_dispatch_count, ems_dispatch_rolling_1w, ems_dispatch_rolling_4w FROM ranked WHERE rank <= 10"""

CALENDAR_FEATURES = ("WITH " + VALID_FEEDS + SPINE + GRID + "_x AS (SELECT 1)\n" + f"""
SELECT zip_code, {_ts('w')} AS window_start,
  ((w // 3600000000) % 24)::INTEGER AS hour_of_day,
  (((w // 86400000000) + 3) % 7)::INTEGER AS day_of_week,
  CASE WHEN (((w // 86400000000) + 3) % 7) >= 5 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN ((w // 3600000000) % 24) >= 20 OR ((w // 3600000000) % 24) < 6 THEN 1 ELSE 0 END AS is_night,
  month(make_timestamp(w))::INTEGER AS month
FROM grid""")

CYCLICAL_TIME_FEATURES = ("WITH " + VALID_FEEDS + SPINE + "_x AS (SELECT 1)\n" + f"""
SELECT {_ts('w')} AS window_start,
  sin(2 * pi() * ((w // 3600000000) % 24) / 24.0) AS hour_sin,
  cos(2 * pi() * ((w // 3600000000) % 24) / 24.0) AS hour_cos,
  sin(2 * pi() * (((w // 86400000000) + 3) % 7) / 7.0) AS dow_sin,
  cos(2 * pi() * (((w // 86400000000) + 3) % 7) / 7.0) AS dow_cos
FROM spine""")

EDGES = """
edges AS (SELECT a.zip_code, b.zip_code AS neighbor_zip,
            sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2) AS distance
          FROM zip_profiles a, zip_profiles b
          WHERE a.zip_code <> b.zip_code
            AND sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2) > 0
            AND sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2) < 0.07),
"""

NEIGHBOR_EDGES = "WITH " + EDGES + "_x AS (SELECT 1)\nSELECT zip_code, neighbor_zip, distance FROM edges"

NEIGHBOR_FEATURES = PRELUDE + EDGES + """
deg AS (SELECT zip_code, count(*) AS d FROM edges GROUP BY zip_code),
nb AS (SELECT e.zip_code, c.w, sum(c.ems_dispatch_count) AS ems_sum, sum(c.dea_seizure_count) AS dea_sum
       FROM edges e JOIN cells c ON c.zip_code = e.neighbor_zip GROUP BY ALL)
""" + f"""SELECT c.zip_code, {_ts('c.w')} AS window_start,
  CASE WHEN deg.d > 0 THEN coalesce(nb.ems_sum, 0)::DOUBLE / deg.d ELSE 0.0 END AS neighbor_ems_avg,
  coalesce(nb.dea_sum, 0)::BIGINT AS neighbor_seizure_total,
  c.dea_seizure_count * coalesce(c.vulnerability_score, 0.0) AS seizure_vulnerability_interaction
FROM cells c LEFT JOIN nb USING (zip_code, w) LEFT JOIN deg USING (zip_code)"""

MORANS_I_BY_WINDOW = PRELUDE + EDGES + """
n AS (SELECT count(*)::DOUBLE AS nz FROM zip_profiles),
wt AS (SELECT count(*)::DOUBLE AS wp FROM edges),
m AS (SELECT w, avg(ems_dispatch_count::DOUBLE) AS m FROM cells GROUP BY w),
dev AS (SELECT c.zip_code, c.w, c.ems_dispatch_count - m.m AS d FROM cells c JOIN m USING (w)),
num AS (SELECT a.w, sum(a.d * b.d) AS s FROM edges e JOIN dev a ON a.zip_code = e.zip_code
        JOIN dev b ON b.zip_code = e.neighbor_zip AND b.w = a.w GROUP BY a.w),
den AS (SELECT w, sum(d * d) AS s FROM dev GROUP BY w)
""" + f"""SELECT {_ts('s.w')} AS window_start,
  CASE WHEN wt.wp > 0 AND den.s > 1e-12 THEN (n.nz / wt.wp) * coalesce(num.s, 0) / den.s END AS morans_i
FROM spine s LEFT JOIN num USING (w) LEFT JOIN den USING (w), n, wt"""


def _labels(mode: str) -> str:
    sig = "(2 * ems_dispatch_count + ed_admission_count)"
    parts = [PRELUDE, f"""
x AS (SELECT zip_code, w, {sig}::BIGINT AS x FROM cells),
g AS (SELECT count(*) AS n, sum(x) AS s1, sum(x * x) AS s2 FROM x),
r AS (SELECT zip_code, w, x,
        row_number() OVER (PARTITION BY zip_code ORDER BY w) AS rn,
        sum(x) OVER (PARTITION BY zip_code ORDER BY w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS f1,
        sum(x * x) OVER (PARTITION BY zip_code ORDER BY w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS f2,
        count(*) OVER (PARTITION BY zip_code ORDER BY w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS k,
        sum(x) OVER (PARTITION BY zip_code ORDER BY w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c1,
        first_value(x) OVER (PARTITION BY zip_code ORDER BY w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x0
      FROM x),
b AS (SELECT r.*, c1 - x0 AS dd,
        CASE WHEN rn >= 4 THEN f1::DOUBLE / (2 * k)::DOUBLE ELSE g.s1::DOUBLE / (2 * g.n)::DOUBLE END AS mean,
        greatest(coalesce(sqrt(CASE WHEN rn >= 4 THEN (k * f2 - f1 * f1)::DOUBLE / (4 * k * (k - 1))::DOUBLE
                  ELSE (g.n * g.s2 - g.s1 * g.s1)::DOUBLE / (4 * g.n * (g.n - 1))::DOUBLE END), 0.1), 0.1) AS sd
      FROM r, g),
"""]
    targets = []
    for h, name in ((4, "target_24h"), (8, "target_48h"), (12, "target_72h")):
        if mode == "lookback":
            total = (f"(coalesce(lead(dd, 1) OVER (PARTITION BY zip_code ORDER BY w), dd) "
                     f"- coalesce(lag(dd, {h - 1}) OVER (PARTITION BY zip_code ORDER BY w), 0))")
        else:
            total = f"(lead(c1, {h}) OVER (PARTITION BY zip_code ORDER BY w) - c1)"
        thr = f"greatest(mean * {float(h)} + sd * 0.5 * sqrt({float(h)}), 0.5)"
        targets.append(f"CASE WHEN {total} IS NULL THEN NULL WHEN {total} / 2.0 > {thr} THEN 1 ELSE 0 END AS {name}")
    parts.append("_x AS (SELECT 1)\n")
    parts.append(f"SELECT zip_code, {_ts('w')} AS window_start, " + ", ".join(targets) + " FROM b")
    return "".join(parts)


SURGE_LABELS_LOOKBACK = _labels("lookback")
SURGE_LABELS_FORWARD = _labels("forward")
