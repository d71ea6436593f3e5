"""DuckDB statements that state what the split, label and baseline-score queries return."""

from surgecast.plans.surveillance_sql import PRELUDE, _ts

_SPLIT = """
ordered AS (SELECT zip_code, w, row_number() OVER (ORDER BY w, zip_code) AS rn, count(*) OVER () AS n FROM grid),
split AS (SELECT zip_code, w, CASE WHEN rn <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM ordered),
"""

_LABELS = """
x AS (SELECT zip_code, w, (2 * ems_dispatch_count + ed_admission_count)::BIGINT AS x, ems_dispatch_count FROM cells),
g AS (SELECT count(*) AS n, sum(x) AS s1, sum(x * x) AS s2 FROM x),
r AS (SELECT zip_code, w, x,
        sum(ems_dispatch_count) OVER (PARTITION BY zip_code ORDER BY w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)::DOUBLE
          / count(*) OVER (PARTITION BY zip_code ORDER BY w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS roll1w,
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
lab AS (SELECT zip_code, w, roll1w,""" + ",".join(
    f"""
  CASE WHEN (coalesce(lead(dd, 1) OVER (PARTITION BY zip_code ORDER BY w), dd)
             - coalesce(lag(dd, {h - 1}) OVER (PARTITION BY zip_code ORDER BY w), 0)) / 2.0
            > greatest(mean * {float(h)} + sd * 0.5 * sqrt({float(h)}), 0.5) THEN 1 ELSE 0 END AS {name}"""
    for h, name in ((4, "target_24h"), (8, "target_48h"), (12, "target_72h"))) + """
  FROM b),
"""

TEMPORAL_SPLIT = PRELUDE + _SPLIT + f"_x AS (SELECT 1)\nSELECT zip_code, {_ts('w')} AS window_start, split FROM split"

LABEL_RATES = PRELUDE + _SPLIT + _LABELS + """
j AS (SELECT l.*, s.split FROM lab l JOIN split s USING (zip_code, w)),
parts AS (SELECT 'all' AS part, * FROM j UNION ALL SELECT split AS part, * FROM j),
hz AS (SELECT '24h' AS horizon, part, target_24h AS y FROM parts
       UNION ALL SELECT '48h', part, target_48h FROM parts UNION ALL SELECT '72h', part, target_72h FROM parts)
SELECT horizon, part, count(*)::BIGINT AS rows, sum(y)::BIGINT AS positives, sum(y)::DOUBLE / count(*) AS positive_rate
FROM hz GROUP BY horizon, part"""

CLASS_WEIGHTS = PRELUDE + _SPLIT + _LABELS + """
j AS (SELECT l.* FROM lab l JOIN split s USING (zip_code, w) WHERE s.split = 'train'),
hz AS (SELECT '24h' AS horizon, target_24h AS y FROM j UNION ALL SELECT '48h', target_48h FROM j
       UNION ALL SELECT '72h', target_72h FROM j)
SELECT horizon, count(*) FILTER (WHERE y = 0)::BIGINT AS negatives, count(*) FILTER (WHERE y = 1)::BIGINT AS positives,
  (count(*) FILTER (WHERE y = 0))::DOUBLE / greatest(count(*) FILTER (WHERE y = 1), 1) AS pos_weight
FROM hz GROUP BY horizon"""

_SCORED = "scored AS (SELECT zip_code, w, target_24h AS y, roll1w AS s FROM lab),\n"

BASELINE_SCORE_AUC = PRELUDE + _LABELS + _SCORED + """
pos AS (SELECT s FROM scored WHERE y = 1), neg AS (SELECT s FROM scored WHERE y = 0),
pn AS (SELECT (SELECT count(*) FROM pos) AS p, (SELECT count(*) FROM neg) AS n),
per AS (SELECT s, count(*) FILTER (WHERE y = 1) AS ps, count(*) FILTER (WHERE y = 0) AS ns FROM scored GROUP BY s),
cum AS (SELECT s, ps, ns, coalesce(sum(ns) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS nb FROM per)
SELECT CASE WHEN pn.p > 0 AND pn.n > 0 THEN sum(ps * (nb + 0.5 * ns)) / (pn.p * pn.n) END AS auc,
  pn.p::BIGINT AS positives, pn.n::BIGINT AS negatives FROM cum, pn GROUP BY pn.p, pn.n"""

BASELINE_SCORE_AVERAGE_PRECISION = PRELUDE + _LABELS + _SCORED + """
per AS (SELECT s, count(*) FILTER (WHERE y = 1) AS ps, count(*) FILTER (WHERE y = 0) AS ns FROM scored GROUP BY s),
cum AS (SELECT s, ps, sum(ps) OVER (ORDER BY s DESC) AS tp, sum(ns) OVER (ORDER BY s DESC) AS fp FROM per),
tot AS (SELECT sum(ps) AS p FROM per)
SELECT CASE WHEN tot.p > 0 THEN sum(ps::DOUBLE / tot.p * (tp::DOUBLE / (tp + fp))) END AS average_precision
FROM cum, tot GROUP BY tot.p"""

BASELINE_SCORE_PRECISION_AT_TOP = PRELUDE + _LABELS + _SCORED + """
k AS (SELECT greatest(floor(count(*) * 0.05), 1)::BIGINT AS k FROM scored),
o AS (SELECT y, row_number() OVER (ORDER BY s DESC, zip_code ASC, w ASC) AS rn FROM scored)
SELECT k.k, avg(y::DOUBLE) AS precision_at_top FROM o, k WHERE rn <= k.k GROUP BY k.k"""
