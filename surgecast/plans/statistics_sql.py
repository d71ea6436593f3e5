"""DuckDB statements that state what the mortality queries return, used to test them.

Functions take the same optional parameters as the queries; the upper-case
constants are the statements with default parameters.
"""

from __future__ import annotations

_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
           "November", "December")
_TRACKED = ("Number of Drug Overdose Deaths", "Natural & semi-synthetic opioids (T40.2)", "Heroin (T40.1)",
            "Synthetic opioids, excl. methadone (T40.4)", "Methadone (T40.3)", "Opioids (T40.0-T40.4,T40.6)",
            "Cocaine (T40.5)", "Psychostimulants with abuse potential (T43.6)")
_DRUGS6 = ("Natural & semi-synthetic opioids (T40.2)", "Heroin (T40.1)", "Synthetic opioids, excl. methadone (T40.4)",
           "Methadone (T40.3)", "Cocaine (T40.5)", "Psychostimulants with abuse potential (T43.6)")
_DRUGS5 = ("Heroin (T40.1)", "Natural & semi-synthetic opioids (T40.2)", "Synthetic opioids, excl. methadone (T40.4)",
           "Cocaine (T40.5)", "Psychostimulants with abuse potential (T43.6)")


def _in(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_NUM}) THEN TRY_CAST({c} AS DOUBLE) END"


_MONTH_CASE = "CASE month " + " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(_MONTHS, 1)) + " END"

CLEAN = f"""WITH
raw AS (SELECT DISTINCT * FROM mortality_monthly WHERE indicator IN {_in(_TRACKED)}),
parsed AS (SELECT state AS state_abbr, state_name,
    CASE WHEN regexp_matches(year, '^[+-]?[0-9]+$') THEN TRY_CAST(year AS INTEGER) END AS year,
    month, ({_MONTH_CASE})::INTEGER AS month_num, period, indicator,
    {_num('data_value')} AS death_count, {_num('percent_complete')} AS pct_complete,
    {_num('predicted_value')} AS predicted_value FROM raw),
clean AS (SELECT state_abbr, state_name, year, month, month_num,
    CASE WHEN year IS NOT NULL AND month_num IS NOT NULL THEN make_date(year, month_num, 1) END AS date,
    period, indicator, death_count, pct_complete, predicted_value FROM parsed WHERE death_count IS NOT NULL),
total AS (SELECT * FROM clean WHERE indicator = 'Number of Drug Overdose Deaths' AND period = '12 month-ending'),
nat AS (SELECT date, year, month_num, death_count FROM total WHERE state_abbr = 'US'),
"""

MORTALITY_INGEST = CLEAN + "_x AS (SELECT 1)\nSELECT * FROM clean"

NATIONAL_TREND = CLEAN + "_x AS (SELECT 1)\nSELECT * FROM nat"

NATIONAL_PEAK = CLEAN + "_x AS (SELECT 1)\nSELECT * FROM nat ORDER BY death_count DESC, date ASC LIMIT 1"


def _headline(same_month: bool) -> str:
    if same_month:
        prev = ("prev AS (SELECT min(n.date) AS prev_date, max(n.death_count) AS prev_deaths FROM nat n, latest l "
                "WHERE n.year = l.year - 1 AND n.month_num = l.month_num),")
    else:
        prev = ("prev AS (SELECT n.date AS prev_date, n.death_count AS prev_deaths FROM nat n, latest l "
                "WHERE n.year = l.year - 1 ORDER BY n.date DESC, n.death_count DESC LIMIT 1),")
    return CLEAN + f"""
latest AS (SELECT * FROM nat ORDER BY date DESC, death_count DESC LIMIT 1),
{prev}
st AS (SELECT (count(DISTINCT state_abbr) - 1)::BIGINT AS states_tracked FROM clean)
SELECT l.date AS latest_date, l.death_count AS latest_deaths, p.prev_date, p.prev_deaths,
  l.death_count - p.prev_deaths AS change,
  CASE WHEN p.prev_deaths <> 0 THEN (l.death_count - p.prev_deaths) / p.prev_deaths * 100 END AS pct_change,
  CASE WHEN l.death_count - p.prev_deaths < 0 THEN 'down' WHEN l.death_count - p.prev_deaths > 0 THEN 'up' END
    AS direction,
  floor(l.death_count / 365)::BIGINT AS deaths_per_day, st.states_tracked
FROM latest l LEFT JOIN prev p ON TRUE, st"""


NATIONAL_HEADLINE = _headline(False)
NATIONAL_HEADLINE_SAME_MONTH = _headline(True)


def _year(year: int | None, table: str = "clean") -> str:
    return str(year) if year is not None else f"(SELECT max(year) FROM {table})"


def _state_dec(year: int | None) -> str:
    return (f"sdec AS (SELECT * FROM total WHERE month = 'December' AND year = {_year(year)} "
            f"AND state_abbr NOT IN ('US', 'YC')),\n")


def state_rates_sql(year: int | None = None) -> str:
    return CLEAN + _state_dec(year) + """
rates AS (SELECT s.state_abbr, s.state_name, s.death_count, p.population,
  CASE WHEN p.population IS NOT NULL AND p.population <> 0
    THEN round_even(s.death_count / p.population * 100000 * 10, 0) / 10 END AS rate_per_100k
  FROM sdec s LEFT JOIN state_populations p ON p.state_abbr = s.state_abbr),
_x AS (SELECT 1)
"""


def state_rates_per_100k_sql(year: int | None = None) -> str:
    return state_rates_sql(year) + "SELECT * FROM rates"


def top_states_by_rate_sql(year: int | None = None, k: int = 15) -> str:
    return state_rates_sql(year) + f"""SELECT * FROM (
  SELECT row_number() OVER (ORDER BY rate_per_100k DESC, death_count DESC, state_abbr ASC)::INTEGER AS rank, *
  FROM rates WHERE rate_per_100k IS NOT NULL) WHERE rank <= {k}"""


def _ranking(year: int | None) -> str:
    return CLEAN + _state_dec(year) + """
ranking AS (SELECT row_number() OVER (ORDER BY death_count DESC, state_abbr ASC)::INTEGER AS rank,
  state_abbr, state_name, death_count FROM sdec),
"""


def state_ranking_sql(year: int | None = None) -> str:
    return _ranking(year) + "_x AS (SELECT 1)\nSELECT * FROM ranking"


def state_drug_matrix_sql(year: int | None = None) -> str:
    drugs = ", ".join(f"('{d}')" for d in _DRUGS5)
    return _ranking(year) + f"""
tops AS (SELECT DISTINCT state_name FROM ranking WHERE rank <= 10),
drugs AS (SELECT * FROM (VALUES {drugs}) t(indicator)),
sums AS (SELECT state_name, indicator, sum(death_count) AS deaths FROM clean
  WHERE month = 'December' AND period = '12 month-ending' AND year = {_year(year)}
    AND state_abbr NOT IN ('US', 'YC') AND indicator IN {_in(_DRUGS5)} GROUP BY ALL)
SELECT t.state_name, d.indicator, s.deaths FROM tops t CROSS JOIN drugs d
LEFT JOIN sums s ON s.state_name = t.state_name AND s.indicator = d.indicator"""


_DEFAULT_STATES = ("United States", "Ohio", "California", "Florida", "West Virginia")


def _selected(states) -> str:
    if states is not None:
        return f"sel AS (SELECT unnest([{', '.join(repr(s) for s in states)}]) AS state_name),\n"
    return f"""names AS (SELECT DISTINCT state_name FROM clean WHERE state_name IS NOT NULL),
pref AS (SELECT state_name FROM names WHERE state_name IN {_in(_DEFAULT_STATES)}),
sel AS (SELECT state_name FROM pref UNION ALL
        SELECT state_name FROM (SELECT state_name FROM names ORDER BY state_name LIMIT 5)
        WHERE (SELECT count(*) FROM pref) = 0),
"""


def state_trends_sql(states=None) -> str:
    return (CLEAN + _selected(states) + "_x AS (SELECT 1)\n"
            "SELECT state_name, date, death_count FROM total WHERE state_name IN (SELECT state_name FROM sel)")


def state_yoy_change_sql(states=None, year: int | None = None) -> str:
    y = _year(year)
    return CLEAN + _selected(states) + f"""
rows AS (SELECT * FROM total WHERE month = 'December' AND state_name IN (SELECT state_name FROM sel)
         AND year IN ({y}, {y} - 1)),
per AS (SELECT state_name, avg(death_count) FILTER (WHERE year = {y} - 1) AS prev_deaths,
        avg(death_count) FILTER (WHERE year = {y}) AS curr_deaths FROM rows GROUP BY state_name),
ok AS (SELECT count(DISTINCT year) = 2 AS b FROM rows),
out AS (SELECT state_name, prev_deaths, curr_deaths, curr_deaths - prev_deaths AS change,
        CASE WHEN curr_deaths - prev_deaths < 0 THEN 'Improving' ELSE 'Worsening' END AS trend
        FROM per, ok WHERE ok.b)
SELECT row_number() OVER (ORDER BY change ASC NULLS LAST, state_name ASC)::INTEGER AS rank, * FROM out"""


STATE_AND_YEAR_LISTS = CLEAN + """_x AS (SELECT 1)
SELECT 'state_name' AS kind, row_number() OVER (ORDER BY state_name)::INTEGER AS position, state_name AS value
FROM (SELECT DISTINCT state_name FROM clean WHERE state_name IS NOT NULL)
UNION ALL
SELECT 'year', row_number() OVER (ORDER BY year DESC)::INTEGER, year::VARCHAR
FROM (SELECT DISTINCT year FROM clean WHERE year IS NOT NULL)"""

_DRUG_ROWS = (f"drows AS (SELECT * FROM clean WHERE state_abbr = 'US' AND period = '12 month-ending' "
              f"AND indicator IN {_in(_DRUGS6)}),\n")

DRUG_TRENDS = CLEAN + _DRUG_ROWS + "_x AS (SELECT 1)\nSELECT indicator, date, death_count FROM drows"


def drug_toll_yoy_sql(year: int | None = None) -> str:
    y = str(year) if year is not None else "(SELECT max(year) FROM drows)"
    return CLEAN + _DRUG_ROWS + f"""
cur AS (SELECT indicator, death_count AS deaths FROM drows WHERE month = 'December' AND year = {y}),
prv AS (SELECT indicator, arg_min(death_count, date) AS prev_deaths FROM drows
        WHERE month = 'December' AND year = {y} - 1 GROUP BY indicator),
o AS (SELECT c.indicator, c.deaths, p.prev_deaths,
      CASE WHEN p.prev_deaths <> 0 THEN (c.deaths - p.prev_deaths) / p.prev_deaths * 100 END AS pct_change
      FROM cur c LEFT JOIN prv p USING (indicator))
SELECT row_number() OVER (ORDER BY deaths DESC, indicator ASC)::INTEGER AS rank, indicator, deaths, prev_deaths,
  pct_change, CASE WHEN pct_change IS NOT NULL THEN pct_change < 0 END AS improving FROM o"""


_PAIR = """pair AS (SELECT date,
  sum(death_count) FILTER (WHERE indicator = 'Synthetic opioids, excl. methadone (T40.4)') AS a_deaths,
  sum(death_count) FILTER (WHERE indicator = 'Heroin (T40.1)') AS b_deaths
  FROM clean WHERE state_abbr = 'US' AND period = '12 month-ending'
   AND indicator IN ('Synthetic opioids, excl. methadone (T40.4)', 'Heroin (T40.1)') GROUP BY date),
"""

DRUG_PAIR_SERIES = CLEAN + _PAIR + "_x AS (SELECT 1)\nSELECT * FROM pair"

DRUG_CROSSOVER = CLEAN + _PAIR + """_x AS (SELECT 1)
SELECT date, a_deaths, b_deaths FROM pair WHERE a_deaths IS NOT NULL AND b_deaths IS NOT NULL
 AND a_deaths > b_deaths ORDER BY date LIMIT 1"""

ANNUAL_SNAPSHOT = CLEAN + """_x AS (SELECT 1)
SELECT state_abbr, state_name, year, death_count AS deaths FROM total WHERE month = 'December'"""

NATIONAL_FALL_FROM_PEAK = CLEAN + """
pk AS (SELECT * FROM nat ORDER BY death_count DESC, date ASC LIMIT 1),
lt AS (SELECT * FROM nat ORDER BY date DESC, death_count DESC LIMIT 1)
SELECT pk.date AS peak_date, pk.death_count AS peak_deaths, lt.date AS latest_date, lt.death_count AS latest_deaths,
  CASE WHEN pk.death_count <> 0 THEN (lt.death_count - pk.death_count) / pk.death_count * 100 END AS pct_from_peak
FROM pk, lt"""


def top10_state_share_sql(year: int | None = None) -> str:
    return _ranking(year) + f"""_x AS (SELECT 1)
SELECT {_year(year)}::INTEGER AS year, sum(death_count) FILTER (WHERE rank <= 10) AS top10_deaths,
  sum(death_count) AS all_deaths,
  CASE WHEN sum(death_count) <> 0 THEN sum(death_count) FILTER (WHERE rank <= 10) / sum(death_count) * 100 END
    AS share_pct
FROM ranking HAVING count(*) > 0"""


STATE_RATES_PER_100K = state_rates_per_100k_sql()
TOP_STATES_BY_RATE = top_states_by_rate_sql()
STATE_RANKING = state_ranking_sql()
STATE_DRUG_MATRIX = state_drug_matrix_sql()
STATE_TRENDS = state_trends_sql()
STATE_YOY_CHANGE = state_yoy_change_sql()
DRUG_TOLL_YOY = drug_toll_yoy_sql()
TOP10_STATE_SHARE = top10_state_share_sql()

# ---- census tables ----------------------------------------------------------------

_B1 = {"B01001_001E": "total_population", "B17001_001E": "poverty_universe", "B17001_002E": "poverty_below",
       "B19013_001E": "median_household_income", "B23025_003E": "civilian_labor_force", "B23025_005E": "unemployed"}
_B2 = {"B01002_001E": "median_age", "B27010_001E": "insurance_universe", "B27010_017E": "u1",
       "B27010_033E": "u2", "B27010_050E": "u3"}


def _batch_sql(batch: int, fields: dict, with_name: bool) -> str:
    cols = ["t[list_position(h, 'zip code tabulation area')] AS zip_code"]
    if with_name:
        cols.append("t[list_position(h, 'NAME')] AS NAME")
    cols += [_num(f"t[list_position(h, '{code}')]") + f" AS {name}" for code, name in fields.items()]
    return f"""(SELECT DISTINCT * FROM (SELECT {', '.join(cols)} FROM (
  SELECT j[1] AS h, unnest(j[2:]) AS t FROM (SELECT from_json(body, '[["VARCHAR"]]') AS j FROM acs_payloads
  WHERE batch = {batch}))) WHERE zip_code IS NOT NULL)"""


CENSUS = f"""WITH
b1 AS {_batch_sql(1, _B1, True)},
b2 AS {_batch_sql(2, _B2, False)},
m AS (SELECT coalesce(b1.zip_code, b2.zip_code) AS zip_code, b1.*, b2.* EXCLUDE (zip_code),
      b2.zip_code IS NOT NULL AS has_b2 FROM b1 FULL OUTER JOIN b2 ON b1.zip_code = b2.zip_code),
r AS (SELECT zip_code, NAME, total_population::BIGINT AS total_population, median_household_income, median_age,
  round_even(poverty_below / CASE WHEN poverty_universe < 1 THEN 1 ELSE poverty_universe END * 100 * 10, 0) / 10
    AS poverty_rate,
  round_even(unemployed / CASE WHEN civilian_labor_force < 1 THEN 1 ELSE civilian_labor_force END * 100 * 10, 0) / 10
    AS unemployment_rate,
  CASE WHEN has_b2 THEN round_even((coalesce(u1, 0) + coalesce(u2, 0) + coalesce(u3, 0))
    / CASE WHEN insurance_universe < 1 THEN 1 ELSE insurance_universe END * 100 * 10, 0) / 10 END AS uninsured_pct
  FROM m),
census AS (SELECT r.* EXCLUDE (zip_code), zip_code,
  round_even((coalesce(poverty_rate, 0) / 100 * 0.4 + coalesce(unemployment_rate, 0) / 100 * 0.3
    + coalesce(uninsured_pct, 0) / 100 * 0.3) * 1000, 0) / 1000 AS vulnerability_score FROM r),
"""

CENSUS_INGEST = CENSUS + """_x AS (SELECT 1)
SELECT zip_code, NAME, total_population, median_household_income, median_age, poverty_rate, unemployment_rate,
  uninsured_pct, vulnerability_score FROM census"""

VULNERABILITY_SUMMARY = CENSUS + """_x AS (SELECT 1)
SELECT count(*)::BIGINT AS zips, avg(poverty_rate) AS avg_poverty_rate,
  median(median_household_income)::DOUBLE AS median_income,
  count(*) FILTER (WHERE vulnerability_score > 0.3)::BIGINT AS high_score_zips,
  (count(*) FILTER (WHERE vulnerability_score > 0.3))::DOUBLE / count(*) * 100 AS high_score_pct FROM census"""

SCORE_HISTOGRAM = CENSUS + """
lh AS (SELECT min(vulnerability_score) AS lo, max(vulnerability_score) AS hi FROM census),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((vulnerability_score - lo) / ((hi - lo) / 50.0)) + 1, 50)
  END::INTEGER AS bin FROM census, lh WHERE vulnerability_score IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
bins AS (SELECT unnest(range(1, 51))::INTEGER AS bin)
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 50.0) AS bin_lo, lo + bins.bin * ((hi - lo) / 50.0) AS bin_hi,
  coalesce(c.n, 0)::BIGINT AS n
FROM bins CROSS JOIN lh LEFT JOIN c ON c.bin = bins.bin WHERE lh.lo IS NOT NULL"""

MOST_VULNERABLE_ZIPS = CENSUS + """_x AS (SELECT 1)
SELECT * FROM (SELECT row_number() OVER (ORDER BY vulnerability_score DESC NULLS LAST, zip_code ASC)::INTEGER AS rank,
  zip_code, NAME, vulnerability_score, poverty_rate, unemployment_rate, uninsured_pct, median_household_income,
  total_population FROM census) WHERE rank <= 50"""

ZIP_LOOKUP = CENSUS + """_x AS (SELECT 1)
SELECT zip_code, NAME, total_population, median_household_income, median_age, poverty_rate, unemployment_rate,
  uninsured_pct, vulnerability_score FROM census WHERE zip_code = '60007'"""

ZIP_RISK_PROFILE = CENSUS + """
med AS (SELECT median(poverty_rate) AS p, median(unemployment_rate) AS u, median(uninsured_pct) AS i,
  median(median_household_income) AS inc, count(*) AS n FROM census)
SELECT zip_code, vulnerability_score,
  CASE WHEN vulnerability_score > 0.3 THEN 'High Risk' WHEN vulnerability_score > 0.15 THEN 'Moderate Risk'
    ELSE 'Lower Risk' END AS tier,
  coalesce(vulnerability_score > 0.2, false) AS needs_resources,
  (SELECT count(*) FROM census c2 WHERE c2.vulnerability_score <= c.vulnerability_score) * 100.0 / med.n AS percentile,
  CASE WHEN poverty_rate > med.p THEN 'Above' ELSE 'Below' END AS poverty_side,
  CASE WHEN unemployment_rate > med.u THEN 'Above' ELSE 'Below' END AS unemployment_side,
  CASE WHEN uninsured_pct > med.i THEN 'Above' ELSE 'Below' END AS uninsured_side,
  CASE WHEN median_household_income > med.inc THEN 'Above' ELSE 'Below' END AS income_side
FROM census c, med"""
