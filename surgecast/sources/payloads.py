"""Readers of raw source payloads already in storage: census JSON tables, annual XML
answers and CSV exports.

Each payload is parsed by built-in functions (``from_json``, ``from_xml``), then
exploded, so rows are produced in parallel across payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.schemas import MORTALITY_MONTHLY

# Column names of the monthly mortality CSV export, mapped to the table's names.
MONTHLY_CSV_COLUMNS = {
    "State": "state", "State Name": "state_name", "Year": "year", "Month": "month", "Period": "period",
    "Indicator": "indicator", "Data Value": "data_value", "Percent Complete": "percent_complete",
    "Predicted Value": "predicted_value", "Footnote": "footnote",
}


def json_table_rows(payloads: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of JSON array-of-arrays bodies as ``map<header, value>`` (header row first).

    Values belong to the header at their position: a short row has nulls at its end, and
    values beyond the header have no name and are left out. So are values under a null name,
    and those of a repeated name but for its first place. Output: the ``keep`` columns,
    ``row_index`` (1-based, after the header) and ``fields``.
    """
    parsed = payloads.select(*keep, F.from_json(F.col(body_col), "array<array<string>>").alias("_t"))
    exploded = parsed.select(*keep, F.col("_t")[0].alias("_header"), F.posexplode(F.col("_t")).alias("_pos", "_row"))
    rows = exploded.where((F.col("_pos") > 0) & F.col("_row").isNotNull())
    pairs = F.transform("_header", lambda name, i: F.struct(name.alias("name"), F.get("_row", i).alias("value")))
    named = F.filter(pairs, lambda p, i: F.array_position("_header", p["name"]) == i + 1)
    return rows.select(*keep, F.col("_pos").alias("row_index"), F.map_from_entries(named).alias("fields"))


# XML answer layout: rows <r> of cells <c l="label" v="value"/>, at any depth.
_XML_COMMENT = r"(?s)<!--.*?-->"
_XML_ROW = r"(?s)<r(?:\s[^>]*[^/>])?\s*>.*?</r\s*>"
_XML_CELLS = "c ARRAY<STRUCT<_l: STRING, _v: STRING>>"


def xml_rows(payloads: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every ``<r>`` row of each XML body, at any depth, as an array of (l, v) cells."""
    found = F.regexp_extract_all(F.regexp_replace(body_col, _XML_COMMENT, ""), F.lit(_XML_ROW), F.lit(0))
    rows = payloads.select(*keep, F.explode(found).alias("_r"))
    return rows.select(*keep, F.from_xml("_r", _XML_CELLS)["c"].alias("cells"))


def read_monthly_csv(spark: SparkSession, path: str) -> DataFrame:
    """The monthly mortality CSV export as the raw monthly table (all strings, bound by name)."""
    raw = spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path)
    cols = []
    for source_name, name in MONTHLY_CSV_COLUMNS.items():
        cols.append(F.col(f"`{source_name}`").alias(name) if source_name in raw.columns
                    else F.lit(None).cast("string").alias(name))
    return raw.select(*cols).select(*[f.name for f in MORTALITY_MONTHLY.fields])
