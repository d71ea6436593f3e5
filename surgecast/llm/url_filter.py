"""URL filters: host and path rules, then a list of blocked URLs.

Rules are a short policy and compile into one expression. The list can be long. A
blocked Bloom filter of it (one 64-bit word per block, so a URL touches one word) goes to
every task and passes the URLs that may be listed; only those are shuffled and joined
with the list itself, which removes the false positives. A longer list makes the filter
less selective but never wrong.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Query parameters that name the visitor's way to a page, not the page.
TRACKING = r"(?i)^(utm_[^=]*|ref|fbclid|gclid|sessionid)(=.*)?$"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Host after ``://``, A-Z in lower case; empty for a null or a text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to ``?`` or ``#``; empty for a null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host, path without final slashes, and sorted parameters without tracking; null if there is no host."""
    params = F.split(F.coalesce(F.regexp_extract(url, _URL, 3), F.lit("")), "&")
    kept = F.array_join(F.array_sort(F.filter(params, lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), F.lit("?"), kept))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest is asked first
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _mask(url: Column) -> Column:
    """Four bits of a 64-bit word, from a second hash."""
    h = F.xxhash64(url, F.lit("bits"))
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftrightunsigned(h, 6 * k).bitwiseAND(63).cast("int"))
            for k in range(4)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_blocks(listed: DataFrame, url_col: str, blocks: int) -> DataFrame:
    """The filter: (block, word), at most ``blocks`` rows whatever the length of the list."""
    return (listed.select(_block(F.col(url_col), blocks).alias("_block"), _mask(F.col(url_col)).alias("_m"))
            .groupBy("_block").agg(F.bit_or("_m").alias("_word")))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[UrlRule], url_col: str = "url",
                listed_col: str = "url", blocks: int = 1 << 17) -> DataFrame:
    """Judge every row's URL: the longest fitting rule decides, else the list.

    Adds ``host``, ``path``, ``rule`` (null without one), ``listed`` (null where a rule
    decided) and ``verdict``, ``allow`` or ``block``; input columns of these names are
    replaced. ``listed_col`` may hold URLs in any form; nulls, repeats and texts that are
    no URL have no effect. A null URL, or one without ``://``, has an empty host and path
    and is allowed. ``blocks`` bounds the filter that each task receives to that many rows
    of two longs.
    """
    keys = listed.select(canonical_url(F.col(listed_col)).alias("_key")).where("_key IS NOT NULL").distinct()
    url = F.col(url_col)
    new = ["host", "path", "rule", "listed", "verdict"]
    judged = (pages.drop(*new).withColumns({"host": url_host(url), "path": url_path(url), "_key": canonical_url(url)})
              .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)))
    ruled = judged.where("_rule IS NOT NULL OR _key IS NULL").withColumn("listed", F.lit(None).cast("boolean"))
    open_ = judged.where("_rule IS NULL AND _key IS NOT NULL").withColumn("_block", _block(F.col("_key"), blocks))
    word = F.broadcast(bloom_blocks(keys, "_key", blocks))
    probed = open_.join(word, "_block", "left").withColumn(
        "_maybe", F.coalesce(F.col("_word").bitwiseAND(_mask(F.col("_key"))) == _mask(F.col("_key")), F.lit(False))
    ).drop("_block", "_word")
    clear = probed.where("NOT _maybe").drop("_maybe").withColumn("listed", F.lit(False))
    exact = (probed.where("_maybe").drop("_maybe")
             .join(keys.withColumn("_hit", F.lit(True)), "_key", "left")
             .withColumn("listed", F.coalesce("_hit", F.lit(False))).drop("_hit"))
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("listed"), "block").otherwise("allow"))
    return (ruled.unionByName(clear).unionByName(exact)
            .withColumns({"rule": F.col("_rule.rule"), "verdict": verdict}).drop("_key", "_rule"))


def contested_urls(pages: DataFrame, url_col: str = "url", content_col: str = "html") -> DataFrame:
    """Canonical URLs that were fetched with differing contents: error pages, sessions, parked domains.

    Returns ``url`` with a scheme in front, so that it reads as a URL again.
    """
    return (pages.select(canonical_url(F.col(url_col)).alias("_key"), F.xxhash64(content_col).alias("_c"))
            .where("_key IS NOT NULL").groupBy("_key").agg(F.min("_c").alias("_a"), F.max("_c").alias("_b"))
            .where("_a < _b").select(F.concat(F.lit("http://"), "_key").alias("url")))
