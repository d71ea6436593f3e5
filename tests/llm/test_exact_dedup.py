"""Exact duplicates against plain Python. All texts are made up for the tests."""

import hashlib
import random
import re

from surgecast.llm import exact_dedup

SCHEMA = "doc_id long, text string, head string, hash long, content string"  # columns named like the operator's own


def check(df):
    rows = [(r.doc_id, r.text) for r in df.collect()]
    groups = {}
    for doc_id, text in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(key, []).append((-len(text or ""), doc_id is None, doc_id))
    expected = []
    for doc_id, text in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep = min(groups[key], key=lambda g: (*g[:2], g[2] or 0))[2]
        expected.append((doc_id, keep, len(groups[key]), doc_id == keep, hashlib.sha256(key.encode()).hexdigest()))
    got = [tuple(r) for r in exact_dedup.exact_duplicates(df).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_texts_equal_but_for_white_space(spark):
    long = "lorem ipsum " * 20_000
    texts = ["a b c", "a  b\tc\n", "ab\x0bc\x0c\r", "A b c", "", None, " \n", long, long + " ", long + "x", "a b c", "ab c"]
    rows = [(n, t, "h", 1, "c") for n, t in enumerate(texts)]
    check(spark.createDataFrame([*rows, rows[0], (None, "a bc", None, None, None), (None, "alone", None, 0, "")], SCHEMA))


def test_one_text_holds_a_third_of_all_rows(spark):
    rng = random.Random(3)
    texts = [" " * rng.randint(0, 3) + "the same text" for _ in range(700)]
    texts += ["the same text that most begin with, number " + str(rng.randint(0, 900)) for _ in range(1400)]
    df = spark.createDataFrame([(n, t, "", 0, "") for n, t in enumerate(texts)], SCHEMA)
    check(df.repartition(7))
    pieces = exact_dedup._frequent(df, 8).count()
    assert 1 <= pieces < 16


def test_no_rows(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
