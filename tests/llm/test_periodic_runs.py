"""Periodic runs against a search that tries every period. All texts are made up for the tests."""

import random

import numpy as np

from surgecast.llm import periodic_runs


def all_runs(words, least=1):
    """Maximal stretches of at least two periods as (start, length, smallest period)."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items() if n >= least)


def test_runs_of_random_words():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.5:
            begin, period = rng.randrange(len(words)), rng.randint(1, 9)
            words = [w if k < begin else words[begin + (k - begin) % period] for k, w in enumerate(words)]
        start, length, period = periodic_runs.find_runs(np.array(words, np.uint64))
        assert sorted(zip(start.tolist(), length.tolist(), period.tolist(), strict=True)) == all_runs(words)


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "la " * 11, "la " * 12, "A a " * 9, "ab c " * 20, "x " * 150_000,
             "so it goes on\tand on " * 700 + "until the end"]
    for _ in range(60):
        words = rng.choices("abcdefghij", k=rng.randint(1, 80))
        texts.append(" ".join(words[:30] + words[5:20] * rng.randint(1, 3) + words))
    rows = [(k, t, 0) for k, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, rows[4], (None, texts[5], 1)], "doc_id long, text string, runs long")
    got = periodic_runs.periodic_runs(df.repartition(2)).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        words = (texts[5 if r.doc_id is None else r.doc_id] or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        if r.doc_id == 8:
            expected = [(0, 150_000, 1)]
        elif r.doc_id == 9:
            expected = [(0, 4200, 6)]
        else:
            expected = all_runs(words, 12)
        assert [(x.start, x.length, x.period) for x in r.runs] == sorted(expected, key=lambda x: (x[0], x[2]))
        gone = {k for s, n, p in expected for k in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_no_rows(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
