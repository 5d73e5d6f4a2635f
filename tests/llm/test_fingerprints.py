"""Fingerprints against the exact similarity of shingle sets. All texts are made up for the tests."""

import random
from statistics import mean

from pyspark.sql import functions as F

from sitefit.llm.fingerprints import fingerprint, likeness

SCHEMA = "a string, b string"


def shingles(text):
    words = [""] * 4 + text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def likenesses(spark, rows):
    pairs = spark.createDataFrame(rows, SCHEMA).select("a", "b", fingerprint("a").alias("x"), fingerprint("b").alias("y"))
    return pairs.withColumn("near", likeness("x", "y")).collect()


def test_likeness_estimates_the_similarity_of_short_and_long_texts(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for size in (10, 30, 100, 400, 3000):
        for share in (0, 0.3, 0.7, 0.95):
            for _ in range(12):
                words = rng.choices(vocabulary, k=size)
                cut = int(size * share)
                rows.append((" ".join(words), " ".join(words[:cut] + rng.choices(vocabulary, k=size - cut))))
    errors = []
    for row in likenesses(spark, rows):
        a, b = shingles(row.a), shingles(row.b)
        errors.append(row.near - len(a & b) / len(a | b))
    assert max(map(abs, errors)) < 0.15
    assert abs(mean(errors)) < 0.01


def test_equal_and_wordless_texts(spark):
    long = "very long text " * 200_000
    rows = [("one two", "one\n two "), (long, long), (None, ""), (" ", "\t"), ("", "some words in a text"), ("x", "y")]
    got = likenesses(spark, rows)
    assert [r.near for r in got[:4]] == [1.0] * 4
    assert max(r.near for r in got[4:]) < 0.1
    assert all(bytes(r.x) == bytes(r.y) for r in got[:4])
    assert {len(r.x) for r in got} == {128}


def test_missing_fingerprints_and_empty_tables(spark):
    docs = spark.createDataFrame([("a b", None)], SCHEMA)
    assert docs.select(likeness(fingerprint("a"), F.lit(None).cast("binary"))).first()[0] is None
    assert docs.limit(0).select(fingerprint("a")).count() == 0
