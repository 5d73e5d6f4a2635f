"""Global ranks computed without a one-partition window, against Python's sort."""

import random

from pyspark.sql import functions as F

from sitefit.functions.ranking import rank_sorted


def test_rank_sorted_matches_code_point_order(spark):
    rng = random.Random(7)
    alphabet = ["a", "B", " ", "é", "z", "Ω", "中", "0", "\U0001F600"]
    words = {"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(300)}
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["pos"] for r in rank_sorted(df, [F.col("w").asc()], "pos", partitions=5).collect()}
    want = {w: i + 1 for i, w in enumerate(sorted(words, key=lambda x: x.encode("utf-8")))}
    assert got == want


def test_rank_sorted_with_more_partitions_than_rows_and_nulls(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "w string")
    rows = rank_sorted(df, [F.col("w").asc_nulls_last()], "pos", partitions=8).collect()
    assert sorted((r["pos"], r["w"]) for r in rows) == [(1, "a"), (2, "b"), (3, None)]


def test_rank_sorted_by_numbers_with_one_far_off(spark):
    rng = random.Random(3)
    keys = [*rng.sample(range(-10_000, 10_000), 500), 2**62]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r["k"]: r["r"] for r in rank_sorted(df, [F.col("k")], "r", partitions=16).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
