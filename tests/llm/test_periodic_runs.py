"""Runs of repeated words against a search by definition. All texts are made up for the tests."""

import random

from sitefit.llm.periodic_runs import collapse_runs


def runs_by_definition(words, shortest):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(shortest, 2 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((start, q, end - start) for (start, end), q in found.items())


def made_up_texts():
    rng = random.Random(5)
    texts = [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(150)]
    texts += [rng.choices(["été", "한국", "x"], k=rng.randint(0, 60)) for _ in range(80)]
    for _ in range(150):  # repeated parts with single changed words
        part, words = rng.choices("abcd", k=rng.randint(1, 25)), []
        while len(words) < 120:
            words += part if rng.random() < 0.85 else ["new"]
        texts.append(words[rng.randint(0, 20):])
    short, long = ["a"], ["a", "b"]
    while len(long) < 150:  # a Fibonacci word, which has almost as many runs as words
        short, long = long, long + short
    return texts + [long, ["a"] * 200]


def check(rows, texts, shortest):
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id]
        runs = runs_by_definition(words, shortest)
        assert [(r.start, r.period, r.length) for r in row.runs] == runs
        gone = {i for start, q, n in runs for i in range(start + q, start + n)}
        assert row.n_words == len(words)
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_their_definition(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, " \n".join(t), [1]) for i, t in enumerate(texts)], "doc_id long, text string, runs array<int>")
    check(collapse_runs(docs).collect(), texts, 12)
    check(collapse_runs(docs, shortest=2).collect(), texts, 2)


def test_odd_rows_are_judged_alone(spark):
    rows = [(1, None), (1, ""), (None, " \t\n"), (None, "a b " * 8), (1, "a b " * 8), (1, "a b " * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, len(r.runs), r.collapsed_text) for r in collapse_runs(docs).collect())
    assert got == [(0, 0, 0, ""), (0, 16, 1, "a b"), (1, 0, 0, ""), (1, 0, 0, ""), (1, 16, 1, "a b"), (1, 16, 1, "a b")]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_very_long_texts_are_read_whole(spark):
    part = [f"w{i}" for i in range(70_000)]
    docs = spark.createDataFrame([(1, " ".join(["start", *part, *part, *part[:5], "end"]))], "doc_id long, text string")
    row = collapse_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(1, 140_005, 70_000)]
    assert row.collapsed_text == " ".join(["start", *part, "end"])
