"""The corpus stages on rows whose ids are null or repeated, and on a mix of sources."""

import random
from collections import Counter

import corpus_pipeline
from sitefit.llm.packing import pack_in_order
from sitefit.sources.tables import materialize, new_work_dir

SCHEMA = "doc_id long, text string, source string"


def stored(spark, rows, schema=SCHEMA):
    return materialize(spark.createDataFrame(rows, schema), new_work_dir(spark, "rows"))


def test_stages_judge_rows_and_not_ids(spark):
    # Made-up rows: one delivered twice, two texts under one id, two without an id, the largest id.
    rows = [(1, "same text", "a"), (1, "same text", "a"), (2, "one text", "a"), (2, "same  text", "b"),
            (None, "no id", "b"), (None, "none either", "b"), (2**63 - 1, "the largest id", "b")]
    docs = stored(spark, rows)
    mixed = corpus_pipeline.interleave_sources(spark, docs, "")
    assert sorted(map(repr, map(tuple, mixed.collect()))) == sorted(map(repr, rows))
    distinct = corpus_pipeline.keep_distinct(spark, docs, "")
    assert distinct.columns == docs.columns
    assert sorted(map(repr, map(tuple, distinct.collect()))) == sorted(map(repr, rows[2:]))


def test_all_stages_run_on_odd_rows(spark):
    # Made-up texts of 80 words; the last rows are copies, near copies, empty, or short.
    rng = random.Random(5)
    words = "the of and to in is that it was for on are with they be at one have this from".split()
    texts = [" ".join(rng.choice(words) + rng.choice(["", "s", "ly"]) for _ in range(80)) + "." for _ in range(60)]
    ids = [*range(57), None, None, 2**63 - 1]
    rows = [(i, t, "ab"[k % 2]) for k, (i, t) in enumerate(zip(ids, texts))]
    rows += [(3, texts[3], "a"), (100, texts[4] + " more", "b"), (4, texts[5], "b"), (101, None, None), (102, "", "a"), (103, "short", "a")]
    folder = new_work_dir(spark, "tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert len({r.row for r in packed}) == len(packed) == 60  # one document of each text and its copies
    assert not {101, 102, 103} & {r.doc_id for r in packed}
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0


def test_sequences_keep_the_mix_of_their_stretch(spark):
    # Made-up pieces: every third document is of source 0, whose documents are longer.
    rng = random.Random(7)
    rows = [(i, 0, 0, rng.randint(300, 900) if i % 3 == 0 else rng.randint(1, 500)) for i in range(6000)]
    rows += [(6000, k, 2048 * k, 2048) for k in range(300)]
    pieces = stored(spark, rows, "doc_id long, piece int, start long, length long")
    packed = pack_in_order(pieces, 2048, stretch=128).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length) for r in packed) == rows
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sum(length for _, length in sequences.setdefault(r.sequence_id, []))
        sequences[r.sequence_id].append((r.doc_id, r.length))
    assert all(sum(n for _, n in s) <= 2048 for s in sequences.values())
    total = sum(r[3] for r in rows)
    assert len(sequences) <= total / 2048 + 2 * (total / 2048 / 128 + 6000 * 100 / 2048 / 128 + 2)
    mixed = [s for _, s in sorted(sequences.items()) if s[0][0] < 6000]
    share = sum(r[3] for r in rows[:6000:3]) / sum(r[3] for r in rows[:6000])
    for k in range(0, len(mixed) - 64, 64):
        lengths = Counter()
        for doc, length in (x for s in mixed[k:k + 64] for x in s):
            lengths[doc % 3 == 0] += length
        assert abs(lengths[True] / lengths.total() - share) < 0.1
