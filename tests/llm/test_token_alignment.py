"""Aligned tokens against a merge of both token lists, byte by byte. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from sitefit.llm.token_alignment import align_tokens, describe_alignment
from sitefit.sources.tables import materialize, new_work_dir

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(2)
    parts = ["the ", "alignment", " of", "  ", "\n", "\t", "é", "漢字", "🙂", "Ünï", "12,345", "</s>", "<|endoftext|>", " ", "　", "don't", "zzzzqx"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)]
    return texts + [None, "", " ", "   ", "a  ", "x ▁ y", "\x00", "word " * 250_000, texts[0], texts[0]]


def groups_by_merging(text, first, second):
    """Groups of (ids of one side, ids of the other), or none if the tokens don't spell the text."""
    if not text:
        return []
    whole = (" " + text).encode()
    names = decoders.ByteLevel()
    sides = []
    for ids, spell in (
            (first.encode(" " + text, add_special_tokens=False).ids, None),
            (second.encode(text), lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
             else second.id_to_piece(i).replace("▁", " ").encode())):
        # A byte-level token has as many characters as bytes.
        sizes = [len(first.id_to_token(i)) if spell is None else len(spell(i)) for i in ids]
        spelled = names.decode([first.id_to_token(i) for i in ids]).encode() if spell is None else b"".join(map(spell, ids))
        if spelled != whole:
            return []
        ends, at = {}, 0
        for i, size in zip(ids, sizes):
            at += size
            ends[at] = i
        sides.append(ends)
    groups, low = [], 0
    for cut in sorted(sides[0].keys() & sides[1].keys()):
        groups.append(tuple([i for end, i in side.items() if low < end <= cut] for side in sides))
        low = cut
    return groups


def test_alignment_matches_a_merge_of_both_token_lists(spark):
    texts = made_up_texts()
    first, second = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    small = [k for k, t in enumerate(texts) if len(t or "") < 10_000]
    groups = {k: groups_by_merging(texts[k], first, second) for k in small}
    docs = spark.createDataFrame([(k, texts[k], [0]) for k in small], "doc_id long, text string, a_ids array<int>")
    aligned = materialize(align_tokens(docs.repartition(5), BYTE_LEVEL, PIECES), new_work_dir(spark, "aligned"))

    counts = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = describe_alignment(aligned).collect()
    assert len(rows) == len(small)
    for row in rows:
        found = groups[row.doc_id]
        links = [(a[-1], b[-1]) for a, b in found]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        assert tuple(row)[1:] == (
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
            sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(text.encode()).hexdigest() if found else "")
    assert sum(not found for found in groups.values()) < 10


def test_long_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "word " * 250_000)], "doc_id long, text string")
    row = align_tokens(docs, BYTE_LEVEL, PIECES).first()
    assert row.doc_id is None
    assert row.n_groups == 250_001
    nothing = materialize(align_tokens(docs.limit(0), BYTE_LEVEL, PIECES), new_work_dir(spark, "aligned"))
    assert describe_alignment(nothing).count() == 0


def test_aligned_texts_take_little_more_room_than_their_ids(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(made_up_texts()) if len(t or "") > 100], "doc_id long, text string")
    for row in align_tokens(docs, BYTE_LEVEL, PIECES).collect():
        tokens = row.n_a + row.n_b
        assert sum(len(x) for x in row if isinstance(x, (bytes, bytearray))) <= 2 * tokens + tokens // 8 + 2
