"""The document operators against brute force, round trips and held-out labels.

All texts are made up for the tests; odd rows (null, empty, blank, repeated, very long) are
part of every table, as are extra columns with clashing names.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sitefit.llm import packing, source_mix
from sitefit.llm.digest_index import DigestIndex, deduplicate
from sitefit.llm.encode import TextEncoder
from sitefit.llm.near_duplicates import near_duplicate_classes, pairs_across_classes
from sitefit.llm.quality_votes import judge_quality
from sitefit.llm.quoted_threads import build_conversations
from sitefit.llm.repeated_passages import level_sizes, remove_repeated
from sitefit.llm.rule_ensemble import score_quality
from sitefit.llm.separator_scan import document_token_counts
from sitefit.llm.token_archive import TokenArchive, archive_documents, archive_parts
from sitefit.sources.tables import new_work_dir

SCHEMA = "doc_id long, text string, source string, node string, hash string, slot int, length int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijkmnoprstuv", k=rng.randint(1, 8))) for _ in range(900)] + ["été", "한국", "the"]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 12, 13, 40, 300]))) for _ in range(60)]
    for k in range(12):  # near copies, and passages shared by texts that differ otherwise
        changed = texts[k].split(" ")
        changed[len(changed) // 2] = f"new{k}"
        texts += [" ".join(changed), texts[k + 12][:150] + "\n" + texts[k]]
    texts += [texts[5], texts[5], texts[5].replace(" ", "\n\t"), None, "", None, " \n ", "x", "x", "a b c d", "word " * 40,
              " ".join(rng.choices(words, k=30_000)), "<|endoftext|> is text", "a<|endoftext|>b <|ENDOFTEXT|>", "don't  stop\n\n  now ½² __"]
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, ["a", "b", None][i % 3], "n", "h", 1, 2) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("special_as_text", [True, False])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_encoding_equals_whole_texts(name, special_as_text):
    rng = random.Random(1)
    parts = [*"ab1²½_. ,'\n\t’!?é", "  ", "\n\n", " a", "'s", "́", "가", "①", "Ⅷ", "İ", "😀", "​", "\xa0"]
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(parts, k=20)) for _ in range(5000)]
    encoder = TextEncoder(vocabulary(name), special_as_text)
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, want in zip(texts, whole):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want.ids, repr(text)


def test_spellings_of_a_word_are_encoded_once_where_case_does_not_count():
    for name, entries in (("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 3)):
        encoder = TextEncoder(vocabulary(name))
        for text in ("Harbour", "harbour", "HARBOUR"):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) == entries


def test_packing_places_every_piece_once_without_gaps(docs, nothing):
    tokenizer = vocabulary("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, tokenizer, size=256).collect()
    plain = Tokenizer.from_file(tokenizer)
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(pieces) == len(rows)
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        own = [pieces[i, k] for k in range(-(-len(ids) // 256))]
        assert [r["length"] for r in own[1:]] == [256] * (len(own) - 1)
        for r in own:
            part = np.array(ids[r["start"]: r["start"] + r["length"]], "<u4")
            assert zlib.crc32(part.tobytes()) == r["ids_crc32"]
        assert sum(r["length"] for r in own) == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256
    assert packing.pack_documents(nothing, tokenizer).count() == 0


def test_plans_stay_near_the_least_number_of_sequences():
    rng = np.random.default_rng(2)
    counts = Counter(np.clip(rng.lognormal(6, 1, 20_000).astype(int), 1, 2048).tolist())
    plan = packing.Plan(counts, 2048)
    assert plan.sequences <= 1.01 * sum(k * n for k, n in counts.items()) / 2048 + 1
    assert not any(plan.left.values())


def test_archives_round_trip_with_random_access(spark, docs, nothing, tmp_path):
    tokenizer = vocabulary("word_bpe_49k.json")
    got, at = by_id(archive_documents(docs, tokenizer)), 0
    plain = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        want = (i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert tuple(got[i]) == want
        at += len(ids)
    assert archive_documents(nothing, tokenizer).count() == 0

    ids = np.random.default_rng(1).choice([3, 200, 256, 70_000, 2**32 - 1], 3000).astype(np.uint32)
    path = tmp_path / "x.tokens"
    path.write_bytes(b"".join(p.tobytes() for p in archive_parts([None, 7], [0, 10, 3000], ids)))
    archive = TokenArchive(str(path))
    assert archive.documents()[0] == [None, 7]
    assert archive.ids().tolist() == ids.tolist()
    assert [archive.token(i) for i in range(0, 3000, 7)] == ids[::7].tolist()
    archive.close()


def test_separator_scan_counts_documents_across_blocks(docs, nothing):
    tokenizer = vocabulary("word_bpe_49k.json")
    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = True
    got = by_id(document_token_counts(docs, tokenizer, 49407, block_ids=500))
    assert {i: r["n_tokens"] for i, r in got.items()} == {
        i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert document_token_counts(nothing, tokenizer, 49407).count() == 0


def test_near_duplicates_join_all_similar_texts_and_no_others(docs, nothing):
    got = by_id(near_duplicate_classes(docs))
    assert set(got) == set(range(len(TEXTS)))
    sets = {}
    for i, t in enumerate(TEXTS):
        w = WORD.findall(t or "")
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = set()
    for i in sets:
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                assert got[i]["class_id"] == got[j]["class_id"]
                linked |= {i, j}
    for i, r in got.items():
        assert r["kept"] == (r["class_id"] == i)
        assert i in linked or r["class_id"] == i
    assert near_duplicate_classes(nothing).count() == 0


def test_near_duplicates_find_the_closest_texts_of_one_template(spark):
    # Made-up texts: 200 common words, then words of their own. Only the pairs reach 0.8.
    template, rows, pairs = [f"t{k}" for k in range(200)], [], []
    for i in range(0, 240, 2):
        both = [f"b{i}_{k}" for k in range(9)] if i % 6 == 0 else []
        if both:
            pairs.append((i, i + 1))
        rows += [(j, " ".join(template + both + [f"o{j}_{k}" for k in range(30 - len(both))])) for j in (i, i + 1)]
    rows += [(j, " ".join(template + [f"o{j}_{k}" for k in range(22)])) for j in (240, 241)]
    got = by_id(near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    partner = {b: a for a, b in [*pairs, (240, 241)]}
    assert {i: r["class_id"] for i, r in got.items()} == {i: partner.get(i, i) for i in range(242)}


def test_texts_that_share_only_common_shingles_are_linked(spark):
    # Made-up sets of shingles: 0 to 139 are in more than 50 texts each, and those from 1000 on in one.
    rng, sets = random.Random(7), {}
    families = [rng.sample(range(140), 100) for _ in range(12)]
    for i in range(300):
        shared = rng.sample(families[i % 12], rng.randint(90, 100))
        sets[i] = {*shared, *range(1000 + 100 * i, 1000 + 100 * i + rng.randint(0, 15))}
    assert min(Counter(x for s in sets.values() for x in s if x < 1000).values()) > 50

    def classes(pairs):
        label = {i: i for i in sets}
        for a, b in pairs:
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                label = {i: label[a] if x == label[b] else x for i, x in label.items()}
        return Counter(frozenset(i for i in label if label[i] == x) for x in label.values())

    rows = [(i, i, np.array(sorted(s), np.uint32).tobytes()) for i, s in sets.items()]
    table = spark.createDataFrame(rows, "node long, component long, shingles binary")
    found = pairs_across_classes(table, 0.8, new_work_dir(spark, "across")).collect()
    want = classes((a, b) for a in sets for b in range(a))
    assert classes(found) == want and len(want) > 12


def test_near_duplicates_ignore_how_often_a_text_repeats_a_line(spark):
    # Made-up texts: each second one is the first with one ten-word line added 100 times.
    rows = []
    for i in range(0, 20, 2):
        text = " ".join(f"w{i}_{k}" for k in range(300))
        rows += [(i, text), (i + 1, text + 100 * (" " + " ".join(f"r{i}_{k}" for k in range(10))))]
    got = by_id(near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["class_id"] for i, r in got.items()} == {i: i - i % 2 for i in range(20)}


def test_repeated_passages_match_brute_force(docs, nothing):
    got, first = by_id(remove_repeated(docs)), {}
    for i, t in enumerate(TEXTS):
        w = WORD.findall(t or "")
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k:k + 13]), i) < i:
                gone[k:k + 13] = [True] * 13
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        assert tuple(got[i]) == (i, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    assert remove_repeated(nothing).count() == 0
    assert level_sizes(13) == [7, 13] and level_sizes(50) == [7, 13, 25, 50]


def test_longer_passages_use_more_levels(spark):
    shared = " ".join(f"w{k}" for k in range(60))
    df = spark.createDataFrame([(1, "a " + shared), (2, shared + " b"), (3, " ".join(shared.split()[:49]))], "doc_id long, text string")
    assert {i: r["kept_text"] for i, r in by_id(remove_repeated(df, 50)).items()} == {
        1: "a " + shared, 2: "b", 3: " ".join(shared.split()[:49])}


def test_quality_counts_match_their_definitions(docs, nothing):
    got = by_id(judge_quality(docs))
    for i, t in enumerate(TEXTS):
        t = t or ""
        w = WORD.findall(t)
        five = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {k + j for k in range(len(w) - 4) if five[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(w) < 10 or 100 * len(again) > 20 * len(w))
        assert not (r["kept"] and r["base_failed"])
    assert judge_quality(nothing).count() == 0


def test_exact_duplicates_keep_the_longest_then_the_smallest_id(docs, nothing):
    got, groups = by_id(deduplicate(docs)), {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(TEXTS[i] or ""), i))
        for i in ids:
            assert tuple(got[i]) == (i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest())
    assert deduplicate(nothing).count() == 0


def test_the_digest_index_remembers_earlier_batches(spark):
    path = new_work_dir(spark, "index-test")
    batch = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    index = DigestIndex(spark, path, 4)
    assert {i: r["keep_id"] for i, r in by_id(index.add(batch((5, "a b"), (6, "c")))).items()} == {5: 5, 6: 6}
    index.close()
    index = DigestIndex(spark, path, 4)
    for _ in range(2):  # a repeated batch changes nothing
        assert {i: r["keep_id"] for i, r in by_id(index.add(batch((1, "a  b  "), (2, "d")))).items()} == {1: 5, 2: 2}
    assert index.rows().count() == 3
    index.close()


def test_the_mix_is_never_a_block_off_its_weights(spark, docs, nothing):
    weights = {"a": 0.5, "b": 0.3, None: 0.15, "c": 0.05}
    frame = spark.createDataFrame(list(weights.items()), "source string, weight double")
    slots = sorted((r["slot"], r["source"], r["parts"]) for r in source_mix.schedule(source_mix.slot_parts(frame, source_mix.PERIOD), source_mix.PERIOD).collect())
    assert [s for s, _, _ in slots] == list(range(source_mix.PERIOD))
    done = Counter()
    for slot, source, parts in slots:
        done[source] += 1
        for s, p in {(s, p) for _, s, p in slots}:
            assert abs(done[s] - p * (slot + 1) / source_mix.PERIOD) < 1
    placed = source_mix.mix_sources(docs, block_chars=500).collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(len(TEXTS)))
    assert source_mix.mix_sources(nothing).count() == 0


def test_a_mix_of_very_many_sources_keeps_every_document(spark):
    n = 1100  # one source holds half of the weight and a third of the documents
    names = [0] * n + [k for k in range(1, n + 1) for _ in range(2)]
    docs = spark.createDataFrame([(i, f"s{k}", "x" * 10) for i, k in enumerate(names)], "doc_id long, source string, text string")
    weights = spark.createDataFrame([(f"s{k}", float(n) if k == 0 else 1.0) for k in range(n + 1)], "source string, weight double")
    placed = source_mix.mix_sources(docs, weights, block_chars=10).orderBy("slot", "place").collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(len(names)))
    for k in range(100, 1001, 100):
        assert abs(sum(r["source"] == "s0" for r in placed[:k]) / k - 0.5) < 0.06


def test_rules_predict_held_out_labels(spark, nothing):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choices(["the", "of", "house", "river", "walks", "green", "quiet"], k=60)) + "."
    bad = lambda: " ".join(rng.choices(["###", "$$", "BUY", "NOW", "||"], k=60))
    rows = [(i, good() if i % 3 else bad()) for i in range(300)] + [(300, None), (301, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    got = by_id(score_quality(df, labels))
    assert all(0 <= r["score"] <= 1 for r in got.values()) and len(got) == 302
    held = [i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(got[i]["held_out"] for i in held)
    assert np.mean([got[i]["predicted"] == int(i % 3 > 0) for i in held]) > 0.95
    assert score_quality(nothing, labels).count() == 0


def test_replies_find_what_they_quote(spark):
    # Made-up messages: ids ascend in time, 4 and 5 answer different messages with the same words.
    rows = [(1, "user", "Hello there\nHow are you?"), (2, "assistant", "> hello   there\n> How are you?\n\nFine"),
            (3, "user", "Hello there"), (4, "assistant", "> Hello there\nHi"), (5, "user", "> > Hello there\n> Hi\n\nBye"),
            (6, "user", "> never written\nOdd"), (7, None, None), (7, None, None), (None, "user", "> Hi")]
    got = {r["message_id"]: r for r in build_conversations(
        spark.createDataFrame(rows, "message_id long, role string, text string")).collect()}
    assert {i: (r["conversation_id"], r["parent_id"], r["depth"], r["text"]) for i, r in got.items()} == {
        1: (1, None, 0, "Hello there\nHow are you?"), 2: (1, 1, 1, "Fine"), 3: (3, None, 0, "Hello there"),
        4: (3, 3, 1, "Hi"), 5: (3, 4, 2, "Bye"), 6: (6, None, 0, "Odd"), 7: (7, None, 0, "")}
    assert build_conversations(spark.createDataFrame([], "message_id long, role string, text string")).count() == 0
