"""Reply links against a plain loop over the messages."""

import random
import re
from collections import Counter
from itertools import groupby

from sitefit.llm.quoted_threads import build_conversations

MARKS = re.compile(r"((?:[ \t]*>)+)")


def parents(messages):
    """The parent of each reply, message by message in the order of their ids."""
    writers, found = {}, {}
    for number, text in sorted(messages.items()):
        lines = []
        for line in text.split("\n"):
            marks = MARKS.match(line)
            words = " ".join(line[marks.end() if marks else 0:].lower().split())
            if words:
                lines.append((marks[1].count(">") if marks else 0, words))
        units = [(level, False, tuple(w for _, w in run)) for level, run in groupby(lines, key=lambda x: x[0])]
        units += [(level, True, (words,)) for level, words in lines]
        quoted, votes = Counter(), {}
        for level, single, words in units:
            n = sum(map(len, words))
            quoted[level] += n * single
            if level and (writer := writers.get((single, words))):
                votes.setdefault((level, single), Counter())[writer] += n
        for (level, single), chars in sorted(votes.items()):
            n, writer = max((n, w) for w, n in chars.items())
            if 2 * n >= quoted[level]:
                found[number] = writer
                break
        writers |= {(single, words): number for level, single, words in units if not level}
    return found


def test_replies_find_their_parents_as_a_plain_loop_does(spark):
    # Made-up messages: they quote earlier ones in whole or in part, and a quarter of them is lost.
    rng = random.Random(11)
    texts = {}
    for i in range(1, 400):
        own = "\n".join(f"{rng.choice(['Hello', 'Thanks', 'Point'])} {rng.randint(1, 60)}" for _ in range(rng.randint(1, 4))) + "\nRegards"
        quote = ""
        if i > 1 and rng.random() < 0.8:
            lines = texts[rng.randint(max(1, i - 30), i - 1)].split("\n")
            quote = "\n".join("> " + x for x in lines[rng.choice([0, 0, 1]):]) + "\n\n"
        texts[i] = quote + own
    kept = {i: t for i, t in texts.items() if rng.random() < 0.75}
    rows = [(i, "user", t, "x") for i, t in kept.items()]
    got = build_conversations(spark.createDataFrame(rows, "message_id long, role string, text string, parent_id string")).collect()
    assert len(got) == len(kept)
    assert {r.message_id: r.parent_id for r in got if r.parent_id} == parents(kept)


def test_a_lost_parent_and_a_reused_signature(spark):
    # Made-up messages: 3 answers a lost message that quoted 1; 5 quotes 2, whose long signature 4 repeats.
    sign = "Yours sincerely, the whole team of the long signature"
    rows = [(1, "user", "First words"), (2, "user", "Yes\n" + sign), (3, "user", ">> First words\n> lost\nAnswer"),
            (4, "user", "Other\n" + sign), (5, "user", f"> Yes\n> {sign}\nGood")]
    got = build_conversations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()
    assert {r.message_id: r.parent_id for r in got} == {1: None, 2: None, 3: 1, 4: None, 5: 2}
