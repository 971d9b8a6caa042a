"""Fill-in-the-middle, conversation tries and repeated word passages against brute force.

All texts and conversations are made up for the tests.
"""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from skyledger.llm.conversation_trie import end_digests, prefix_trie
from skyledger.llm.fill_in_middle import BLOCK, CutIndex, fill_in_middle, restored_text
from skyledger.llm.word_passages import remove_repeated_words

RNG = random.Random(11)


def words(n: int) -> str:
    return " ".join("".join(RNG.choices("abcdéfghïj", k=RNG.randint(2, 8))) for _ in range(n))


@pytest.mark.parametrize("unit, pattern", [("character", r"(?s)."), ("word", r"\s*\S+\s*|\s+$")])
def test_cuts_follow_whole_units(unit, pattern):
    for text in ["", "a", "é" * 5000, words(3000), " \n two words ", "x " * BLOCK]:
        index = CutIndex(np.frombuffer(text.encode(), np.uint8), unit)
        ends = [0, *(m.end() for m in re.finditer(pattern, text))]
        assert index.total[0] == len(ends) - 1
        for count in {0, 1, len(ends) // 3, len(ends) - 2, len(ends) - 1} & set(range(len(ends))):
            assert index.find(count) == (len(text[:ends[count]].encode()), ends[count])


def test_middle_last_texts_can_be_restored(spark):
    texts = [None, "", "x", "holds <S> itself", "🙂 é\n" * 3000, *[words(RNG.randint(1, 60)) for _ in range(300)]]
    docs = spark.createDataFrame([(i if i else None, t, "n") for i, t in enumerate(texts)],
                                 "doc_id long, text string, output string")
    rows = fill_in_middle(docs).withColumn("back", restored_text()).collect()
    assert sorted(r["back"] for r in rows) == sorted(t or "" for t in texts)
    forms = {r["doc_id"]: r["form"] for r in rows}
    assert forms[None] == forms[1] == forms[3] == "plain" and set(forms.values()) == {"plain", "psm", "spm"}
    for r in rows:
        if r["form"] == "psm":
            prefix, rest = r["output"][3:].split("<S>")
            assert len(prefix) == r["prefix_chars"] and len(rest.split("<M>")[1]) == r["middle_chars"]
    assert fill_in_middle(docs.limit(0)).count() == 0


def brute_trie(conversations: dict) -> dict:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for c in sorted(conversations):
        said = tuple(conversations[c])
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
        ends[said].append(c)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, of in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += children[path] == 0
            saved[path[:d]] += (len(of) - 1) * len(path[-1][1].encode()) if path else 0
    return {(of[0], len(path)): (members[path[:-1]][0] if path else None, len(of), children[path], leaves[path],
                                 saved[path], ",".join(map(str, ends[path])))
            for path, of in members.items()}


def test_trie_equals_brute_force(spark):
    said = [("user", "hi"), ("bot", "é"), ("", ""), ("user", "bye now"), ("bot", "hi")]
    conversations = {c: [said[RNG.randint(0, 1 + c % 4)] for _ in range(RNG.choice([1, 2, 3, 9, 17]))]
                     for c in range(80)}
    conversations |= {100: [], 101: [], 102: [said[0]] * 40, 103: [said[0]] * 33, 104: [said[0]] * 40}
    rows = [(c, t, r or None, x or None, "n") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    RNG.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "n")],
                                  "conv_id long, turn long, role string, text string, depth string")
    trie = prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    digests = {(r[0], r[1]): r[2] for r in end_digests(trie.ends).collect()}
    want = brute_trie(conversations)
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in trie.nodes.collect()}
    assert got == {node: row[:5] for node, row in want.items()}
    assert digests == {node: hashlib.sha256(row[5].encode()).hexdigest() for node, row in want.items() if row[5]}


def test_trie_of_no_conversations_is_empty(spark):
    trie = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.nodes.count() == 0 and end_digests(trie.ends).count() == 0


def brute_words(texts: dict, length: int = 20) -> dict:
    seen, result = set(), {}
    for key in sorted(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", texts[key] or "")
        gone = [False] * len(found)
        for i in range(len(found) - length + 1):
            window = tuple(found[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        left = " ".join(w for w, g in zip(found, gone) if not g)
        result[key] = (len(found), sum(gone), hashlib.sha256(left.encode()).hexdigest())
    return result


def test_repeated_words_equal_brute_force(spark):
    shared, other, line = words(70), words(25), words(19)
    texts = [None, "", " \t\n", shared, words(9) + "\n" + shared + " " + words(30), shared, "a " * 100, "b a " * 60,
             line, line, shared.replace(" ", "\v\f "), other + " " + words(40) + "\r\n" + other, "  " * 50,
             words(4) + " " + shared[40:300] + " " + other, words(30_000) + " " + shared, "one"]
    docs = spark.createDataFrame([(7 * i % 16, t, "n") for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string")
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"])
           for r in remove_repeated_words(docs.repartition(3)).collect()}
    assert got == brute_words({7 * i % 16: t for i, t in enumerate(texts)})


def test_repeated_words_with_missing_and_repeated_ids(spark):
    text = words(30)
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text + " end")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_removed"], r["kept"]) for r in remove_repeated_words(docs).collect())
    assert got == [(0, 0, None), (1, 30, ""), (1, 30, ""), (2, 30, "end")]
    assert remove_repeated_words(docs.limit(0)).count() == 0
