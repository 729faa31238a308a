"""The trie and the repair of conversations against plain Python versions. All turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from feedpulse.llm import prefix_trie, turn_repair, turns
from plain_turns import plain_repair, plain_trie

SCHEMA = "conv_id long, turn long, role string, text string, block string, at int"


@pytest.fixture(params=[(1_000, 2_048), (3, 5)], ids=["whole", "in blocks"])
def blocks(request, monkeypatch):
    """Long conversations are cut into blocks; small blocks cut the short ones here too."""
    monkeypatch.setattr(turns, "BLOCK_TURNS", request.param[0])
    monkeypatch.setattr(prefix_trie, "SHARD_BLOCKS", request.param[1])
    monkeypatch.setattr(prefix_trie, "CHAIN", request.param[0])


def _chats(seed: int, count: int) -> dict[int, list[tuple]]:
    """Chats of few different turns, so that many repeat or begin alike."""
    rng = random.Random(seed)
    texts = ["Yes.", "no", "", " \n", "Why?", "é 🙂!", "x" * 3_000 + "."]
    chats = {}
    for conv in range(count):
        numbers = sorted(rng.sample(range(14), rng.randint(1, 9)))
        chats[conv] = [(n, rng.choice(["user", "assistant", "user", "system", "tool", ""]), rng.choice(texts)) for n in numbers]
    chats[count] = [(None, "user", "Hm."), *chats[0]]
    return chats


def _table(spark, chats):
    rows = [(conv, *turn, "clash", 1) for conv, chat in chats.items() for turn in chat]
    return spark.createDataFrame([*rows, (None, 1, "user", "Lost.", None, None)], SCHEMA).repartition(3)


def test_trie_matches_a_plain_one(spark, blocks):
    chats = _chats(1, 60) | {100: [(0, None, None), (1, "user", "A.")], 101: [(5, "", ""), (9, "user", "A.")]}
    chats |= {200 + i: [(n, "user", f"{n}") for n in range(12)] for i in range(20)}  # exact copies
    others = spark.createDataFrame([(1,), (1,), (500,), (None,)], "conv_id long")
    trie, ends = prefix_trie.prefix_trie(_table(spark, chats), others)
    found = defaultdict(list)
    for row in ends.collect():
        found[row["node_conv_id"], row["depth"]].append(row["conv_id"])
    rows = [(*row, sorted(found[row["conv_id"], row["depth"]])) for row in trie.collect()]
    paths = {conv: tuple((r or "", t or "") for _, r, t in chat) for conv, chat in chats.items()} | {500: ()}
    assert sorted(rows, key=lambda r: r[:2]) == sorted(plain_trie(paths), key=lambda r: r[:2])


def test_repair_matches_a_plain_one(spark, blocks):
    chats = _chats(2, 150)
    chats[300] = [(0, "user", "Hi."), (1, "user", "Hi."), (1, "user", "Hi."), (8, "assistant", "Hi.")]
    repaired = turn_repair.repair_turns(_table(spark, chats)).cache()
    texts = defaultdict(list)
    for row in sorted(repaired.collect(), key=lambda r: r["block"]):
        texts[row["conv_id"]] += [(t["role"], t["text"]) for t in row["turns"] if t["edit"] != "D"]
    report = {row[0]: (*row[1:], texts[row[0]]) for row in turn_repair.repair_report(repaired).collect()}
    assert report == {conv: plain_repair(chat) for conv, chat in chats.items()}


def test_null_turns_are_blank(spark):
    row = turn_repair.repair_turns(spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)).first()
    assert (row["audit"], row["blank"], row["cost"], row["least"]) == ("D", 1, 2, None)


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert [part.count() for part in prefix_trie.prefix_trie(nothing)] == [0, 0]
    assert turn_repair.repair_report(turn_repair.repair_turns(nothing)).count() == 0
