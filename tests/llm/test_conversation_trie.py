from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string"


def trie_by_hand(rows: list[tuple]) -> list[tuple]:
    """The trie from rebuilt conversations as tuples of turns."""
    turns = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns[conv].append((role or "", text or ""))
    rebuilt = {}
    for c in turns:
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = (*turns.get(c - c % 5, [])[:h], *turns[c][h:])
    members = defaultdict(list)
    for c, path in sorted(rebuilt.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[:-1] == n] for n in members}
    found = []
    for n, own in members.items():
        below = [m for m in members if m[:len(n)] == n]
        ends = ",".join(str(c) for c in own if rebuilt[c] == n)
        found.append((own[0], len(n), members[n[:-1]][0] if n else None, len(own), len(children[n]),
                      sum(not children[m] for m in below), sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def default_trie(conversations):
    conv_id = F.col("conv_id")
    return trie.prefix_trie(conversations, conv_id - conv_id % 5, F.crc32(conv_id.cast("string").cast("binary")) % 9, 8)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Conversations made up for the test; many begin alike, some turns repeat or lack a value."""
    draw = random.Random(4)
    made = []
    for c in draw.sample(range(130), 90):
        for turn in range(draw.randint(1, 12)):
            text = draw.choice(["yes", "no", "é" * 9, "", None]) if turn else "hello"
            made.append((c, draw.choice([turn, turn, turn, None]), draw.choice(["user", "user", None]), text))
    return made + made[:9] + [(7000, 0, "user", "long")] + [(5005, i, "user", f"turn {i % 3}") for i in range(60)]


def test_trie_equals_that_of_rebuilt_conversations(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", scale string, depth int").repartition(4)
    assert sorted(map(tuple, default_trie(table).collect()), key=str) == trie_by_hand(rows)


def test_many_members_of_one_node(spark, monkeypatch):
    monkeypatch.setattr(trie, "IDS_PER_STRING", 7)
    rows = [(c, 0, "user", "hi") for c in range(300)]
    assert sorted(map(tuple, default_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=str) == trie_by_hand(rows)


def test_no_conversations_and_missing_ids(spark):
    assert default_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert default_trie(spark.createDataFrame([(None, 0, "user", "hi")], SCHEMA)).count() == 0


def test_colliding_turns_are_noticed(spark):
    turns = trie.stored_turns(spark.createDataFrame([(1, 0, "user", "a"), (2, 0, "user", "b"), (3, 0, "user", "b")], SCHEMA))
    same = turns.withColumns({"scale": F.lit(5).cast("long"), "shift": F.lit(6).cast("long")})
    for given, unequal in ((turns, 0), (same, 1)):
        paths = trie.prefixes(given, F.col("conv_id"), F.lit(0), 0).persist()
        ref = F.col("ref_conv")
        nodes = paths.groupBy(*trie.NODE).agg(F.min(ref).alias("first_ref"), F.max(ref).alias("last_ref"))
        assert trie.unequal_nodes(paths, nodes, given).count() == unequal
