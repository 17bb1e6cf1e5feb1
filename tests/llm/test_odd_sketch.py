from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import odd_sketch


def shingles(text: str | None, words: int) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def groups_by_hand(texts: list[tuple[int, str | None]], words: int) -> dict[int, tuple[int, int]]:
    """Groups by comparing every two texts."""
    sets = [(i, shingles(t, words)) for i, t in texts]
    parent = {i: i for i, _ in texts}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if x and 100 * len(x & y) >= 80 * len(x | y):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(x), root(i)) for i, x in sets}


@pytest.fixture(scope="module")
def crowd() -> list[tuple[int, str | None]]:
    """Copies of one text with more and more words changed, and some odd texts."""
    draw = random.Random(9)
    base = [f"word{draw.randint(0, 400)}" for _ in range(150)]
    texts = []
    for i in range(160):
        words = list(base)
        for _ in range(draw.randint(0, 9)):
            words[draw.randrange(len(words))] = f"new{draw.randint(0, 10 ** 6)}"
        texts.append((3 * i + 1, " ".join(words)))
    return texts + [(2, None), (5, ""), (8, " \n"), (11, "One two"), (14, "one\ttwo"), (17, "a b c d e"), (20, "a b c d e f"),
                    (600, texts[0][1].upper()), (603, " ".join(base) + " " + " ".join(f"tail{i}" for i in range(60_000)))]


@pytest.mark.parametrize("block_rows", [512, 20])
def test_groups_equal_comparison_of_all_pairs(spark, crowd, monkeypatch, block_rows):
    monkeypatch.setattr(odd_sketch, "BLOCK_ROWS", block_rows)
    docs = spark.createDataFrame([(*row, "x", 1) for row in crowd], "doc_id long, text string, key string, n int").repartition(4)
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in odd_sketch.near_duplicate_groups(docs, words=4).collect()}
    assert rows == groups_by_hand(crowd, 4)


def test_groups_of_generated_documents(docs, texts):
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in odd_sketch.near_duplicate_groups(docs).collect()}
    assert rows == groups_by_hand(list(texts.items()), 5)


def test_repeated_rows_missing_ids_and_no_rows(spark, no_docs):
    rows = [(4, "a b c d e f g"), (4, "a b c d e f g"), (None, "a b c d e f g"), (None, "alone here")]
    groups = odd_sketch.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["component_id"] or 0) for r in groups.collect()) == [0, 4, 4, 4]
    assert odd_sketch.near_duplicate_groups(no_docs).count() == 0


def test_sketches_tell_similarities_apart():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 56, 4000, dtype=np.uint64)
    sets = [base, np.concatenate((base[450:], draw.integers(0, 1 << 56, 450, dtype=np.uint64))),  # 80 % in common
            np.concatenate((base[1900:], draw.integers(0, 1 << 56, 1900, dtype=np.uint64)))]  # 36 % in common
    _, sketches = odd_sketch.signatures(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    table = pa.table({"n": [4000] * 3, "payload": pa.array(sketches.view(np.int64).tolist())})
    assert odd_sketch.sketches_near(table, 0.8).tolist() == [[True, True, False], [True, True, False], [False, False, True]]


def test_marked_ids_are_never_lost(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("id as doc_id", "'x' as text")
    wanted = docs.where("doc_id % 10 = 3").select("doc_id")
    assert odd_sketch.likely_among(docs, wanted).count() < 310
    monkeypatch.setattr(odd_sketch, "MARKS", 64)
    assert odd_sketch.likely_among(docs, wanted).join(wanted, "doc_id", "left_semi").count() == 300
