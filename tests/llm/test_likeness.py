"""Near duplicates, fingerprints and neighbours against comparisons of all pairs."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.multiset_hash import combine, compare_with_edits, fingerprints, likeness
from quarry.llm.neighbours import nearest
from quarry.llm.simhash import allot_thresholds, drop_near_duplicates, fingerprint, near_duplicate_groups, near_links


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: list[int], linked) -> dict[int, int]:
    """Smallest member of each node's component, by comparing all pairs."""
    root = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_long_repetitive_texts_keep_their_likeness():
    long, longer = (fingerprints([b"one two three four five " * n]) for n in (150_000, 200_000))
    assert likeness(long, longer)[0] > 0.8


def test_near_duplicate_groups(docs, no_docs, texts):
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    want = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {i: r.simhash % 2 ** 64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == want
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(want.values())
    assert near_duplicate_groups(no_docs).count() == 0


def test_every_link_within_the_distance_counts(spark):
    """A crowd of fingerprints around a few centres, as near copies make it."""
    draw = np.random.default_rng(3)
    values = set()
    for centre in draw.integers(0, 2 ** 63, 6).tolist():
        values |= {centre ^ sum(1 << int(b) for b in draw.choice(63, draw.integers(0, 6), replace=False)) for _ in range(60)}
    nodes = sorted(values)
    want = groups(nodes, lambda a, b: (a ^ b).bit_count() <= 4)
    prints = spark.createDataFrame([(v,) for v in nodes], "simhash long")
    links = near_links(prints, 4)
    assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 4).count() == 0
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {n: got.get(n, n) for n in nodes} == want


def test_fingerprint_of_texts_without_words():
    assert fingerprint(None) == fingerprint(b"") == fingerprint(b" \n") == 0
    assert fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)


def test_thresholds_go_where_they_are_cheap():
    # Thresholds -1, 0, 1 of three partitions must add up to 0.
    assert allot_thresholds([[0, 5, 50], [0, 1, 2], [0, 1, 100]], 0) == (3.0, [-1, 1, 0])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_fingerprints_ignore_order_and_can_be_updated():
    a, b, joined, swapped = (fingerprints([t]) for t in (b"one two three", b"four\nfive", b"one two three\nfour\nfive", b"five\none two three\nfour"))
    assert all((x == y).all() for x, y in zip(joined, swapped))
    assert all((x == y).all() for x, y in zip(combine(a, b), joined))
    assert all((x == y).all() for x, y in zip(combine(joined, b, -1), a))
    assert likeness(joined, swapped) == 1 and likeness(a, b) < 1


def test_edited_texts(docs, no_docs, texts):
    order = sorted(texts)
    rows = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    assert sorted(rows) == order
    by_text: dict[str, set[str]] = {}
    for i, after in zip(order, [*order[1:], order[0]]):
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[i].near_edited == 1) == (sorted(text.split("\n")) == sorted(edited.split("\n")))
        by_text.setdefault(text, set()).add(rows[i].fingerprint)
    assert all(len(p) == 1 for p in by_text.values())
    assert len(set.union(*by_text.values())) == len({tuple(sorted(t.split("\n"))) for t in by_text})
    assert compare_with_edits(no_docs).count() == 0


def test_neighbours(spark):
    draw = np.random.default_rng(9)
    made = draw.normal(size=(3000, 24))
    made[500:560] = made[7]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got: dict[int, list] = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 50))
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    hits = 0
    for query, found in got.items():
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        best = np.lexsort((np.arange(3000), -score))[:5]
        hits += len(set(best.tolist()) & {i for i, _ in found})
        assert np.allclose([s for _, s in found], [unit[i] @ unit[query] for i, _ in found])
    assert hits >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[500]] == [7, 501, 502, 503, 504]
    assert nearest(table.where("vec_id < 0"), F.col("vec_id") % 50 == 0).count() == 0


def test_neighbours_in_dense_and_sparse_regions(spark):
    """Most vectors lie in tight clusters; the others are far from each other."""
    draw = np.random.default_rng(4)
    dense = np.repeat(draw.normal(size=(30, 24)), 150, axis=0)
    made = np.concatenate((dense + 0.05 * draw.normal(size=dense.shape), draw.normal(size=(900, 24))))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    got: dict[int, set[int]] = {}
    for r in nearest(table.repartition(3), F.col("vec_id") % 30 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert sorted(got) == list(range(0, len(made), 30))
    assert {len(found) for found in got.values()} == {5}
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    for region in (range(0, len(dense), 30), range(len(dense), len(made), 30)):
        best = {q: np.argsort(-(unit @ unit[q]))[1:6].tolist() for q in region}
        assert sum(len(got[q] & set(b)) for q, b in best.items()) >= 0.9 * 5 * len(best)
