"""Removal of repeated bytes, words and lines against comparisons of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quarry.llm import repeats
from quarry.llm.fm_index import FMIndex, WaveletTree
from quarry.llm.line_runs import drop_repeated_lines
from quarry.llm.repeated_bytes import drop_repeated_bytes, kept_parts, mark_repeated_bytes
from quarry.llm.repeated_words import kept_words, mark_repeated_words
from quarry.llm.rolling import byte_units
from quarry.llm.suffixes import maximal_repeats, prefix_intervals


def windows_after_first(sequences: dict[int, list], size: int, same_document: bool,
                        counts=lambda window: True) -> dict[int, list[bool]]:
    """Which items lie in a window that counts and starts earlier, by comparing every window."""
    first: dict[tuple, tuple[int, int]] = {}
    for doc in sorted(sequences):
        items = sequences[doc]
        for i in range(len(items) - size + 1):
            first.setdefault(tuple(items[i:i + size]), (doc, i))
    gone = {doc: [False] * len(items) for doc, items in sequences.items()}
    for doc, items in sequences.items():
        for i in range(len(items) - size + 1):
            holder = first[tuple(items[i:i + size])]
            if (holder[0] < doc or same_document and holder < (doc, i)) and counts(items[i:i + size]):
                gone[doc][i:i + size] = [True] * size
    return gone


@pytest.fixture(params=[400, 1], ids=["few", "crowded"], autouse=True)
def crowd(request, monkeypatch):
    """Also run with almost every key counted as crowded."""
    monkeypatch.setattr(repeats, "CROWD", request.param)


@pytest.mark.parametrize("length", [100, 24])
def test_repeated_bytes(docs, texts, length):
    data = {i: list((t or "").encode()) for i, t in texts.items()}
    want = windows_after_first(data, length, True)
    assert any(map(any, want.values()))
    for row in mark_repeated_bytes(docs, length, array_bytes=4096).collect():
        text = (texts[row.doc_id] or "").encode()
        kept, removed, _ = kept_parts(text, np.array(row._ranges or [], dtype=np.int64))
        assert removed == sum(want[row.doc_id]), row.doc_id
        assert kept == bytes(b for b, gone in zip(text, want[row.doc_id]) if not gone)


@pytest.mark.parametrize("window", [50, 7])
def test_repeated_words(docs, texts, window):
    data = {i: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for i, t in texts.items()}
    want = windows_after_first(data, window, False)
    assert any(map(any, want.values()))
    for row in mark_repeated_words(docs, window, index_bytes=4096).collect():
        kept, words, removed = kept_words((texts[row.doc_id] or "").encode(), row._ranges)
        assert (words, removed) == (len(data[row.doc_id]), sum(want[row.doc_id])), row.doc_id
        assert kept == b" ".join(w for w, gone in zip(data[row.doc_id], want[row.doc_id]) if not gone)


@pytest.mark.parametrize("lines", [3, 2])
def test_repeated_lines(docs, texts, lines):
    data = {i: [line for line in (t or "").split("\n") if line.strip()] for i, t in texts.items()}
    want = windows_after_first(data, lines, True)
    assert any(map(any, want.values()))
    for size in range(1, lines):
        wordy = windows_after_first(data, size, True, lambda run: len(" ".join(run).split()) >= 50)
        assert any(map(any, wordy.values()))
        want = {doc: [a or b for a, b in zip(gone, wordy[doc])] for doc, gone in want.items()}
    for row in drop_repeated_lines(docs, lines).collect():
        assert (row.n_lines, row.n_removed) == (len(data[row.doc_id]), sum(want[row.doc_id])), row.doc_id
        kept = [line for line in (row.text or "").split("\n") if line.strip()]
        assert kept == [line for line, gone in zip(data[row.doc_id], want[row.doc_id]) if not gone]
        assert row.source == f"source {row.doc_id % 3}"
        assert (row.text is None) == (texts[row.doc_id] is None)


def test_long_paragraphs_and_short_documents_repeat_alone(spark, scratch):
    long, half = " ".join(f"word{i}" for i in range(50)), " ".join(f"part{i}" for i in range(25))
    made = [long, f"before\n{long}\nafter", f"{half}\n\n{half}!", f"{half}\n{half}!", f"other\n{half}", "short", "short"]
    spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").write.parquet(f"{scratch}/t")
    rows = drop_repeated_lines(spark.read.parquet(f"{scratch}/t")).orderBy("doc_id").collect()
    assert [r.n_removed for r in rows] == [0, 1, 0, 2, 0, 0, 0]
    assert [r.text for r in rows] == [long, "before\nafter", made[2], "", made[4], "short", "short"]


def test_cut_text_is_valid_and_other_columns_stay(docs, texts):
    cut = drop_repeated_bytes(docs, 24)
    assert cut.columns == [*docs.columns, "n_removed"]
    for row in cut.collect():
        assert row.range == row.doc_id
        if not row.n_removed:
            assert row.text == texts[row.doc_id]


def test_a_common_passage_does_not_gather_under_one_key(spark, scratch, monkeypatch):
    """Its edges meet different surroundings in every document."""
    monkeypatch.setattr(repeats, "CROWD", 20)
    draw = random.Random(7)
    passage, *around = ("".join(draw.choices("abcdefgh ", k=300)) for _ in range(401))
    rows = [(i, text[:150] + passage + text[150:]) for i, text in enumerate(around)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{scratch}/t")
    docs = spark.read.parquet(f"{scratch}/t")
    runs = repeats.settle_copies(repeats.deal_runs(docs, byte_units, 100, 33, True), True)
    assert runs.where("crowded").count() >= 400
    texts = repeats.fetch_texts(docs, runs, byte_units, 100, True)
    assert max(r["count"] for r in texts.where("key is not null").groupBy("key").count().collect()) <= 20
    want = windows_after_first({i: list(t) for i, t in rows}, 100, True)
    assert {r.doc_id: r.n_removed for r in drop_repeated_bytes(docs).collect()} == {i: sum(w) for i, w in want.items()}


def test_repeated_rows_and_missing_ids(spark, scratch):
    text = "one two three four five six seven " * 5
    rows = [(1, text), (1, text), (2, text), (None, text), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/t")
    cut = drop_repeated_bytes(spark.read.parquet(f"{scratch}/t"), 100)
    removed = sorted((r.doc_id or 0, r.n_removed) for r in cut.collect())
    # The text repeats itself after 34 bytes, so its own later windows go as well.
    assert removed == [(0, 0), (0, 0), (1, 136), (1, 136), (2, 170)]


def test_empty_tables(no_docs):
    assert drop_repeated_bytes(no_docs).count() == 0
    assert mark_repeated_words(no_docs).count() == 0
    assert drop_repeated_lines(no_docs).count() == 0


def test_prefix_intervals():
    # banana: common prefixes of a, ana, anana, banana, na, nana
    assert sorted(prefix_intervals([1, 3, 0, 0, 2])) == [(0, 2, 1), (1, 2, 3), (4, 5, 2)]


def test_maximal_repeats_have_all_occurrences():
    group, text, offset, size = maximal_repeats([b"xxhello worldyy", b"abhello worldcd", b"--hello world!!"], 5)
    assert sorted(zip(text, offset, size)) == [(0, 2, 11), (1, 2, 11), (2, 2, 11)]
    assert len(set(group)) == 1


def test_maximal_repeats_cover_all_later_windows():
    draw = random.Random(1)
    for _ in range(400):
        size = draw.choice([6, 8, 12])
        texts = [bytes(draw.choice(b"ab") for _ in range(draw.randint(size, 20))) for _ in range(draw.randint(1, 4))]
        texts[0] = (texts[0][:draw.randint(1, 4)] * 30)[:draw.randint(size, 40)]
        marked = {i: [False] * len(t) for i, t in enumerate(texts)}
        repeats: dict[int, list] = {}
        for group, text, offset, length in zip(*maximal_repeats(texts, size)):
            repeats.setdefault(group, []).append((text, offset, length))
        for members in repeats.values():
            for text, offset, length in sorted(members)[1:]:
                marked[text][offset:offset + length] = [True] * int(length)
        assert marked == windows_after_first({i: list(t) for i, t in enumerate(texts)}, size, True), texts


def test_matching_statistics_find_all_windows():
    draw = random.Random(2)
    for _ in range(400):
        window = draw.choice([3, 5])
        texts = [[draw.randint(1, 3) for _ in range(draw.randint(1, 16))] for _ in range(draw.randint(1, 6))]
        texts[-1] = (texts[-1][:2] * 9)[:draw.randint(1, 18)]
        words, count = np.array([w for t in texts for w in t]), np.array([len(t) for t in texts])
        begin, owners = np.cumsum(count) - count, np.arange(len(texts))
        marked = {i: [False] * len(t) for i, t in enumerate(texts)}
        for text, start, end in zip(*FMIndex(words, count, owners).matching_statistics(words, begin, count, owners, window)):
            marked[text][start:end] = [True] * int(end - start)
        assert marked == windows_after_first(dict(enumerate(texts)), window, False), texts


@pytest.mark.parametrize("n", [1, 63, 64, 65, 5000])
def test_wavelet_tree_is_packed(n):
    values = np.random.default_rng(n).integers(0, 32, n)
    tree = WaveletTree(values, 5)
    end = np.arange(n + 1)
    for symbol in range(32):
        assert (tree.rank(np.full(n + 1, symbol), end) == np.concatenate(([0], np.cumsum(values == symbol)))).all()
    assert sum(a.nbytes for a in (*tree.words, *tree.counts)) <= 5 * 12 * (n // 64 + 1)
