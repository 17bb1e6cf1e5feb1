from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from quarry.llm import alignment
from quarry.llm.perfect_hash import PerfectHash
from tests.llm.conftest import tokenizer_file


def test_perfect_hash_numbers_its_keys_and_refuses_others():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 31, 20_000))
    index = PerfectHash(keys[::2])
    assert sorted(index.index(keys[::2])) == list(range(len(keys[::2])))
    assert (index.index(keys[1::2]) == -1).all()
    assert (PerfectHash(keys[:0]).index(keys[:5]) == -1).all()


def by_hand(texts: list[tuple[int, str | None]], tokenizers: alignment.TokenizerPair) -> dict[int, tuple]:
    """Alignment by comparing every token with every other one of its text."""
    found, counts = {}, Counter()
    for doc_id, text in texts:
        a = tokenizers.first.encode_ordinary(" " + text) if text else []
        b = tokenizers.second.encode(text) if text else []
        spans = []
        for ids, size in ((a, tokenizers.first_sizes), (b, tokenizers.second_sizes)):
            ends = np.cumsum(size[ids]) if ids else np.zeros(0)
            spans.append([(e - size[i], e, i) for i, e in zip(ids, ends)])
        if text and b"".join(tokenizers.pieces[i] for i in b) != b" " + text.encode():
            a, b, spans = [], [], [[], []]
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        counts.update(set(links))
        cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups = ["|".join(",".join(str(t[2]) for t in side if low < t[1] <= high) for side in spans)
                  for low, high in zip([0, *cuts], cuts)]
        found[doc_id] = (len(a), len(b), groups, links)
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    return {i: (n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, (n_a, n_b, groups, links) in found.items()}


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")


# Texts made up for the test.
TEXTS = [(1, None), (2, ""), (3, " "), (4, "Hello wonderful world!  Two  spaces\n\nand lines"), (5, "Größe 東京 🙂\t\x00tab"),
         (6, "<s> and <|endoftext|> are plain text"), (7, "Hello wonderful world"), (8, "Hello wonderful world"), (9, "１２ ﬁ"),
         (10, "aé" * 400), (11, "counterrevolutionary antidisestablishmentarianism " * 3)]


def test_alignment_equals_comparison_of_all_tokens(spark, files):
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in TEXTS], "doc_id long, text string, first string, row long").repartition(3)
    rows = {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *files).collect()}
    assert rows == by_hand(TEXTS, alignment.TokenizerPair.shared(*files))


def test_many_pairs_are_weighed_in_parts(spark, files, monkeypatch):
    docs = spark.createDataFrame(TEXTS + TEXTS[-1:], "doc_id long, text string")
    whole = sorted(alignment.align_tokenizers(docs, *files).collect())
    monkeypatch.setattr(alignment, "PAIRS_IN_MEMORY", 20)
    assert sorted(alignment.align_tokenizers(docs, *files).collect()) == whole


def test_alignment_of_generated_documents(spark, docs, texts, files):
    rows = {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *files).collect()}
    assert rows == by_hand(list(texts.items()), alignment.TokenizerPair.shared(*files))


def test_no_documents_and_very_long_words(spark, no_docs, files):
    assert alignment.align_tokenizers(no_docs, *files).count() == 0
    long = spark.createDataFrame([(1, "x" * 300_000), (2, " " * 300_000 + "end"), (3, "word " * 100_000)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in alignment.align_tokenizers(long, *files).collect()}
    assert all(r["n_a"] > 0 and r["n_links"] >= max(r["n_a"], r["n_b"]) for r in rows.values())
