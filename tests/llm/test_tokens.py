"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.bpe import BytePairEncoder, decode_ids, encode_texts
from quarry.llm.packing import WordEncoder, binary_pieces, pack_documents

from .conftest import tokenizer_file

#: Made up to hold special tokens, odd spaces, accents, scripts and long runs.
ODD = ["", " \n ", "a<|endoftext|>b  İst anbul ΑΣ. don't 12,3!!", "x\x1c\x1d y\x85l é", "日本語🙂🙂", " " * 700 + "x", "ab" * 3000,
       "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "The quick brown fox's 3 jumps."]


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, dtype="<u4").tolist()


def test_segment_tree_merges_like_the_library():
    path = tokenizer_file("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), BytePairEncoder(path)
    for text, packed in zip(ODD, own.encode(ODD)):
        assert ids(packed) == library.encode(text, add_special_tokens=False).ids, text[:40]
        assert own.decode(packed) == text


def test_round_trip_of_a_table(docs, no_docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    decoded = {r.doc_id: r.text for r in decode_ids(encode_texts(docs, path), path).collect()}
    assert decoded == {i: t or "" for i, t in texts.items()}
    assert encode_texts(no_docs, path).count() == 0


def test_words_encode_like_whole_texts():
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for text, packed in zip(ODD, WordEncoder(path).encode([t.encode() for t in ODD])):
        assert ids(packed) == library.encode(text, add_special_tokens=False).ids, text[:40]


def test_mixed_characters_encode_like_the_library():
    path, draw = tokenizer_file("word_bpe_49k.json"), random.Random(1)
    library, own = Tokenizer.from_file(path), WordEncoder(path)
    characters = [*map(chr, range(0x300)), *"<|endoftext|>" * 3, *"'strevmld" * 20, *"ABCabc ,.!?\n " * 30]
    for _ in range(1500):
        text = "".join(draw.choice(characters) for _ in range(draw.randint(1, 80)))
        assert ids(own.encode([text.encode()])[0]) == library.encode(text, add_special_tokens=False).ids, text


def test_pieces_are_powers_of_two():
    assert binary_pieces(1, 8) == [(0, 1)]
    assert binary_pieces(21, 8) == [(0, 8), (8, 8), (16, 4), (20, 1)]


def test_packing_covers_every_token_once(docs, no_docs, texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length == len(r.ids) // 4 <= 64 and r.length & (r.length - 1) == 0 and r.offset == 0 for r in rows)
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [t for p in pieces for t in ids(p.ids)] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
    assert pack_documents(no_docs, path).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, path, longest=100)
