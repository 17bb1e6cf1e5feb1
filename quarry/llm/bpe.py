"""Byte-level BPE encoding and decoding with a segment tree over adjacent pairs.

Each word's pairs of neighbouring tokens are the leaves of a segment tree, which
hold the pair's merge rank and position.  The root is the leftmost pair of the
lowest rank.  A merge changes three leaves and the paths above them, and the word is
done when the root holds no rank.  NumPy advances all new words of a batch together."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from quarry.session import ship_package
from quarry.sources.tables import table_path

#: How the public GPT-2 vocabulary splits text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
_NONE = np.int64(1) << 62
_shared: dict[str, BytePairEncoder] = {}


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: printable bytes
    for themselves, the others for the characters from 256 on, in order."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """A vocabulary and its merges, read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, of = spec["model"]["vocab"], byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in vocabulary.items():
            self.words[i] = token.encode() if token in self.special else bytes(of[c] for c in token)
        for token, i in self.special.items():
            self.words[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        code = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(code)
        self.pairs = code[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self.of_byte = np.zeros(256, dtype=np.int64)
        for char, byte in of.items():
            self.of_byte[byte] = vocabulary[char]
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {t: np.array([i], dtype="<u4").tobytes() for t, i in self.special.items()}

    @classmethod
    def shared(cls, path: str) -> BytePairEncoder:
        """The encoder that all tasks of this Python worker use."""
        if path not in _shared:
            _shared[path] = cls(path)
        return _shared[path]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens, or _NONE."""
        code = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
        return np.where(self.pairs[at] == code, self.order[at], _NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of similar length, each reduced until nothing merges."""
        size = np.array([len(w) for w in words])
        width = 1 << int(max(1, size.max() - 1)).bit_length()
        n, row = len(words), np.repeat(np.arange(len(words)), size)
        slot = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        ids = np.full((n, width + 1), -1, dtype=np.int64)
        ids[row, slot] = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        shift = width.bit_length()

        def leaf(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank == _NONE, _NONE, rank << shift | at)

        tree = np.full((n, 2 * width), _NONE)
        pair = (ids[:, :-1] >= 0) & (ids[:, 1:] >= 0)
        r, c = np.nonzero(pair)
        tree[r, width + c] = leaf(self.ranks(ids[r, c], ids[r, c + 1]), c)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        def put(rows: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            node = at + width
            tree[rows, node] = value
            while node[0] > 1:  # all leaves are equally deep
                tree[rows, node >> 1] = np.minimum(tree[rows, node], tree[rows, node ^ 1])
                node = node >> 1

        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            root = tree[rows, 1]
            at = root & ((1 << shift) - 1)
            gone = after[rows, at]
            right = after[rows, gone]
            left = before[rows, at]
            token = self.merged[root >> shift]
            ids[rows, at], ids[rows, gone] = token, -1
            after[rows, at] = right
            inside = right <= width
            before[rows[inside], right[inside]] = at[inside]
            put(rows, gone, np.full(len(rows), _NONE))
            follower = np.where(inside, ids[rows, np.minimum(right, width)], -1)
            put(rows, at, np.where(follower >= 0, leaf(self.ranks(token, follower), at), _NONE))
            has = left >= 0
            if has.any():
                some, at_left = rows[has], left[has]
                put(some, at_left, leaf(self.ranks(ids[some, at_left], token[has]), at_left))
            rows = rows[tree[rows, 1] < _NONE]
        kept = ids >= 0
        cuts = np.concatenate(([0], np.cumsum(kept.sum(axis=1)))) * 4
        flat = ids[kept].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def learn(self, words: list[str]) -> None:
        by_size: dict[int, list[str]] = {}
        for word in words:
            by_size.setdefault(len(word.encode()).bit_length(), []).append(word)
        for bits, group in by_size.items():
            step = max(1, (1 << 19) >> bits)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self.known.update(zip(part, self.merge([w.encode() for w in part])))

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens stand alone."""
        if self.split_special is None or not self.split_special.search(text):
            return SPLIT.findall(text)
        parts = self.split_special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else SPLIT.findall(part))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit integers.  Null counts as empty."""
        split = [self.split(text or "") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {t: self.known[t] for t in self.special}
        self.learn(list(set().union(*split).difference(self.known)))
        known = self.known
        return [b"".join([known[word] for word in words]) for words in split]

    def decode(self, ids: bytes) -> str:
        words = self.words
        return b"".join([words[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Rows (doc_id, ids): the token ids of ``text`` as little-endian 32-bit integers.
    Null and empty texts have no ids; repeated rows are encoded as often as they come."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder.shared(vocabulary)
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                ids = encoder.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with a column ``text``: the text that the ids stand for."""
    ship_package(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder.shared(vocabulary)
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                texts = [None if ids is None else encoder.decode(ids) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both.  Both
    directions run in one Python worker, so that its remembered words are held once."""
    ship_package(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder.shared(vocabulary)
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                packed = encoder.encode(part.column(1).to_pylist())
                shown = [",".join(map(str, np.frombuffer(ids, dtype="<u4").tolist())) for ids in packed]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(ids) // 4 for ids in packed], pa.int64()),
                     pa.array([hashlib.sha256(text.encode()).hexdigest() for text in shown]),
                     pa.array([hashlib.sha256(encoder.decode(ids).encode()).hexdigest() for ids in packed])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return docs.mapInArrow(round_trip, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
