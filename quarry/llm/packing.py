"""Packing documents into training sequences by binary decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two: as many
of the longest length as fit, then one for each remaining binary digit of n.  Every
piece is a sequence of its own, so no sequence crosses documents and none needs
padding; batches are drawn from sequences of one length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.bpe import byte_characters
from quarry.session import ship_package
from quarry.sources.tables import table_path

#: How the public CLIP vocabulary splits text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
# Bytes that occur in words other than those of ASCII characters and Latin letters (lead
# bytes 0xC3 to 0xCB), or in special tokens.
_NOT_LATIN = np.isin(np.arange(256), [*range(32), ord("<"), 0xC0, 0xC1, 0xC2, *range(0xCC, 256)])
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts for tokenizers that drop white space, so that the ids of a
    text are those of its words one after another.  Each word is encoded once.

    Words in Latin letters go through a faster library with the same merges.  There, the
    end of a piece is a line feed, which joins the byte before it ahead of all other merges,
    and a space tells words apart.  All other words go through the tokenizer itself."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        of_byte = {b: c for c, b in byte_characters().items()}
        ranks = {bytes([b]): b for b in range(256)} | {bytes([b, 10]): 256 + b for b in range(256)}
        ids = [model["vocab"][of_byte[b] + end] for end in ("", "</w>") for b in range(256)]
        to_byte = {c: bytes([b]) for b, c in of_byte.items()}
        for pair in model["merges"]:
            merged = "".join(pair.split(" ") if isinstance(pair, str) else pair)
            token = b"".join(to_byte[c] for c in merged.removesuffix("</w>")) + b"\n" * merged.endswith("</w>")
            if token not in ranks:
                ranks[token] = len(ranks)
                ids.append(model["vocab"][merged])
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\n ]+\n| ", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.array(ids, dtype="<u4")

    @classmethod
    def shared(cls, path: str) -> WordEncoder:
        """The encoder that all tasks of this Python worker use."""
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def learn_latin(self, words: list[bytes]) -> None:
        """Words of ASCII characters and Latin letters."""
        text = PIECES.sub(r"\g<0>\n", b" ".join(words).decode().lower())
        ranks = self.merges.encode_to_numpy(text)
        between = np.flatnonzero(ranks == 32)
        starts = (4 * np.concatenate(([0], between + 1))).tolist()
        ends = (4 * np.concatenate((between, [len(ranks)]))).tolist()
        ids = self.ids[ranks].tobytes()
        self.known.update(zip(words, [ids[a:b] for a, b in zip(starts, ends)]))

    def learn_others(self, words: list[bytes]) -> None:
        text = [w.decode("utf-8", "replace") for w in words]
        encoded = self.tokenizer.encode("\n".join(text), add_special_tokens=False)
        begin = np.concatenate(([0], np.cumsum([len(t) + 1 for t in text])))
        owner = np.searchsorted(begin, np.array([a for a, _ in encoded.offsets], dtype=np.int64), side="right") - 1
        cuts = 4 * np.searchsorted(owner, np.arange(len(words) + 1))
        ids = np.array(encoded.ids, dtype="<u4").tobytes()
        self.known.update(zip(words, [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]))

    def learn(self, words: list[bytes]) -> None:
        data = np.frombuffer(b" ".join(words), dtype=np.uint8)
        odd = np.unique(np.searchsorted(np.flatnonzero(data == 32), np.flatnonzero(_NOT_LATIN[data]))).tolist()
        if odd:
            others = [words[i] for i in odd]
            self.learn_others(others)
            words = list(set(words).difference(others))
        if words:
            self.learn_latin(words)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit integers.  Null counts as empty."""
        split = [(text or b"").split() for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        for i in range(0, len(new), 10_000):
            self.learn(new[i:i + 10_000])
        known = self.known
        return [b"".join(map(known.__getitem__, words)) for words in split]


def binary_pieces(tokens: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: powers of two, longest first."""
    full = tokens // longest
    pieces = [(i * longest, longest) for i in range(full)]
    start = full * longest
    for bit in range(longest.bit_length() - 2, -1, -1):
        if (tokens - start) >> bit & 1:
            pieces.append((start, 1 << bit))
            start += 1 << bit
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, start, length, ids (little-endian 32-bit), doc_tokens,
    sequence_id and offset.

    ``longest`` is a power of two.  Each document ends with ``end_id``, so an empty or
    null text is a sequence of one token.  Repeated rows are packed as often as they
    come.  No shuffle: a row's pieces depend on that row alone."""
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    ship_package(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer)
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                owner, start, length, ids, total = [], [], [], [], []
                for i, encoded in enumerate(encoder.encode(part.column(1).cast(pa.binary()).to_pylist())):
                    encoded += end
                    for a, n in binary_pieces(len(encoded) // 4, longest):
                        owner.append(i)
                        start.append(a)
                        length.append(n)
                        ids.append(encoded[4 * a:4 * (a + n)])
                        total.append(len(encoded) // 4)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array(start), pa.array(length), pa.array(ids, pa.binary()),
                     pa.array(total)], ["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_by_length(pieces: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, from which equal-length batches are read."""
    pieces.repartition("length", F.pmod("sequence_id", F.lit(64))).write.partitionBy("length").parquet(path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 2,048 tokens, with a CRC-32 of each
    piece's ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
