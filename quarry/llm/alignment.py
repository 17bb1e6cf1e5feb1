"""How the tokens of two tokenizers cover the same texts.

Both tokenizers' tokens of a text join to the same bytes.  Every stretch of bytes
between two neighbouring token ends lies in one token of each, so the stretches are
exactly the pairs of tokens that overlap: the links.  Where both have an end, a
group of tokens closes.

The weight of a pair of ids is the number of documents that hold it linked.  The
distinct pairs of the corpus get a minimal perfect hash, under which every task
counts its documents into one dense vector; the vectors are summed in two steps.  A
second pass aligns the documents again and looks the counts up."""

from __future__ import annotations

import base64
import hashlib
import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.perfect_hash import PerfectHash
from quarry.session import scratch_path, ship_package
from quarry.sources.tables import table_path

#: How the public GPT-2 vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pairs whose hash and counts a task holds at once (about 20 bytes each).  Beyond it
#: the second pass is repeated for further ids of the first tokenizer.
PAIRS_IN_MEMORY = 4_000_000
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_ID_BITS = 16
_pairs_of_tokenizers: dict[tuple[str, str], TokenizerPair] = {}


class TokenizerPair:
    """A byte-level tokenizer (rank file) and a SentencePiece model, with the number of
    bytes of every token.  Both have fewer than 65,536 ids."""

    def __init__(self, ranks: str, model: str) -> None:
        with open(ranks, "rb") as file:
            tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=model)
        self.pieces = [self._piece(i) for i in range(self.second.get_piece_size())]
        self.first_sizes = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
        self.first_sizes[list(tokens.values())] = [len(token) for token in tokens]
        self.second_sizes = np.array([len(piece) for piece in self.pieces], dtype=np.int64)

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    @classmethod
    def shared(cls, ranks: str, model: str) -> TokenizerPair:
        """The tokenizers that all tasks of this Python worker use."""
        if (ranks, model) not in _pairs_of_tokenizers:
            _pairs_of_tokenizers[ranks, model] = cls(ranks, model)
        return _pairs_of_tokenizers[ranks, model]

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Ids of both tokenizers as 16-bit integers.  Both are empty where there is no
        text or the tokens do not join to a space and the text."""
        if not text:
            return b"", b""
        ids = self.second.encode(text, num_threads=1)
        if b"".join(map(self.pieces.__getitem__, ids)) != b" " + text.encode():
            return b"", b""
        return self.first.encode_to_numpy(" " + text).astype("<u2").tobytes(), np.array(ids, dtype="<u2").tobytes()


class Alignment(NamedTuple):
    """Links of a batch of documents.  ``pairs`` holds the two ids of every link in one
    number; ``limits`` the n+1 limits of the documents in links, ``first_limits`` and
    ``second_limits`` those in tokens; ``first_closes`` and ``second_closes`` tell which
    tokens close a group."""

    pairs: np.ndarray
    limits: np.ndarray
    first_limits: np.ndarray
    second_limits: np.ndarray
    first_closes: np.ndarray
    second_closes: np.ndarray


def _joined(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 16-bit ids of a binary column, and the n+1 limits of its rows."""
    ids = ids.cast(pa.large_binary())
    offsets = np.frombuffer(ids.buffers()[1], dtype=np.int64)[ids.offset:ids.offset + len(ids) + 1]
    data = np.frombuffer(ids.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data.view("<u2").astype(np.int64), (offsets - offsets[0]) // 2


def align(first: np.ndarray, second: np.ndarray, first_limits: np.ndarray, second_limits: np.ndarray,
          first_sizes: np.ndarray, second_sizes: np.ndarray) -> Alignment:
    """Align the tokens of documents one after another.  Each document has as many bytes
    in one tokenizer as in the other."""
    ends, other_ends = np.cumsum(first_sizes[first]), np.cumsum(second_sizes[second])
    n_bytes = int(ends[-1]) + 1 if len(ends) else 1
    in_first, in_second = np.zeros(n_bytes, dtype=bool), np.zeros(n_bytes, dtype=bool)
    in_first[ends], in_second[other_ends] = True, True
    cuts = np.flatnonzero(in_first | in_second)
    closed, other_closed = in_first[cuts], in_second[cuts]
    pairs = first[np.cumsum(closed) - closed] << _ID_BITS | second[np.cumsum(other_closed) - other_closed]
    doc_ends = np.concatenate(([0], ends))[first_limits]
    return Alignment(pairs, np.searchsorted(cuts, doc_ends, side="right"), first_limits, second_limits,
                     in_second[ends], in_first[other_ends])


def _sums(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[limits])


def _distinct_pairs(found: Alignment) -> np.ndarray:
    """The pairs of all documents, each once for every document that links it."""
    owner = np.repeat(np.arange(len(found.limits) - 1), np.diff(found.limits))
    return np.unique(owner << 2 * _ID_BITS | found.pairs) & ((1 << 2 * _ID_BITS) - 1)


def _decimal_table() -> tuple[np.ndarray, np.ndarray]:
    """Left-aligned decimal digits of all 16-bit numbers with room for a separator, and
    how many digits each has."""
    text = np.arange(1 << _ID_BITS).astype("S6")
    return text.view(np.uint8).reshape(-1, 6), np.char.str_len(text)


def group_texts(first: np.ndarray, second: np.ndarray, found: Alignment, digits: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """Every document's groups as text: ``a1,a2|b1;a3|b2,b3``."""
    last_first, last_second = np.flatnonzero(found.first_closes), np.flatnonzero(found.second_closes)
    group = np.cumsum(found.first_closes) - found.first_closes
    other_group = np.cumsum(found.second_closes) - found.second_closes
    place = np.arange(len(first)) + np.concatenate(([0], last_second + 1))[group]
    other_place = np.arange(len(second)) + (last_first + 1)[other_group]
    ids, marks = np.zeros(len(first) + len(second), dtype=np.int64), np.full(len(first) + len(second), ord(","), dtype=np.uint8)
    ids[place], ids[other_place] = first, second
    marks[place[last_first]], marks[other_place[last_second]] = ord("|"), ord(";")
    table, lengths = digits
    text, size = table[ids], lengths[ids]
    text[np.arange(len(ids)), size] = marks
    joined = text[np.arange(6) <= size[:, None]].tobytes()
    ends = np.concatenate(([0], np.cumsum(size + 1)))[found.first_limits + found.second_limits].tolist()
    return [joined[a:max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:])]


def encode_both(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """Rows (row, doc_id, first, second): both tokenizers' ids as 16-bit integers.  ``row``
    tells rows of one doc_id apart once the result is written."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair.shared(ranks, model)
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                ids = [tokenizers.encode(text) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([a for a, _ in ids], pa.binary()), pa.array([b for _, b in ids], pa.binary())],
                    ["doc_id", "first", "second"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, first binary, second binary").select(
        F.monotonically_increasing_id().alias("row"), "*")


def _aligned(batches: Iterator[pa.RecordBatch], sizes: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple]:
    """Slices of an ``encode_both`` table with their ids and alignment."""
    for batch in batches:
        for row in range(0, len(batch), 256):
            part = batch.slice(row, 256)
            first, first_limits = _joined(part.column(2))
            second, second_limits = _joined(part.column(3))
            yield part.columns[:2], first, second, align(first, second, first_limits, second_limits, *sizes)


def linked_pairs(tokens: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Rows (pair): every pair of ids that some document links, once."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.int64)
        for _, _, _, found in _aligned(batches, sizes):
            seen = np.union1d(seen, found.pairs)
            if len(seen) > PAIRS_IN_MEMORY:
                yield pa.RecordBatch.from_arrays([pa.array(seen)], ["pair"])
                seen = seen[:0]
        yield pa.RecordBatch.from_arrays([pa.array(seen)], ["pair"])

    return tokens.mapInArrow(find, "pair long").distinct()


def _sum_vectors(vectors: DataFrame, lanes: int) -> DataFrame:
    """Add up the vectors of each lane.  A task holds one sum at a time."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, total = None, None
        for batch in batches:
            for i in range(len(batch)):
                own, counts = batch.column(0)[i].as_py(), np.frombuffer(batch.column(1)[i].as_buffer(), dtype=np.int64)
                if own != lane and total is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([lane]), pa.array([total.tobytes()], pa.large_binary())], ["lane", "counts"])
                    total = None
                lane, total = own, counts.copy() if total is None else total + counts
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([lane]), pa.array([total.tobytes()], pa.large_binary())], ["lane", "counts"])

    dealt = vectors.select(F.pmod("lane", F.lit(lanes)).cast("long").alias("lane"), "counts")
    return dealt.repartition(lanes, "lane").sortWithinPartitions("lane").mapInArrow(add, "lane long, counts binary")


def count_documents(tokens: DataFrame, index: PerfectHash, sizes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each pair of ``index``, the number of documents that link it."""
    spark = tokens.sparkSession
    shared = spark.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = shared.value, np.zeros(len(shared.value.keys), dtype=np.int64)
        for _, _, _, found in _aligned(batches, sizes):
            at = pairs.index(_distinct_pairs(found))
            counts += np.bincount(at[at >= 0], minlength=len(counts))
        lane = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array([lane]), pa.array([counts.tobytes()], pa.large_binary())], ["lane", "counts"])

    vectors = tokens.mapInArrow(count, "lane long, counts binary")
    lanes = max(1, math.isqrt(tokens.rdd.getNumPartitions()))
    summed = _sum_vectors(_sum_vectors(vectors, lanes), 1).first()
    return np.frombuffer(summed["counts"], dtype=np.int64) if summed else np.zeros(len(index.keys), dtype=np.int64)


def weigh_links(tokens: DataFrame, index: PerfectHash, counts: np.ndarray, sizes: tuple[np.ndarray, np.ndarray],
                describe: bool) -> DataFrame:
    """Per document the links whose pair is in ``index``: how many have the highest count
    of their first id (n_best) and the sum of their counts (count_sum).

    With ``describe`` also the numbers of tokens, groups and links, and the groups' text
    as a SHA-256; without it these are 0 and null."""
    best = np.zeros(1 << _ID_BITS, dtype=np.int64)
    np.maximum.at(best, index.keys >> _ID_BITS, counts)
    shared = tokens.sparkSession.sparkContext.broadcast((index, counts, best))
    names = ["row", "doc_id", *MEASURES, "groups_sha256"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count_of, best_of = shared.value
        digits = _decimal_table()
        for keys, first, second, found in _aligned(batches, sizes):
            at = pairs.index(found.pairs)
            weight = np.where(at >= 0, np.append(count_of, 0)[at], 0)
            leads = (at >= 0) & (weight == best_of[found.pairs >> _ID_BITS])
            columns = [np.zeros(len(keys[0]), dtype=np.int64)] * 4
            texts = [None] * len(keys[0])
            if describe:
                columns = [np.diff(found.first_limits), np.diff(found.second_limits),
                           _sums(found.first_closes, found.first_limits), np.diff(found.limits)]
                texts = [hashlib.sha256(t).hexdigest() if t else "" for t in group_texts(first, second, found, digits)]
            columns += [_sums(leads, found.limits), _sums(weight, found.limits)]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns), pa.array(texts, pa.string())], names)

    return tokens.mapInArrow(weigh, ", ".join(f"{n} long" for n in names[:-1]) + ", groups_sha256 string")


def align_tokenizers(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """One row per document with its tokens, groups, links and the links' weights.

    Texts that are null or empty, or whose tokens do not join to a space and the text,
    have zeros and an empty digest.  Repeated rows count as documents of their own.

    The ids of both tokenizers are written to the shared folder once, as all later steps
    read them.  The distinct pairs are bounded by the vocabularies, not by the corpus;
    they go through memory in parts of at most PAIRS_IN_MEMORY, whole first ids each."""
    spark = docs.sparkSession
    path = scratch_path(spark, "token-ids")
    encode_both(docs, ranks, model).write.parquet(path)
    tokens = spark.read.parquet(path)
    tokenizers = TokenizerPair.shared(ranks, model)
    sizes = tokenizers.first_sizes, tokenizers.second_sizes

    pair_path = scratch_path(spark, "token-pairs")
    linked_pairs(tokens, sizes).write.parquet(pair_path)
    pairs = spark.read.parquet(pair_path)
    per_id = pairs.groupBy(F.shiftright("pair", _ID_BITS).alias("id")).count().orderBy("id").toPandas()  # one row per id
    part = np.cumsum(per_id["count"].to_numpy(dtype=np.int64)) // PAIRS_IN_MEMORY
    found = None
    for number in range(int(part.max(initial=0)) + 1):
        ids = per_id["id"][part == number]
        own = pairs.where(F.shiftright("pair", _ID_BITS).between(int(ids.min()), int(ids.max()))) if len(ids) else pairs
        index = PerfectHash(own.toPandas()["pair"].to_numpy(dtype=np.int64))
        counts = count_documents(tokens, index, sizes)
        weighed = weigh_links(tokens, index, counts, sizes, describe=found is None)
        found = weighed if found is None else found.unionByName(weighed)
    if len(per_id) and part.max() > 0:
        found = found.groupBy("row", "doc_id").agg(*[F.sum(m).alias(m) for m in MEASURES],
                                                   F.max("groups_sha256").alias("groups_sha256"))
    return found.drop("row")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens in a byte-level vocabulary of 50,000 and a SentencePiece
    vocabulary of 32,000, aligned."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
