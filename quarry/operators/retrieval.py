"""Retrieval over a knowledge base of vectors: loading, duplicate detection, a
hashed-term text encoder, exact cosine top-k, and prompt assembly around a
caller-supplied generator.

Exact top-k scores every question against every document, which is the work
the task asks for.  It is done as a blocked matrix product: documents and questions
are dealt into blocks of bounded size, every pair of blocks is one task, and only the k
best documents per question leave it.  No pair ever becomes a row, no task grows
with the data, and the per-question merge sees at most k rows per document block."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.hashing import hash_bucket
from quarry.session import ship_package

DIM = 64
#: Copies of vectors that one task makes for the blocks they are compared with, about.
COPIES_PER_TASK = 1_000_000


def usable_vector_reason(vec: Column, dim: int = DIM) -> Column:
    """null when the vector is usable, else 'null_vector', 'wrong_length' or 'not_finite'."""
    finite = F.forall(vec, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return (F.when(vec.isNull(), F.lit("null_vector"))
             .when(F.size(vec) != dim, F.lit("wrong_length"))
             .when(~finite, F.lit("not_finite")))


def load_vectors(kb: DataFrame, dim: int = DIM) -> tuple[DataFrame, DataFrame]:
    """(usable documents with ``vector``, quarantine of (doc_id, reason))."""
    tagged = kb.withColumn("_reason", usable_vector_reason(F.col("embedded_response_description"), dim))
    good = tagged.where(F.col("_reason").isNull()).select(
        "doc_id", "incident", "incident_response_steps",
        F.col("embedded_response_description").alias("vector"))
    bad = tagged.where(F.col("_reason").isNotNull()).select("doc_id", F.col("_reason").alias("reason"))
    return good, bad


def duplicate_vectors(docs: DataFrame, key: str = "doc_id", vec: str = "vector") -> DataFrame:
    """Documents whose vector equals another document's, entry by entry, with the
    smallest id of the group and its size.  Grouping is an aggregate (combined
    map-side), so one very common vector does not pile up in a single task."""
    groups = (docs.groupBy(vec).agg(F.min(key).alias("group_id"), F.count(F.lit(1)).alias("group_size"))
                  .where(F.col("group_size") > 1))
    return (docs.select(key, vec).join(groups, vec)
                .select(key, "group_id", F.col("group_size").cast("long")))


def hashed_term_vectors(df: DataFrame, keys: list[str], text: str, dim: int = DIM,
                        out: str = "vector") -> DataFrame:
    """Offline text encoder: counts of lower-cased letter/digit runs hashed into
    ``dim`` buckets (md5 of the term, first eight hex digits, modulo dim).
    Lexical, not semantic; case and term order do not matter.

    Terms are exploded and counted per (row, bucket) with ordinary aggregates,
    which stay in generated code; a row without terms keeps a zero vector."""
    terms = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    flat = df.select(*keys, F.explode_outer(terms).alias("_t"))
    counted = (flat.withColumn("_b", hash_bucket(F.col("_t"), dim).cast("int"))
                   .groupBy(*keys, "_b").agg(F.count("_t").alias("_n")))
    per_row = counted.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("_b").isNotNull(), F.struct("_b", "_n")))).alias("_m"))
    vector = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                         lambda b: F.coalesce(F.col("_m")[b], F.lit(0)).cast("float"))
    return per_row.select(*keys, vector.alias(out))


def embed_text(df: DataFrame, keys: list[str], text: str,
               encoder: Callable[[list[str]], list[list[float]]] | None = None,
               dim: int = DIM, out: str = "vector") -> DataFrame:
    """Embed a text column: ``keys``, the vector and ``error``.  With ``encoder`` (a
    function from a batch of texts to a batch of vectors, for example a client of a
    hosted sentence encoder) the calls run inside the tasks on Arrow batches; without
    it the offline hashed-term encoder is used.

    A failed call is repeated on halves of its batch, so a text that can't be embedded
    gets a null vector and the error, and the others their vectors."""
    if encoder is None:
        return hashed_term_vectors(df, keys, text, dim, out).withColumn("error", F.lit(None).cast("string"))
    schema = T.StructType([df.schema[k] for k in keys] + [T.StructField(out, T.ArrayType(T.FloatType())),
                                                          T.StructField("error", T.StringType())])

    def encode(texts: list[str]) -> list[tuple[list[float] | None, str | None]]:
        try:
            return [(np.asarray(v, dtype=np.float32).tolist(), None) for _, v in zip(texts, encoder(texts), strict=True)]
        except Exception as exc:
            if len(texts) == 1:
                return [(None, f"{type(exc).__name__}: {exc}")]
            half = len(texts) // 2
            return encode(texts[:half]) + encode(texts[half:])

    def run(batches):
        for pdf in batches:
            found = encode([t if t is not None else "" for t in pdf[text].tolist()])
            yield pd.DataFrame({**{k: pdf[k] for k in keys}, out: [v for v, _ in found], "error": [e for _, e in found]})

    return df.select(*keys, text).mapInPandas(run, schema)


def _nearest(asked: np.ndarray, docs: np.ndarray, k: int, digits: int | None, width: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``asked`` the positions in ``docs`` of its k highest products, best first and
    ties to the earlier position (-1 where there is none), and these products.

    Products are made ``width`` documents at a time.  Only those that beat a row's k-th best
    so far are put in order, so nearly all of the work is the product itself."""
    best, at = np.full((len(asked), k), -np.inf), np.full((len(asked), k), -1)
    unit = 0.0 if digits is None else 10.0 ** -digits
    for start in range(0, len(docs), width):
        sims = asked @ docs[start:start + width].T
        if start:
            near = sims > best[:, -1:] + 0.4 * unit
        else:
            last = max(0, sims.shape[1] - k)
            near = sims >= np.partition(sims, last, axis=1)[:, last:last + 1] - 1.1 * unit
        row, col = np.nonzero(near)
        if not len(row):
            continue
        found = sims[row, col] if digits is None else np.round(sims[row, col], digits)
        rows = np.concatenate([np.repeat(np.arange(len(asked)), k), row])
        values, places = np.concatenate([best.ravel(), found]), np.concatenate([at.ravel(), col + start])
        order = np.lexsort((places, -values, rows))
        # Every row has its k earlier places at least.
        kept = order[np.searchsorted(rows[order], np.arange(len(asked)))[:, None] + np.arange(k)]
        best, at = values[kept], places[kept]
    return at, best


def _unit_rows(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows scaled to norm 1; zero vectors stay."""
    rows = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1.0)


def cosine_top_k(queries: DataFrame, corpus: DataFrame, k: int = 4, query_key: str = "question_id",
                 query_vec: str = "vector", doc_key: str = "doc_id", doc_vec: str = "vector",
                 query_block: int = 32_768, doc_block: int = 32_768, digits: int | None = None) -> DataFrame:
    """For every query, the k documents of highest cosine similarity (computed
    in double; 0 when a norm is 0), ranked by cosine descending then doc id.  With
    ``digits`` the cosines are rounded before they are ranked.

    Documents and queries are dealt into blocks, and every pair of a document block and a
    query block is a task of its own: it holds about ``doc_block`` documents at most while
    about ``query_block`` queries at most stream past.  Every block needs its own copy of its
    vectors; many copies are made in many tasks, even of a table that is one file.  More
    rows make more tasks, not longer ones."""
    spark, n, asking = queries.sparkSession, corpus.count(), queries.count()
    cores = spark.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(n / doc_block), min(cores, n // 1024))
    slices = max(1, math.ceil(asking / query_block))

    def spread(rows: DataFrame, key: str, vec: str, copies: int) -> DataFrame:
        tasks = math.ceil(copies / COPIES_PER_TASK)
        return rows.select(key, vec).repartition(max(tasks, cores), key) if tasks > 1 else rows

    def dealt(key: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    d = spread(corpus, doc_key, doc_vec, n * slices).select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), dealt(doc_key, blocks).alias("block"),
        F.lit(False).alias("asks"), F.col(doc_key).cast("long").alias("id"), F.col(doc_vec).alias("v"))
    q = spread(queries, query_key, query_vec, asking * blocks).select(
        dealt(query_key, slices).alias("slice"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(True).alias("asks"), F.col(query_key).cast("long").alias("id"), F.col(query_vec).alias("v"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, ids, docs = [], None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = len(table) - np.count_nonzero(table["asks"].to_numpy())  # documents come first
            if held:
                parts.append(table.slice(0, held))
            if held == len(table):
                continue
            if docs is None:
                if not parts:
                    return
                stored = pa.concat_tables(parts).sort_by("id")
                ids, docs, parts = stored["id"].to_numpy(), _unit_rows(stored["v"]), []
            for i in range(held, len(table), 512):
                asked = table.slice(i, 512)
                at, best = _nearest(_unit_rows(asked["v"]), docs, k, digits)
                row, rank = np.nonzero(at >= 0)
                yield pa.RecordBatch.from_arrays(
                    [asked["id"].combine_chunks().take(pa.array(row)), pa.array(ids[at[row, rank]]), pa.array(best[row, rank])],
                    ["qid", "did", "cosine"])

    ship_package(spark)
    cell = F.col("slice") * blocks + F.col("block")
    cells = d.unionByName(q).repartitionById(slices * blocks, cell).sortWithinPartitions("asks").mapInArrow(
        score, "qid long, did long, cosine double")
    w = Window.partitionBy("qid").orderBy(F.col("cosine").desc(), F.col("did").asc())
    ranked = cells.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(F.col("qid").alias(query_key), "rank", F.col("did").alias(doc_key), "cosine")


def lookup_hits(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Incident title and response steps of each hit; hits without a document are skipped."""
    return (hits.join(docs.select("doc_id", "incident", "incident_response_steps"), "doc_id")
                .select("question_id", "rank", "doc_id", "incident", "incident_response_steps"))


def assemble_context(lookups: DataFrame, questions: DataFrame) -> DataFrame:
    """One context text per question: the hits' lines in rank order joined by
    line feeds; '' and 0 hits for a question without hits."""
    line = F.concat(F.lit("For the considered incident "), F.coalesce("incident", F.lit("")),
                    F.lit(" it is recommended to do the following: "),
                    F.coalesce("incident_response_steps", F.lit("")))
    per_q = (lookups.groupBy("question_id")
                    .agg(F.sort_array(F.collect_list(F.struct("rank", line.alias("line")))).alias("_l")))
    out = questions.select("question_id").join(per_q, "question_id", "left")
    lines = F.transform(F.coalesce("_l", F.array().cast("array<struct<rank:int,line:string>>")),
                        lambda s: s["line"])
    return out.select("question_id", F.array_join(lines, "\n").alias("context"),
                      F.size(lines).cast("int").alias("n_hits"))


def build_prompts(questions: DataFrame, contexts: DataFrame) -> DataFrame:
    """Generator prompt per question from its text and context, with its number of hits."""
    text = F.concat(F.lit("Answer this question:\n"), F.coalesce("prompt", F.lit("")),
                    F.lit("\nby analyzing and synthesizing the following information:\n"),
                    F.col("context"),
                    F.lit("\nand justify your choice of recommendation briefly after you give the recommendations."))
    return questions.join(contexts, "question_id").select("question_id", "n_hits", text.alias("prompt_text"))


GENERATION_PARAMS = {"temperature": 0.8, "top_p": 0.9, "top_k": 50, "max_new_tokens": 250,
                     "repetition_penalty": 1.0, "echo": False, "cache": False}


def extractive_generator() -> Callable[[str, dict], str]:
    """Offline stand-in for a language model: recommends the response steps of the
    closest incident in the prompt's context and names it as the justification.
    It reads only the prompt, like a hosted model would.

    Built as a closure so that it travels to the Python workers by value and
    needs no import of this package there."""
    marker = "\nFor the considered incident "
    joiner = " it is recommended to do the following: "
    request = "\nand justify your choice of recommendation"

    def answer(prompt: str, params: dict) -> str:
        _, found, context = prompt.partition(marker)
        if not found:
            return "No documented incident matches this question; no recommendation can be given."
        first = context.rpartition(request)[0].partition(marker)[0]
        title, _, steps = first.partition(joiner)
        return (f"Recommendation: {steps.strip()} Justification: this follows the response to the "
                f"closest documented incident, '{title.strip()}'.")

    return answer


def generate_answers(prompts: DataFrame, generator: Callable[[str, dict], str] | None = None,
                     params: dict | None = None, key: str = "question_id",
                     text: str = "prompt_text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Call ``generator(prompt, params)`` for every prompt inside the tasks
    (Arrow batches through ``mapInPandas``); columns in ``keep`` go along.  A failure marks its own row with
    the error and leaves the others alone; each row records its time taken."""
    gen = generator or extractive_generator()
    settings = {**GENERATION_PARAMS, **(params or {})}

    def run(batches):
        for pdf in batches:
            answers, errors, seconds = [], [], []
            for p in pdf[text].tolist():
                start = time.perf_counter()
                try:
                    answers.append(gen(p if p is not None else "", settings))
                    errors.append(None)
                except Exception as exc:
                    answers.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                seconds.append(time.perf_counter() - start)
            yield pd.DataFrame({**{c: pdf[c] for c in (key, *keep)}, "answer": answers, "error": errors, "seconds": seconds})

    schema = T.StructType([*[prompts.schema[c] for c in (key, *keep)], T.StructField("answer", T.StringType()),
                           T.StructField("error", T.StringType()), T.StructField("seconds", T.DoubleType())])
    return prompts.select(*dict.fromkeys((key, text, *keep))).mapInPandas(run, schema)
