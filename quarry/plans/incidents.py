"""Incident question answering: knowledge-base loading, nearest incidents,
context, prompts and generated recommendations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import retrieval as rt
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

TOP_K = 4


def _kb(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kb_incidents")


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kb_questions")


def kb_vector_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Knowledge-base documents with a usable 64-entry finite vector."""
    return rt.load_vectors(_kb(spark, data_dir))[0]


def kb_vector_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Knowledge-base documents left out, with the reason."""
    return rt.load_vectors(_kb(spark, data_dir))[1]


def kb_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sharing an identical vector with at least one other."""
    return rt.duplicate_vectors(kb_vector_load(spark, data_dir))


def text_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term-count vectors of questions and of incident texts."""
    q = _questions(spark, data_dir).select(F.lit("question").alias("source"),
                                            F.col("question_id").alias("id"), F.col("prompt").alias("text"))
    d = _kb(spark, data_dir).select(
        F.lit("incident").alias("source"), F.col("doc_id").alias("id"),
        F.concat(F.coalesce("incident", F.lit("")), F.lit(" "),
                 F.coalesce("incident_response_steps", F.lit(""))).alias("text"))
    return rt.hashed_term_vectors(q.unionByName(d), ["source", "id"], "text")


def usable_questions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(questions with a usable embedding as ``vector``, the others with a reason)."""
    q = _questions(spark, data_dir).withColumn("_reason", rt.usable_vector_reason(F.col("prompt_embedding")))
    good = q.where(F.col("_reason").isNull()).select("question_id", F.col("prompt_embedding").alias("vector"))
    bad = q.where(F.col("_reason").isNotNull()).select("question_id", F.col("_reason").alias("reason"))
    return good, bad


def incident_question_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions that get no retrieval because their embedding is unusable."""
    return usable_questions(spark, data_dir)[1]


def incident_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four nearest documents of every question by cosine similarity."""
    good, _ = usable_questions(spark, data_dir)
    return rt.cosine_top_k(good, kb_vector_load(spark, data_dir), TOP_K)


def incident_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and response steps of each retrieved document."""
    return rt.lookup_hits(incident_top_k(spark, data_dir), _kb(spark, data_dir))


def incident_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's retrieved incidents as one context text in rank order."""
    return rt.assemble_context(incident_lookup(spark, data_dir), _questions(spark, data_dir))


def incident_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generator prompt of each question."""
    return rt.build_prompts(_questions(spark, data_dir), incident_context(spark, data_dir)).drop("n_hits")


def incident_answers(spark: SparkSession, data_dir: str,
                     generator: Callable[[str, dict], str] | None = None) -> DataFrame:
    """A recommendation per prompt from the generator (offline stand-in by default)."""
    return rt.generate_answers(incident_prompts(spark, data_dir), generator)


def incident_texts(kb: DataFrame) -> DataFrame:
    """Title and response steps of every incident as one text."""
    return kb.select("doc_id", F.concat(F.coalesce("incident", F.lit("")), F.lit(" "),
                                        F.coalesce("incident_response_steps", F.lit(""))).alias("text"))


def search_texts(questions: DataFrame, kb: DataFrame, k: int = TOP_K,
                 encoder: Callable[[list[str]], list[list[float]]] | None = None) -> DataFrame:
    """The k closest incidents of every question (question_id, prompt), from texts alone.

    Questions and incidents are embedded by ``encoder``, or by the offline hashed-term
    encoder without one.  A question that can't be embedded, or has a zero vector, gives
    one row of rank 0 with an error and touches no other.  Cosines are rounded to 9
    places; equal ones rank by doc_id."""
    docs = cut_lineage(rt.embed_text(incident_texts(kb), ["doc_id"], "text", encoder)).where(F.col("error").isNull())
    asked = cut_lineage(rt.embed_text(questions, ["question_id"], "prompt", encoder))
    usable = F.col("error").isNull() & F.exists("vector", lambda x: x != 0)
    hits = rt.cosine_top_k(asked.where(usable), docs, k, digits=9).withColumn("error", F.lit(None).cast("string"))
    failed = asked.where(~F.coalesce(usable, F.lit(False))).select(
        "question_id", F.lit(0).alias("rank"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("double").alias("cosine"),
        F.lit("embedding failed").alias("error"))
    return hits.unionByName(failed)


def incident_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four closest incidents of every question by its text, with encoder errors."""
    return search_texts(_questions(spark, data_dir), _kb(spark, data_dir))


def answer_questions(questions: DataFrame, kb: DataFrame, k: int = TOP_K,
                     generator: Callable[[str, dict], str] | None = None,
                     encoder: Callable[[list[str]], list[list[float]]] | None = None,
                     encode_text: bool = True) -> DataFrame:
    """Embed, retrieve the k nearest incidents, build context and prompt, generate.

    Questions and incidents are embedded by ``encoder``, or by the offline hashed-term
    encoder without one.  A question that can't be embedded gets the encoder's error in
    place of an answer; such an incident isn't retrieved.  With ``encode_text=False`` the
    stored vectors are used, and questions without a usable one have no hits."""
    if encode_text:
        # Written once, as calls to an encoder are slow and may differ the next time.
        docs = cut_lineage(rt.embed_text(incident_texts(kb), ["doc_id"], "text", encoder)).where(F.col("error").isNull())
        vectors = cut_lineage(rt.embed_text(questions, ["question_id"], "prompt", encoder))
    else:
        docs = rt.load_vectors(kb)[0]
        vectors = (questions.where(rt.usable_vector_reason(F.col("prompt_embedding")).isNull())
                            .select("question_id", F.col("prompt_embedding").alias("vector"), F.lit(None).cast("string").alias("error")))
    failed = vectors.where(F.col("error").isNotNull()).select("question_id", "error")
    asked = questions.join(failed, "question_id", "left_anti")
    hits = rt.cosine_top_k(vectors.where(F.col("error").isNull()), docs, k)
    prompts = rt.build_prompts(asked, rt.assemble_context(rt.lookup_hits(hits, kb), asked))
    answers = rt.generate_answers(prompts, generator, keep=("n_hits", "prompt_text"))
    return answers.unionByName(failed.withColumn("n_hits", F.lit(0)), allowMissingColumns=True).select(
        "question_id", "n_hits", "prompt_text", "answer", "error", "seconds")


def incident_answering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every question from the knowledge base end to end."""
    return answer_questions(_questions(spark, data_dir), _kb(spark, data_dir))
