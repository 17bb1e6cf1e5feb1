"""Retrieval jobs against brute-force reference SQL, plus worked examples."""

from __future__ import annotations

import re

import numpy as np
import pytest

from quarry.operators import retrieval as rt
from quarry.plans import incidents as plans

from .conftest import SF_MID

CASES = [
    ("kb_vector_load", ["doc_id"]),
    ("kb_duplicate_vectors", ["doc_id"]),
    ("text_embedding", ["source", "id"]),
    ("incident_top_k", ["question_id", "rank"]),
    ("incident_lookup", ["question_id", "rank"]),
    ("incident_context", ["question_id"]),
    ("incident_prompts", ["question_id"]),
    ("incident_text_search", ["question_id", "rank"]),
]


def test_top_k_worked_example_and_small_blocks(spark):
    q = spark.createDataFrame([(1, [1.0, 0.0])], "question_id long, vector array<float>")
    docs = spark.createDataFrame([(1, [2.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0]),
                                  (5, [-1.0, 0.0])], "doc_id long, vector array<float>")
    rows = rt.cosine_top_k(q, docs, 4, doc_block=2, query_block=1).orderBy("rank").collect()
    assert [r["doc_id"] for r in rows] == [1, 2, 3, 4]
    assert [round(r["cosine"], 6) for r in rows] == [1.0, 0.707107, 0.0, 0.0]
    many = rt.cosine_top_k(q, docs, 10).collect()
    assert len(many) == 5


def test_more_questions_make_more_tasks_not_longer_ones(spark, capsys):
    docs = spark.range(40).selectExpr("id as doc_id", "array(cast(id as float), 1f) as vector")
    tasks = []
    for n in (10, 30):
        asked = spark.range(n).selectExpr("id as question_id", "array(cast(id as float), 1f) as vector")
        found = rt.cosine_top_k(asked, docs, 2, doc_block=20, query_block=10)
        found.explain()
        tasks.append(int(re.search(r", (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)[1]))
        assert found.count() == 2 * n
    assert tasks == [2, 6]


def test_copies_for_many_blocks_are_made_in_many_tasks(spark, capsys, monkeypatch):
    monkeypatch.setattr(rt, "COPIES_PER_TASK", 10)
    docs, asked = [spark.range(n).selectExpr(f"id as {key}", "array(cast(id as float), 1f) as vector").coalesce(1)
                   for n, key in ((40, "doc_id"), (30, "question_id"))]
    found = rt.cosine_top_k(asked, docs, 2, doc_block=20, query_block=10)
    found.explain()
    # Six pairs of blocks; 40 documents for three blocks each and 30 questions for two.
    assert re.findall(r", (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out) == ["6", "12", "6"]
    assert found.count() == 60


def test_top_k_over_many_blocks_equals_one_product(spark):
    draw = np.random.default_rng(2)
    docs, asked = draw.integers(-3, 4, (700, 6)).astype(float), draw.integers(-3, 4, (90, 6)).astype(float)
    frames = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], f"{key} long, vector array<float>").repartition(5)
              for x, key in ((docs, "doc_id"), (asked, "question_id"))]
    norms = np.outer(np.linalg.norm(asked, axis=1), np.linalg.norm(docs, axis=1))
    sims = np.round(np.where(norms > 0, asked @ docs.T / np.where(norms > 0, norms, 1), 0), 9)
    want = {(q, r + 1): (d, sims[q, d]) for q in range(90) for r, d in enumerate(np.lexsort((np.arange(700), -sims[q]))[:5])}
    got = rt.cosine_top_k(frames[1], frames[0], 5, doc_block=64, query_block=7, digits=9).collect()
    assert {(r["question_id"], r["rank"]): (r["doc_id"], r["cosine"]) for r in got} == want
    assert rt.cosine_top_k(frames[1], frames[0].limit(0), 5).count() == rt.cosine_top_k(frames[1].limit(0), frames[0], 5).count() == 0


def test_text_search_reports_what_an_encoder_refuses(spark):
    # Made-up questions; the encoder refuses one text and counts a word in the others.
    questions = spark.createDataFrame([(1, "disk"), (2, "refused"), (3, "DISK  disk"), (4, None)], "question_id long, prompt string")
    kb = spark.createDataFrame([(7, "login", None), (8, "disk", "restart")], "doc_id long, incident string, incident_response_steps string")

    def encoder(texts):
        if "refused" in texts:
            raise ValueError("text refused")
        return [[float(t.lower().count("disk")), float("login" in t)] for t in texts]

    rows = {(r["question_id"], r["rank"]): (r["doc_id"], r["error"]) for r in plans.search_texts(questions, kb, 1, encoder).collect()}
    assert rows == {(1, 1): (8, None), (3, 1): (8, None), (2, 0): (None, "embedding failed"), (4, 0): (None, "embedding failed")}


def test_generator_failure_marks_its_row_only(spark):
    prompts = spark.createDataFrame([(1, "ok"), (2, "boom"), (3, "ok too")], "question_id long, prompt_text string")

    def flaky(prompt, params):   # a made-up generator for the test
        if prompt == "boom":
            raise RuntimeError("model unavailable")
        return prompt.upper() + f" t={params['temperature']}"

    out = {r["question_id"]: r for r in rt.generate_answers(prompts, flaky).collect()}
    assert out[1]["answer"] == "OK t=0.8" and out[1]["error"] is None
    assert out[2]["answer"] is None and "model unavailable" in out[2]["error"]
    assert out[3]["answer"] == "OK TOO t=0.8"


def test_answering_end_to_end(spark):
    out = plans.incident_answering(spark, SF_MID)
    rows = out.collect()
    assert len(rows) > 0 and all(r["error"] is None for r in rows)
    assert all(r["answer"].startswith("Recommendation:") for r in rows if r["n_hits"] > 0)


def test_answering_with_text_encoder(spark):
    from quarry.sources.tables import read_table
    q = read_table(spark, SF_MID, "kb_questions")
    kb = read_table(spark, SF_MID, "kb_incidents")
    out = plans.answer_questions(q, kb, k=2, encode_text=True)
    rows = out.collect()
    assert len(rows) == q.count()
    assert all(r["n_hits"] <= 2 for r in rows)
    # Every question with at least one term retrieves something lexical.
    assert sum(1 for r in rows if r["n_hits"] == 2) > 0


def test_questions_without_stored_vectors_and_failing_texts(spark):
    # Made-up questions and incidents; the encoder counts two words and refuses one text.
    questions = spark.createDataFrame([(1, "disk full", None), (2, "refused", None), (3, "login fails", None)],
                                      "question_id long, prompt string, prompt_embedding array<float>")
    kb = spark.createDataFrame([(1, "disk", "Free space.\nThen restart the disk service.", None), (2, "login", "Reset the login.", None)],
                               "doc_id long, incident string, incident_response_steps string, embedded_response_description array<float>")

    def encoder(texts):
        if "refused" in texts:
            raise ValueError("text refused")
        return [[t.count("disk"), t.count("login")] for t in texts]

    out = {r["question_id"]: r for r in plans.answer_questions(questions.coalesce(1), kb, k=1, encoder=encoder).collect()}
    assert out[1]["n_hits"] == out[3]["n_hits"] == 1 and out[1]["error"] is None
    assert "Free space.\nThen restart the disk service. Justification" in out[1]["answer"]
    assert "Reset the login." in out[3]["answer"]
    assert out[2]["answer"] is None and out[2]["n_hits"] == 0 and "text refused" in out[2]["error"]
    offline = plans.answer_questions(questions, kb, k=1).collect()
    assert len(offline) == 3 and all(r["n_hits"] == 1 for r in offline)


def test_stand_in_answer_is_whole(spark):
    steps = " ".join(f"step{i}" for i in range(600))
    prompt = ("Answer this question:\nq\nby analyzing and synthesizing the following information:\n"
              f"For the considered incident a it is recommended to do the following: {steps}\n"
              "For the considered incident b it is recommended to do the following: other\n"
              "and justify your choice of recommendation briefly after you give the recommendations.")
    answer = rt.extractive_generator()(prompt, rt.GENERATION_PARAMS)
    assert "step599 Justification" in answer and "other" not in answer
