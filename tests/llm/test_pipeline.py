"""The pipeline from documents to sequences on a small invented corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(n))


SHARED = words(0, 60)
TEXTS = {1: words(1, 300), 2: words(1, 300), 3: f"{words(3, 200)}\n{SHARED}\n{words(4, 50)}", 4: f"{words(5, 200)} {SHARED} {words(6, 50)}",
         5: None, 6: "", 7: words(7, 200).replace(" ", "\n", 3), 8: words(8, 5000)}


def tables(spark, path: str, texts: list[tuple[int, str | None]]) -> str:
    rows = [(i, text, "en", f"source {i % 2}", len(text or "")) for i, text in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, None, None) for i, _ in texts], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_follow_each_other(spark, scratch):
    # Document 7 is stored twice.
    path = tables(spark, scratch, [*TEXTS.items(), (7, TEXTS[7])])
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = f"{scratch}/{len(kept)}"
        stage(spark, docs, path).write.parquet(out)
        docs = spark.read.parquet(out)
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert kept["quality classifier"] == TEXTS
    assert 2 not in kept["line dedup"]
    assert kept["near-duplicate removal"].keys() == {1, 3, 4, 5, 7, 8}
    last = kept["passage dedup"]
    assert SHARED in last[3] and SHARED not in last[4]
    assert all(last[i] == TEXTS[i] for i in (1, 3, 5, 8))

    rows = corpus_pipeline.run(spark, path).collect()
    assert {r.doc_id for r in rows} == {1, 3, 4, 5, 7, 8}


def test_no_documents(spark, scratch):
    assert corpus_pipeline.run(spark, tables(spark, scratch, [])).count() == 0
