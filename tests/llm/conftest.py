"""Small collections of invented documents with planted repeats."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Documents that share passages, lines and whole texts; some are empty, null,
    blank, periodic or long."""
    draw = random.Random(5)

    def word() -> str:
        return "".join(draw.choice("abcdé") for _ in range(draw.randint(1, 6)))

    pool = [" ".join(word() for _ in range(draw.randint(3, 60))) for _ in range(12)]
    made: dict[int, str | None] = {0: "", 1: None, 2: " \n\t ", 5: "no space" * 900}
    for i in range(3, 110):
        parts = [draw.choice(pool) if draw.random() < 0.5 else " ".join(word() for _ in range(draw.randint(0, 30)))
                 for _ in range(draw.randint(0, 6))]
        made[3 * i] = "\n".join(parts)
        if draw.random() < 0.1:
            made[3 * i] = f"{word()} " * draw.randint(5, 90)
        if draw.random() < 0.15:
            made[3 * i] = made[draw.choice(sorted(made))]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    """The documents as a table, with a column that clashes with internal names."""
    path = str(tmp_path_factory.mktemp("documents") / "documents.parquet")
    rows = [(i, text, f"source {i % 3}", i) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, range long").repartition(5).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("doc_id < 0")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
