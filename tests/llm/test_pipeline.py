"""The pipeline from raw documents to a mix, on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, source string, n_chars long, kept string"
LABELS = "doc_id long, quality int, toxic int"
ITEMS = "item_id string, text string"


def write(spark, folder: str, documents: list, labels: list, items: list) -> str:
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, LABELS), ("benchmark", items, ITEMS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def made_up():
    """Clean texts, and one of each kind that a stage has to deal with."""
    rng = random.Random(7)

    def text(n: int) -> str:
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    texts = {i: text(60) for i in range(40)}
    shared, exam = text(30), text(12)
    texts[50] = f"{text(40)}\n{shared}\n{text(20)}"
    texts[51] = f"{text(40)}\n\n{shared}\n{text(20)}"
    texts[52] = texts[3] + " end"
    texts[53] = f"{text(40)} {exam} {text(20)}"
    texts |= {54: None, 55: "", 56: "same " * 200}
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, len(t or ""), "clash") for i, t in texts.items()]
    return texts, [*rows, rows[5]], [("q1", exam), (None, None)], shared


def test_each_stage_acts_on_what_is_left(spark, scratch, made_up):
    texts, rows, items, shared = made_up
    folder = write(spark, scratch, rows, [], items)
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == set(range(40)) | {50, 51}
    assert all(found[i].text == texts[i] for i in [*range(40), 50])
    assert found[51].text == texts[51].replace(f"{shared}\n", "")
    assert all(0 <= r.taken <= 2 * r["size"] for r in found.values())
    assert sum(r.taken for r in found.values()) == pytest.approx(1.5 * sum(r["size"] for r in found.values()), abs=300)


def test_stages_keep_the_columns_of_documents(spark, scratch, made_up):
    _, rows, items, _ = made_up
    folder = write(spark, scratch, rows, [], items)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema.simpleString() == docs.schema.simpleString()


def test_empty_tables_give_an_empty_mix(spark, scratch):
    assert corpus_pipeline.run(spark, write(spark, scratch, [], [], [])).count() == 0
