"""The whole chain from raw documents to packed sequences on small tables; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline
from scanlake.llm.html_text import extract_text
from scanlake.llm.packing import pack_documents
from scanlake.llm.toxicity import score_toxicity
from scanlake.llm.warc import read_archives, write_archives


@pytest.fixture
def tables(spark, tmp_path):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    rows = [(k, text(60) + (" you utter grobblefink" if k % 5 == 0 else ""), "en") for k in range(400)]
    long = " ".join(f"word{k}" for k in range(3000))
    rows += [(1000, "THE same text twice " + long[:300], "en"), (1001, "the same text twice " + long[:300], "en"), (1002, long, "en"), (1003, long + " end", "en"),
             (1004, None, None), (1005, "", "en"), (None, text(50), "en"), (None, text(50), "en"), (1006, f"{text(30)} password = {'a1b2c3' * 3}", "en")]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(0, 400)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, n_chars int")

    def write(name, docs):
        docs.repartition(3).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        return f"{tmp_path}/{name}"
    return write, docs


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_every_clean_text_is_packed_once(spark, tables, batch_rows):
    write, docs = tables
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = corpus_pipeline.run(spark, write("whole", docs)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    ids = [r.doc_id for r in found if r.piece == 0]
    clean = {k for k in range(400) if k % 5}
    assert clean <= set(ids) and not set(range(0, 400, 5)) & set(ids)
    # one of each group of copies stays, and both texts without an id
    assert {1000, 1001, 1002, 1003, 1004, 1005, 1006} & set(ids) == {1001, 1002, 1005, 1006} and ids.count(None) == 2 and len(ids) == len(clean) + 6


def test_empty_tables(spark, tables, tmp_path):
    import os
    write, docs = tables
    folder = write("empty", docs.limit(0))
    assert corpus_pipeline.run(spark, folder).count() == 0
    none, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    assert score_toxicity(none, labels).count() == 0
    assert pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_text(pages).count() == 0
    write_archives(pages, str(tmp_path / "archives"))
    assert read_archives(spark, str(tmp_path / "archives")).count() == 0
