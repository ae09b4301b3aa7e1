"""End-to-end tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

import random

import pytest

import corpus_pipeline
from bagframe.sources.tables import create_local_dataframe
from tests.llm.corpora import generate_text

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        create_local_dataframe(spark, tables.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(15)
    paragraph, essay, question = (
        generate_text(rng, n_words, 300) for n_words in (30, 200, 15)
    )
    texts = {
        doc_id: generate_text(rng, 40, 300) + " grob" * (doc_id % 4 == 0)
        for doc_id in range(200)
    }
    texts |= {
        201: f"{paragraph}\nfirst",
        202: f"second\n{paragraph}",
        203: paragraph,
        205: essay,
        206: f"{essay} more",
    }
    texts |= {207: f"quiz: {question}", 209: None, 210: "", None: "no id"}
    documents = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)]
    documents.append(documents[1])
    data_dir = write_tables(
        spark, tmp_path, documents=documents, labels=labels, benchmark=[(1, question)]
    )

    sequences = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    remaining_ids = set(texts)
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [set(range(0, 200, 4)), {203}, {206}, {207}]
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        remaining_ids -= removed_ids
        assert (
            stage_df.dtypes
            == create_local_dataframe(spark, [], SCHEMAS["documents"]).dtypes
        )
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids
    assert stage_df.count() == len(remaining_ids)
    assert stage_df.filter("doc_id = 202").first() == (202, "second", None, "web", 6)
    assert {row.doc_id for row in sequences.collect()} == remaining_ids


@pytest.mark.parametrize("documents", [[], [(None,) * 5]])
def test_empty_and_all_null_inputs_pass_through(spark, tmp_path, documents):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=documents)
    ).count() == len(documents)
