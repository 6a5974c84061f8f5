"""Tests that each corpus pipeline stage consumes the previous stage's output and preserves clean documents."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from deedlake.llm.staging import stage
from deedlake.sources.tables import create_local_dataframe
from tests.llm.corpora import make_documents_df, generate_text


def write_tables(spark, data_dir, rows, labels):
    corpus_df = make_documents_df(spark, rows).withColumns(
        {"source": lit(None).cast("string"), "n_chars": length("text")}
    )
    corpus_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return corpus_df


@pytest.fixture
def stored(monkeypatch):
    """Capture each pipeline stage's materialized output, keyed by stage name."""
    stage_outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda df, name: stage_outputs.setdefault(name, stage(df, name)),
    )
    return stage_outputs


def test_pipeline_applies_every_stage_and_keeps_edge_case_rows(spark, tmp_path, stored):
    rng = random.Random(15)
    passage = generate_text(rng, 55)
    # The insult and the credential are synthetic test data.
    toxic_docs = {
        doc_id: f"{generate_text(rng, 20)} grubwit {generate_text(rng, 20)}"
        for doc_id in range(30)
    }
    clean_docs = {doc_id: generate_text(rng, 80) for doc_id in range(30, 200)}
    clean_docs |= {
        200: f"{generate_text(rng, 90)} {passage}",
        201: None,
        202: generate_text(rng, 30_000),
        None: "no id",
    }
    duplicate_docs = {
        300: clean_docs[30],
        301: clean_docs[31].replace(" ", "\n"),
        302: "",
    }
    dirty_docs = {
        400: f"{passage} {'and so on ' * 9}",
        401: passage,
        402: "the password: Tr7kq2Zp9",
    }
    rows = [
        *(toxic_docs | clean_docs | duplicate_docs | dirty_docs).items(),
        (40, clean_docs[40]),
    ]
    corpus_df = write_tables(
        spark, tmp_path, rows, [(doc_id, int(doc_id < 30)) for doc_id in range(5, 150)]
    )

    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()

    deduplicated_docs = {400: "and so on " * 9, 402: dirty_docs[402]}
    expected = [
        clean_docs | duplicate_docs | dirty_docs,
        clean_docs | dirty_docs,
        clean_docs | deduplicated_docs,
        clean_docs | deduplicated_docs | {402: "the password: <SECRET>"},
    ]
    for (name, _), texts in zip(corpus_pipeline.STAGES[:-1], expected, strict=True):
        stage_rows = stored[name].collect()
        assert {row.doc_id: row.text for row in stage_rows} == texts
        assert len(stage_rows) == len(texts) + (name == "toxicity")
        assert stored[name].dtypes == corpus_df.dtypes
        assert all((row.n_chars or 0) == len(row.text or "") for row in stage_rows)
        assert {(row.n_words, row.others) for row in stage_rows} == {("extra", "extra")}
    assert {chunk.doc_id for chunk in chunks} == set(expected[-1])


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
