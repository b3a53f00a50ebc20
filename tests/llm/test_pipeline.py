"""Test the corpus pipeline on synthetic cases, stage by stage and end to end."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from marginloom.llm import plans
from marginloom.sources.parquet import read_table, write_table
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    mutate_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
SHARED_PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 100 + doc_id) for doc_id in range(120)}
# Synthetic texts, deliberately degraded for the test.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 150).upper().replace(" ", "!! ")
    for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[5], 301: mutate_text(CLEAN_DOCS[100], 1, 1)}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{generate_text(doc_id, 100)}{doc_id}{SHARED_PASSAGE}"
    for doc_id in (400, 401)
}


def create_documents_df(spark, rows):
    sources = ["web", "web", "books", None]
    document_rows = [
        (doc_id, text, None, sources[i % 4], text and len(text) or None)
        for i, (doc_id, text) in enumerate(rows)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, *document_rows)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = create_documents_df(
        spark,
        (CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS).items(),
    )
    write_table(with_conflicting_columns(docs, "score", "size"), data_dir, "documents")
    write_table(
        create_df(
            spark,
            LABELS_SCHEMA,
            *[
                (doc_id, int(doc_id in CLEAN_DOCS), 0)
                for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
            ],
        ),
        data_dir,
        "labels",
    )
    return data_dir


def test_each_stage_processes_previous_stage_output(spark, tables, tmp_path):
    docs = read_table(spark, tables, "documents")
    outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, docs, tables), str(tmp_path), name)
        assert docs.dtypes == create_df(spark, DOCUMENTS_SCHEMA).dtypes
        outputs.append(docs.collect())
    filtered, deduplicated, trimmed, mixed = outputs

    assert {row.doc_id for row in filtered} == {
        *CLEAN_DOCS,
        *DUPLICATE_DOCS,
        *SHARED_PASSAGE_DOCS,
    }
    assert {row.doc_id for row in deduplicated} == {*CLEAN_DOCS, *SHARED_PASSAGE_DOCS}
    expected_texts = (
        CLEAN_DOCS
        | SHARED_PASSAGE_DOCS
        | {401: SHARED_PASSAGE_DOCS[401].removesuffix(SHARED_PASSAGE)}
    )
    assert {row.doc_id: (row.text, row.n_chars) for row in trimmed} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }

    def count_words(rows):
        return sum(len(brute_force.split_words(row.text)) for row in rows)

    assert count_words(mixed) == pytest.approx(1.5 * count_words(trimmed), rel=0.01)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2

    encoding = brute_force.load_tiktoken_encoding(
        plans.resolve_vocabulary_path(plans.RANKS_FILE)
    )
    expected = [(row.doc_id, encoding.encode_ordinary(row.text)) for row in mixed]
    assert_same_rows(
        corpus_pipeline.run(spark, tables).select("doc_id", "token_ids"), expected
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_without_adding_doc_ids(spark, tables, stage):
    docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()),
        "score",
        "component_id",
        "repeated_spans",
        "copies",
        "token_ids",
    )
    output_ids = {row.doc_id for row in stage(spark, docs, tables).collect()}
    assert output_ids <= {doc_id for doc_id, _ in make_edge_case_rows()}


def test_quality_filter_keeps_all_documents_when_labels_are_empty(spark, tmp_path):
    write_table(create_df(spark, LABELS_SCHEMA), str(tmp_path), "labels")
    docs = create_documents_df(spark, [*DUPLICATE_DOCS.items(), (1, None)])
    assert_same_rows(
        corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)), docs
    )


def test_pipeline_resumes_after_failure_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch, capsys
):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    started_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            condition = (
                "boolean(raise_error('stopped'))"
                if started_stages == [1, 2]
                else f"doc_id != {doc_id}"
            )
            return docs.where(condition)

        return f"without_{doc_id}", stage

    def run_and_get_row_counts():
        corpus_pipeline.main([input_dir, output_dir])
        return [int(line.split()[1]) for line in capsys.readouterr().out.splitlines()]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(1), make_drop_stage(2)]
    )
    write_table(create_df(spark, LABELS_SCHEMA), input_dir, "labels")
    write_table(spark.range(5).toDF("doc_id"), input_dir, "documents")
    with pytest.raises(Exception, match="stopped"):
        run_and_get_row_counts()
    assert run_and_get_row_counts() == run_and_get_row_counts() == [
        4,
        3,
    ] and started_stages == [1, 2, 2]

    write_table(spark.range(9).toDF("doc_id"), input_dir, "documents")
    assert run_and_get_row_counts() == [8, 7] and started_stages == [1, 2, 2, 1, 2]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_table(create_df(spark, DOCUMENTS_SCHEMA), str(tmp_path), "documents")
    write_table(create_df(spark, LABELS_SCHEMA), str(tmp_path), "labels")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
