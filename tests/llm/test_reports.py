"""Integration tests for the reports and the corpus pipeline on the sample tables."""

from collections import Counter

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from quoteloom.llm import reports
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS
from tests.support import assert_tables_equal, parametrize_datasets, sql_for


def read(data_dir, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@parametrize_datasets(["sample"], reports.exact_duplicates, reports.archived_pages)
def test_report_matches_reference_sql(plan, data_dir, result):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_tables_equal(result, pa.table(conn.sql(sql_for(plan))))


@parametrize_datasets(["sample"], reports.quality_scores, reports.toxicity_scores)
def test_held_out_accuracy_meets_threshold(plan, data_dir, result):
    label_col, min_accuracy = (
        ("quality", 0.97) if plan is reports.quality_scores else ("toxic", 0.92)
    )
    held_out = result.to_pandas().merge(read(data_dir, "labels")).query("held_out")
    assert result.num_rows == len(read(data_dir, "documents"))
    assert (held_out.predicted == held_out[label_col]).mean() >= min_accuracy


@parametrize_datasets(["sample"], reports.quality_scores, reports.toxicity_scores)
def test_scores_are_independent_of_held_out_labels_language_and_source(
    plan, spark, data_dir, result, tmp_path
):
    scores = result.to_pandas()
    labels = read(data_dir, "labels")
    labels.loc[
        labels.doc_id.isin(scores.doc_id[scores.held_out]), ["quality", "toxic"]
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    read(data_dir, "documents").assign(lang="", source="").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert_tables_equal(plan(spark, str(tmp_path)).toArrow(), result)


@parametrize_datasets(
    ["sample"],
    reports.embedding_groups,
    reports.repeated_passages,
    reports.simhash_groups,
    reports.source_mix,
    reports.token_round_trip,
)
def test_report_has_one_non_null_row_per_id(data_dir, result):
    id_col = result.column_names[0]
    ids = read(data_dir, "documents" if id_col == "doc_id" else "embeddings")[id_col]
    assert sorted(result.drop_null()[id_col].to_pylist()) == sorted(ids)


@parametrize_datasets(["sample"], reports.packed_sequences)
def test_all_tokens_are_packed(data_dir, result, tokenizer):
    token_count = sum(
        len(tokenizer.encode(text)) + 1 for text in read(data_dir, "documents").text
    )
    assert sum(result["n_tokens"].to_pylist()) == token_count


def test_pipeline_applies_every_stage(spark, sample_dir, tokenizer, tmp_path):
    sample_docs = read(sample_dir, "documents")
    labels = read(sample_dir, "labels")
    high_quality, low_quality = (
        sample_docs[sample_docs.doc_id.isin(labels.doc_id[labels.quality == k])]
        for k in (1, 0)
    )
    long_text = "\n".join(high_quality.text[high_quality.lang == "en"])
    injected_texts = {
        5_000: long_text,
        5_001: f"{long_text} One more line.",
        5_002: long_text.encode().lower().decode(),
        None: high_quality.text.iloc[0] + ".",
    }
    extra_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [
            *injected_texts.items(),
            *enumerate(EDGE_CASE_TEXTS, 6_000),
        ]
    ]
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    docs = pa.Table.from_pylist(sample_docs.to_dict("records") + extra_rows * 2, schema)
    for name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.repeat(name, len(docs)))
    pq.write_table(docs, tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")

    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    *text_stages, tokenized = (
        pq.read_table(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    )
    assert all(stage.column_names == docs.column_names for stage in text_stages)
    accepted, exact_deduped, near_deduped, mixed = (
        Counter(stage["doc_id"].to_pylist()) for stage in text_stages
    )
    assert (
        high_quality.doc_id.isin(accepted).mean() > 0.99
        and low_quality.doc_id.isin(accepted).mean() < 0.05
    )
    assert len(text_stages[1]) == len(
        {(t or "").encode().lower() for t in text_stages[0]["text"].to_pylist()}
    )
    assert [
        [stage[doc_id] for doc_id in injected_texts][:3]
        for stage in (accepted, exact_deduped, near_deduped)
    ] == [
        [2, 2, 2],
        [0, 1, 1],
        [0, 1, 0],
    ]
    assert mixed.keys() < near_deduped.keys() and set(mixed.values()) == {1, 2}
    expected = (
        tuple(tokenizer.encode(text or ""))
        for text in text_stages[3]["text"].to_pylist()
    )
    assert Counter(map(tuple, tokenized["token_ids"].to_pylist())) == Counter(expected)


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
