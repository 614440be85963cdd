"""End-to-end tests for the corpus pipeline. All texts, including toxic examples, are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table, rows, get_parquet_mtimes
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, sort_rows, generate_text

EXTRA_COLUMNS = ("score", "row", "overlap", "toxic")


def write_corpus(tables_dir, docs=(), labels=(), benchmark_items=()) -> str:
    extra_ddl = ", ".join(f"{name} string" for name in EXTRA_COLUMNS)
    tables = {
        "documents": make_arrow_table(
            f"{DOCS_SCHEMA}, {extra_ddl}", [(*doc, *EXTRA_COLUMNS) for doc in docs]
        ),
        "labels": make_arrow_table("doc_id long, toxic int", labels),
        "benchmark": make_arrow_table("item_id long, text string", benchmark_items),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, tables_dir / f"{name}.parquet")
    return str(tables_dir)


def test_stages_drop_expected_documents_and_failed_run_resumes(
    spark, tmp_path, output, monkeypatch
):
    clean = [(100 + n, generate_text(100 + n, 120)) for n in range(60)]
    toxic = [
        (200 + n, f"{generate_text(200 + n)} you idiot, you loser") for n in range(20)
    ]
    obfuscated = [(300, f"{generate_text(300)} y0u 1d10t, you l o s e r")]
    duplicates = [(301, clean[0][1]), (302, f"{clean[1][1]} and one more")]
    contaminated = [
        (303, f"{generate_text(303)} {generate_text(7, 12).upper().replace('É', 'é')}.")
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean + toxic]
    docs = EDGE_CASE_DOCS + clean + toxic + obfuscated + duplicates + contaminated
    tables_dir = write_corpus(tmp_path, docs, labels, [(1, generate_text(7, 40))])

    with monkeypatch.context() as patch, pytest.raises(KeyError, match="TOKENIZER_DIR"):
        patch.delenv("TOKENIZER_DIR")
        corpus_pipeline.run(spark, tables_dir, output)
    mtimes_before_resume = get_parquet_mtimes(output)
    pieces_df = corpus_pipeline.run(spark, tables_dir, output)
    assert mtimes_before_resume.items() < get_parquet_mtimes(output).items()

    retained_docs = list(set(EDGE_CASE_DOCS)) + clean
    expected_by_stage = {
        "toxicity": EDGE_CASE_DOCS + clean + duplicates + contaminated,
        "near_duplicates": retained_docs + contaminated,
        "decontamination": retained_docs,
    }
    for stage, expected_docs in expected_by_stage.items():
        assert rows(spark.read.parquet(f"{output}/{stage}")) == sort_rows(
            (*d, *EXTRA_COLUMNS) for d in expected_docs
        )
    assert rows(pieces_df.filter("start = 0"), "doc_id") == sort_rows(
        doc[:1] for doc in retained_docs
    )


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
