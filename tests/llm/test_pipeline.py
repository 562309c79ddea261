"""Tests for the five pipeline stages on a small synthetic corpus with injected defects."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.plain import generate_text
from tests.llm.tables import in_order, table
from tests.support.compare import assert_same_rows

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(100, 51)
QUESTION = generate_text(101, 15)
TEXTS = {
    1: generate_text(1, 2_000),
    2: generate_text(2, 20),
    3: None,
    4: generate_text(4, 200),
    5: generate_text(4, 200),
    6: generate_text(4, 195),
    7: f"{generate_text(7, 80)}1{PASSAGE}2{generate_text(70, 80)}",
    8: f"{generate_text(8, 80)}3{PASSAGE}",
    9: f"{generate_text(9, 80)} {QUESTION}",
    10: PASSAGE,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "xx", None, len(text or "")) for doc_id, text in TEXTS.items()
    ]
    table(spark, rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    benchmark_df = table(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder, monkeypatch):
    stage_dfs = []
    original_stage = corpus_pipeline.stage
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda df: stage_dfs.append(original_stage(df)) or stage_dfs[-1],
    )

    packed_df = corpus_pipeline.run(spark, folder)

    results = list(map(in_order, stage_dfs))
    assert [sorted({row["doc_id"] for row in rows}) for rows in results] == [
        [1, 4, 5, 6, 7, 8, 9, 10],
        [1, 4, 7, 8, 9, 10],
        [1, 4, 7, 8, 9],
        [1, 4, 7, 8],
        [1, 4, 7, 8],
    ]
    assert all(df.dtypes == table(spark, [], COLUMNS).dtypes for df in stage_dfs[:-1])
    expected_texts = [TEXTS[doc_id].replace(PASSAGE, "") for doc_id in (1, 4, 7, 8)]
    assert [(row["text"], row["n_chars"]) for row in results[-2]] == [
        (t, len(t)) for t in expected_texts
    ]
    assert packed_df.agg(F.max(col("offset") + col("length"))).first()[0] == 1_024


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [(None, generate_text(1, 50), None, None, None)]
    rows += [(2, "", "", "", 0), (3, None, "x", "y", 1)]
    conflicting_columns = [
        "document",
        "kept",
        "key",
        "id",
        "row",
        "kept_text",
        "contaminated",
        "offset",
    ]
    return table(spark, [rows[0], *rows], COLUMNS).withColumns(
        dict.fromkeys(conflicting_columns, lit("x"))
    )


@pytest.fixture(scope="module")
def odd_results(spark, folder, odd_rows) -> dict:
    def run_stage(apply_stage) -> list:
        input_dfs = odd_rows, odd_rows.limit(0)
        return [apply_stage(spark, df, folder).toArrow() for df in input_dfs]

    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(run_stage, apply_stage)
            for name, apply_stage in corpus_pipeline.STAGES
        }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [0, 1]),
        ("near_dedup", [0, 2, 3]),
        ("suffix_array_dedup", [2, 3]),
        ("decontamination", [0, 1, 2, 3]),
    ],
)
def test_stages_pass_through_edge_case_rows_and_conflicting_columns(
    odd_rows, odd_results, name, kept
):
    result, empty_result = odd_results[name].result()

    assert_same_rows(result, odd_rows.toArrow().take(kept))
    assert result.column_names == empty_result.column_names == odd_rows.columns
    assert empty_result.num_rows == 0


def test_packing_emits_one_chunk_per_edge_case_row(odd_results):
    result, empty_result = odd_results["best_fit_packing"].result()

    assert_same_rows(
        result.select(["doc_id", "piece"]), [(None, 0), (None, 0), (2, 0), (3, 0)]
    )
    assert empty_result.num_rows == 0
