"""Tests for the corpus jobs on sample data and for edge-case handling across all operators."""

from __future__ import annotations

import html
import os
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit, when
from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.plain import generate_text
from tests.llm.tables import table
from tests.support import datasets
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.test_recovery import lose_executor_data
from viewmill.llm import frames, jobs, plain_sql, warc_records
from viewmill.llm.archive_reader import locate_records, read_records
from viewmill.llm.archive_writer import write_archives
from viewmill.llm.decontamination import find_contamination
from viewmill.llm.language import identify_language, learn_dictionaries
from viewmill.llm.licenses import scan_licenses
from viewmill.llm.main_text import extract_main_text
from viewmill.llm.near_duplicates import near_duplicate_groups
from viewmill.llm.packing import pack_chunks
from viewmill.llm.quality import judge_quality
from viewmill.llm.repeats import remove_repeats
from viewmill.llm.url_filter import filter_urls
from viewmill.operators.joins import HotKeys
from viewmill.workspace import materialize, create_scratch_folder

COLUMNS = "doc_id long, page_id long, text string, lang string, url string, html string"
CONFLICTING_COLUMNS = """_ _found _row_hash key row found salt content copies node piece start host rule kept
    KEPT_TEXT removed_spans hit_spans item_ids n_words n_template_words language license payload
    original offset a.b""".split()


def archived(rows):
    packages_df = write_archives(rows, create_scratch_folder(rows.sparkSession).uri)
    return read_records(locate_records(packages_df)).select(
        "page_id", "record_type", "payload"
    )


OPERATORS = {
    "main text": extract_main_text,
    "urls": lambda rows: filter_urls(rows, jobs.SITE_RULES),
    "licences": scan_licenses,
    "repeats": remove_repeats,
    "contamination": lambda rows: find_contamination(rows, rows, item_id="doc_id"),
    "archives": archived,
    "languages": lambda rows: identify_language(rows, learn_dictionaries(rows)),
    "near copies": near_duplicate_groups,
    "packing": lambda rows: pack_chunks(jobs.document_pieces(rows)),
    "quality": judge_quality,
}


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[dict]:
    return datasets.read(sample_dir, "documents")


@pytest.fixture(scope="module")
def odd_results(spark) -> dict:
    """Run each operator on edge cases, with and without conflicting columns, and on empty input."""
    complete_row = (
        1,
        1,
        generate_text(1, 99),
        "xx",
        "http://example.org/es/",
        "<p>Text",
    )
    edge_case_df = table(
        spark,
        [complete_row, complete_row, (None,) * 6, (2, 2, "", "", "", "")],
        COLUMNS,
    )
    conflict_df = edge_case_df.withColumns(
        {name: create_map(lit(1), lit(2)) for name in CONFLICTING_COLUMNS}
    )

    def run_operator(operator) -> list:
        return [
            operator(rows).toArrow()
            for rows in (edge_case_df, conflict_df, table(spark, [], COLUMNS))
        ]

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(run_operator, operator)
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_column_conflicts_and_empty_input(odd_results, name):
    baseline, conflict_result, empty_result = odd_results[name].result()

    assert baseline.num_rows == 4
    assert_same_rows(conflict_result.select(baseline.column_names), baseline)
    assert (
        len({column.lower() for column in conflict_result.column_names})
        == conflict_result.num_columns
    )
    assert (empty_result.num_rows, empty_result.schema.types) == (
        0,
        baseline.schema.types,
    )


@pytest.mark.parametrize("name", ["main text", "repeats", "archives", "near copies"])
def test_hot_key_salting_and_executor_loss_do_not_change_results(
    spark, monkeypatch, name
):
    def materialize_with_executor_loss(rows):
        materialized_df = materialize(rows)
        lose_executor_data(spark)
        return materialized_df

    texts = [generate_text(1, 99 + i % 3) for i in range(30)] + [generate_text(2, 99)]
    htmls = [
        f"<p>{generate_text(3, 9)}<p>{generate_text(10 + i % 4, 9)}"
        for i in range(len(texts))
    ]
    records = [
        (n, n, text, "xx", "http://hot.example", htmls[n])
        for n, text in enumerate(texts)
    ]
    input_df = table(spark, records, COLUMNS).withColumn(
        "salt", create_map(lit(1), lit(2))
    )
    expected = OPERATORS[name](input_df).toArrow()
    monkeypatch.setattr(frames, "HotKeys", partial(HotKeys, rows_per_salt=2))
    monkeypatch.setattr(frames, "materialize", materialize_with_executor_loss)

    assert_same_rows(OPERATORS[name](input_df), expected)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.url_verdicts, plain_sql.URL_VERDICTS),
        (jobs.benchmark_overlap, plain_sql.BENCHMARK_OVERLAP),
    ],
    ids=["urls", "benchmark"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    expected = query(sample_dir, sql, ["documents", "pages", "benchmark"])

    result_df = job(spark, sample_dir)

    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("job", [jobs.url_verdicts, jobs.benchmark_overlap])
def test_plan_has_one_python_udf_pass_and_no_shuffle(spark, sample_dir, capsys, job):
    job(spark, sample_dir).dropna().explain()

    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_article(page: dict) -> str:
        markup = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    result_df = jobs.page_texts(spark, sample_dir).select("page_id", "text")

    pages = datasets.read(sample_dir, "pages")
    assert_same_rows(
        result_df, [(page["page_id"], extract_article(page)) for page in pages]
    )


def test_detects_all_license_notices(spark, sample_dir, docs):
    expected_ids = {
        d["doc_id"]
        for d in docs
        if re.search("licensed? |License|rights res", d["text"])
    }

    licensed_df = jobs.document_licenses(spark, sample_dir).filter(
        "license IS NOT NULL"
    )

    assert (
        expected_ids and {row.doc_id for row in licensed_df.collect()} == expected_ids
    )


def test_repeated_spans_match_brute_force_after_executor_loss(spark, sample_dir):
    smallest_dir = str(Path(sample_dir).with_name("sf0.001"))
    rows = datasets.read(smallest_dir, "documents")
    ids, texts = ([row[name] for row in rows] for name in ("doc_id", "text"))
    expected = []
    removed, repeated = (
        plain.find_repeated_spans(texts, min_bytes) for min_bytes in (400, 250)
    )
    for doc_id, text, removed_spans, repeated_spans in zip(
        ids, texts, removed, repeated, strict=True
    ):
        n_bytes = len(text.encode())
        kept_bytes = plain.without(text, removed_spans)
        removal_stats = (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        expected.append(
            (*removal_stats, sum(end - start for start, end in repeated_spans))
        )

    result_df = jobs.repeated_spans(spark, smallest_dir)
    lose_executor_data(spark)

    assert_same_rows(result_df, expected)


def test_reports_51_word_repeat_below_removal_threshold(spark, tmp_path):
    # Synthetic test data.
    short_text, long_text = (
        " ".join(f"{prefix}{n:03}" for n in range(51)) for prefix in ("s", "longer")
    )
    rows = [
        (1, f"({short_text})"),
        (1, f"[{short_text}]"),
        (2, long_text),
        (None, long_text),
        (3, None),
    ]
    docs_df = table(
        spark, [*rows, (4, generate_text(1, 99))], "doc_id long, text string"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    result_df = jobs.repeated_spans(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated"
    )

    expected_removed = [
        (doc_id, len(long_text), len(long_text)) for doc_id in (2, None)
    ]
    assert_same_rows(
        result_df,
        [(1, 0, len(short_text))] * 2 + expected_removed + [(3, 0, 0), (4, 0, 0)],
    )


def test_near_duplicates_match_brute_force_after_executor_loss(spark, sample_dir, docs):
    result_df = jobs.near_duplicates(spark, sample_dir)
    lose_executor_data(spark)

    assert_same_rows(
        result_df,
        plain.find_near_duplicates([(doc["doc_id"], doc["text"]) for doc in docs]),
    )


def test_all_pages_round_trip_through_archives(spark, sample_dir):
    payloads = {
        p["page_id"]: p["html"].encode() for p in datasets.read(sample_dir, "pages")
    }

    result_df = jobs.archived_pages(spark, sample_dir).drop("record_type", "refers_to")

    assert_same_rows(
        result_df, [(n, len(p), warc_records.digest(p)) for n, p in payloads.items()]
    )


def test_predicts_held_out_languages_without_label_leakage(
    spark, sample_dir, docs, tmp_path
):
    held_out = {
        d["doc_id"]: d["lang"] for d in docs if zlib.crc32(b"%d" % d["doc_id"]) % 5 == 0
    }
    label = when(col("doc_id").isin(list(held_out)), "wrong").otherwise(col("lang"))
    relabelled_df = jobs.read_table(spark, sample_dir, "documents").withColumn(
        "lang", label
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")

    predictions = collect_rows(jobs.document_languages(spark, sample_dir))

    correct = [
        lang == held_out[doc_id]
        for doc_id, is_held_out, lang, *_ in predictions
        if is_held_out
    ]
    assert len(correct) == len(held_out) and np.mean(correct) >= 0.97
    assert_same_rows(jobs.document_languages(spark, str(tmp_path)), predictions)


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, docs
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    token_ids = {
        doc["doc_id"]: np.array([*tokenizer.encode(doc["text"]).ids, 2], "<u4")
        for doc in docs
    }
    total_tokens = sum(map(len, token_ids.values()))

    chunks = jobs.packed_pieces(spark, sample_dir).collect()

    assert all(
        c.ids_crc32 == zlib.crc32(token_ids[c.doc_id][c.start :][: c.length])
        for c in chunks
    )
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert len({chunk.sequence_id for chunk in chunks}) < 1.005 * total_tokens / 1_024


def test_quality_verdicts_match_labels(spark, sample_dir, docs):
    results_by_id = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }

    for doc in docs:
        row, counts = results_by_id[doc["doc_id"]], plain.quality_counts(doc["text"])
        assert {name: row[name] for name in counts} == counts
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    for label in datasets.read(sample_dir, "labels"):
        row = results_by_id[label["doc_id"]]
        assert label["toxic"] or row.kept == bool(
            label["quality"] and not row.base_failed
        )
