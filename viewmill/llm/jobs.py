"""End-to-end jobs that run each corpus operator on a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `pages.parquet`
(page_id, url, html) and `benchmark.parquet` (item_id, text). The jobs report on every row, with
digests in place of large values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    when,
    zeroifnull,
)

from viewmill.llm.archive_reader import locate_records, read_records
from viewmill.llm.archive_writer import write_archives
from viewmill.llm.decontamination import find_contamination
from viewmill.llm.frames import content_hash, utf8, with_lookup
from viewmill.llm.language import identify_language, learn_dictionaries
from viewmill.llm.licenses import scan_licenses
from viewmill.llm.main_text import extract_main_text
from viewmill.llm.near_duplicates import near_duplicate_groups
from viewmill.llm.packing import tokenize_and_chunk, pack_chunks
from viewmill.llm.quality import BASE_THRESHOLDS, judge_quality
from viewmill.llm.repeats import measure_repeats, remove_repeats
from viewmill.llm.url_filter import filter_urls, host_word_rule, site_rule
from viewmill.sources.inputs import input_path
from viewmill.workspace import resolve_job_folder

SITE_RULES = (
    site_rule("allow", "org", "/"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
)
# Hostname keywords that indicate adult content, gambling, online pharmacies, spam or advertising.
BLOCKED_HOST_WORDS = (
    "adult porn xxx bets betting casino poker pills viagra spam ads".split()
)

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
FOLDS = 5
# The length of a 50-word passage, assuming short words (four letters plus a space).
PASSAGE_BYTES = 250


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, with all its columns."""
    return spark.read.parquet(input_path(data_dir, name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select("page_id", "url", "text", "n_chars", "n_template_words")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL by its longest matching site `rule`, or else by a blocked `host_word`."""
    rules = [
        *SITE_RULES,
        *(host_word_rule("block", word) for word in BLOCKED_HOST_WORDS),
    ]
    is_site_rule = col("rule").isin([rule.name for rule in SITE_RULES])
    return filter_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("host_word"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    docs = scan_licenses(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", "license", "license_category", "licenses", "license_sentences"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics on removing duplicate substrings of at least 400 bytes.

    A repeated 50-word passage is often shorter and is not removed. `n_repeated` covers those too:
    it counts the bytes, removed or not, in duplicate substrings of at least `PASSAGE_BYTES`.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = octet_length(utf8("text")).cast("long")
    key = content_hash(utf8("text")).alias("key")
    removal_stats = remove_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        key,
    )
    repeat_stats = measure_repeats(docs, PASSAGE_BYTES)
    return (
        with_lookup(removal_stats, col("key"), repeat_stats, keys=docs.select(key))
        .withColumn("n_repeated", zeroifnull("repeated_bytes"))
        .drop("key", "repeated_bytes")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and the items it matches."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive every page in ZIP packages under `work_dir`, then read the records back."""
    packages = write_archives(
        read_table(spark, data_dir, "pages"), resolve_job_folder(spark, work_dir)
    )
    records = read_records(locate_records(packages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a `held_out` fifth of them from training.

    `score` is the margin over the runner-up, and `rejected` flags low-confidence predictions.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    return identify_language(docs, learn_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        col("language_margin").alias("score"),
        (col("language") != col("best_language")).alias("rejected"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a 0.75 similarity threshold."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position."""
    chunks = document_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_chunks(chunks.drop("ids"))


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and chunk `docs`, adding a checksum of each chunk's token ids.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_file, END_OF_DOCUMENT)
    return chunks.withColumn("ids_crc32", crc32("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics, whether it is kept, and the rules it fails."""
    base_rules = lit([rule.name for rule in BASE_THRESHOLDS])
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )
