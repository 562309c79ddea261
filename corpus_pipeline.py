"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Nulls in ids and other columns pass through, rows with
null text are dropped in the first stage, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from viewmill.llm.decontamination import find_contamination
from viewmill.llm.frames import stage
from viewmill.llm.jobs import document_pieces, read_table
from viewmill.llm.near_duplicates import drop_near_duplicates
from viewmill.llm.packing import pack_chunks
from viewmill.llm.quality import judge_quality
from viewmill.llm.repeats import remove_repeats

# Low enough to catch a passage of 50 short words (four letters plus a space each).
MIN_REPEAT_BYTES = 250


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality threshold, including null and empty ones."""
    return judge_quality(_nest_original_row(docs)).filter("kept").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated substrings of at least `MIN_REPEAT_BYTES` and recompute `n_chars`.

    Documents reduced to whitespace are dropped. Documents without repeats, including null and
    empty ones, pass through unchanged.
    """
    is_unchanged = size("removed_spans") == 0
    deduped_doc = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        deduped_doc = deduped_doc.withField("n_chars", n_chars)
    nested_df = docs.select(struct("*").alias("document"))
    return (
        remove_repeats(nested_df, MIN_REPEAT_BYTES, text="document.text")
        .filter(is_unchanged | col("kept_text").rlike(r"\S"))
        .select(
            when(is_unchanged, col("document")).otherwise(deduped_doc).alias("document")
        )
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Texts with no words are kept."""
    flagged_df = find_contamination(
        _nest_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids` and position in a 1,024-token sequence."""
    packed_df = pack_chunks(document_pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row in a struct so operators cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("document"))
