"""Build packed training sequences from raw documents: two quality filters, two deduplication steps, and packing.

Each stage takes a SparkSession, the output of the previous stage, and the dataset directory,
which contains the labels. All stages except the last preserve their input columns, regardless of
their names. Every stage accepts an empty DataFrame.

``spark-submit corpus_pipeline.py DATASET OUTPUT`` writes the result to a new Parquet directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tablegate.frames import materialize
from tablegate.llm.batches import rebalance_row_groups
from tablegate.llm.packing import pack_documents, with_piece_texts
from tablegate.llm.plans import (
    MIN_QUALITY_SCORE,
    fit_likelihood_ratio,
    fit_quality_classifier,
    read_table,
)
from tablegate.llm.quality_rules import filter_by_quality
from tablegate.llm.simhash import drop_near_duplicates
from tablegate.llm.substring_dedup import remove_duplicate_spans
from tablegate.sessions import create_job_session


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the dataset's labels. Null text is scored as empty."""
    return docs.where(
        fit_quality_classifier(spark, sf_dir).probability("text") >= MIN_QUALITY_SCORE
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to the input documents labelled good."""
    return filter_by_quality(docs, fit_likelihood_ratio(spark, docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group (nulls last). Null text is treated as empty."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans, update ``n_chars``, and drop documents whose words were all removed."""
    deduped_df = remove_duplicate_spans(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = deduped_df.where("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(
        when(col("n_removed") > 0, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its text and sequence position. Null text yields an empty chunk."""
    return with_piece_texts(pack_documents(docs), docs).drop("text_hash")


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output to shared storage."""
    docs = rebalance_row_groups(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, free_shuffles=True)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack the documents of a dataset folder."
    )
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(
        create_job_session("tablegate corpus pipeline"), arguments.dataset
    ).write.parquet(arguments.output)
