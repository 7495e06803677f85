"""Plans that run each corpus operator with its production settings on the full tables in a dataset folder.

The folder contains ``documents``, ``labels`` and ``embeddings``, each as ``<table>.parquet``. When an
operator's output is large, its plan returns digests instead, which can be used to compare runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from tablegate.joins import Lookup
from tablegate.llm.batches import rebalance_row_groups, encode_utf8
from tablegate.llm.bpe import Tokenizer
from tablegate.llm.classifier import TextClassifier
from tablegate.llm.language_model import ClassBigramModel
from tablegate.llm.license_templates import MENTION_TEMPLATES
from tablegate.llm.licenses import scan_licenses
from tablegate.llm.packing import BIN_CAPACITY, pack_documents
from tablegate.llm.quality_rules import LikelihoodRatio, evaluate_quality
from tablegate.llm.sharding import assign_shards
from tablegate.llm.simhash import group_near_duplicates
from tablegate.llm.substring_dedup import remove_duplicate_spans
from tablegate.llm.vector_search import ApproximationFile, to_fixed_point
from tablegate.storage import escape_glob

NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3
NUM_SHARDS = 16
VECTOR_SCALE = 1024
QUERY_STRIDE = 100
TOP_K = 10
# A license match with at least this many literally matched words gets full confidence.
MIN_LICENSE_MATCH_WORDS = 10


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{str(folder).rstrip('/')}/{name}.parquet"))


def is_in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``NUM_FOLDS``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        fold
    )


def fit_quality_classifier(spark: SparkSession, folder: str) -> TextClassifier:
    """Train a classifier on the dataset's quality labels, holding out fold 0 for evaluation."""
    labels = (
        read_table(spark, folder, "labels")
        .where(~is_in_fold(0))
        .selectExpr("doc_id", "quality AS label")
    )
    return TextClassifier.fit(read_table(spark, folder, "documents"), labels)


def fit_likelihood_ratio(
    spark: SparkSession, docs: DataFrame, folder: str
) -> LikelihoodRatio:
    """Fit a likelihood ratio model that compares all of ``docs`` with the subset labeled high quality."""
    high_quality_ids = Lookup.stored(
        read_table(spark, folder, "labels")
        .where("quality = 1")
        .select("doc_id")
        .distinct()
    )
    return LikelihoodRatio.fit(
        docs,
        high_quality_ids.join(docs.select("doc_id", "text"), "doc_id", even_keys=True),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, similarity to trusted documents, and filter result."""
    docs = _read_documents(spark, folder)
    return evaluate_quality(docs, fit_likelihood_ratio(spark, docs, folder)).drop(
        "text"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate spans of 20 or more words; return each document's removed word count and a digest of the rest."""
    normalized_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return remove_duplicate_spans(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard (out of 16) and slot, with its size (bytes plus a separator) and checksum.

    The balancing guarantee (``law``) is ``rows``: shard row counts differ by at most one. With bounded loads,
    a row's shard depends on the other rows as well as its own key, so ``grown_shard`` is always null.
    """
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(encode_utf8()).cast("long") + 1).alias("size"),
        crc32(encode_utf8()).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and its decoded text."""
    tokenized = _read_documents(spark, folder).select(
        "doc_id", Tokenizer.load(spark).round_trip("text").alias("coded")
    )
    return tokenized.selectExpr(
        "doc_id",
        "octet_length(coded.ids) div 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(_read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth id, return the top ten other embeddings by fixed-point inner product."""
    vector = to_fixed_point(col("embedding"), VECTOR_SCALE)
    index = ApproximationFile.build(
        read_table(spark, folder, "embeddings").select("vec_id", vector.alias("vector"))
    )
    return index.neighbours(col("vec_id") % QUERY_STRIDE == 0, TOP_K)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a class bigram model trained with fold 1 held out."""
    docs = _read_documents(spark, folder)
    scores = ClassBigramModel.fit(docs.where(~is_in_fold(1))).score(docs)
    return scores.select("doc_id", is_in_fold(1).alias("held_out"), *scores.columns[1:])


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions of each document's license family mentions (``base``) and the labels of all its matches.

    ``score`` increases from 0 to 1 with the number of literally matched words in the document's best match.
    """
    scanned = scan_licenses(_read_documents(spark, folder))
    family_labels = [label for label, _ in MENTION_TEMPLATES]
    scanned = scanned.withColumn(
        "base", F.filter("matches", lambda match: match["label"].isin(family_labels))
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        f"least(coalesce(array_max(matches.wording), 0) / {MIN_LICENSE_MATCH_WORDS}, 1D) AS score",
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label, and whether it was held out."""
    score = fit_quality_classifier(spark, folder).probability("text")
    scored = _read_documents(spark, folder).select(
        "doc_id", is_in_fold(0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bin assignment of every document piece, with no repeated source or text within a bin."""
    assignments = pack_documents(read_table(spark, folder, "documents"))
    return assignments.drop("text_hash").withColumn("capacity", lit(BIN_CAPACITY))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return rebalance_row_groups(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


PLANS = {
    plan.__name__: plan
    for plan in (
        quality_rules,
        substring_dedup,
        sharding,
        bpe_tokens,
        simhash_groups,
        exact_top_k,
        language_model_scores,
        license_scan,
        quality_classifier,
        best_fit_packing,
    )
}
