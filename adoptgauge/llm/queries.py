"""Built-in reports. Each applies one operator to all documents in a folder and returns one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from adoptgauge.llm import quality, toxicity
from adoptgauge.llm.byte_bpe import PACKED_ID, ByteBpe
from adoptgauge.llm.corpus import (
    sample_distinct_training_examples,
    held_out,
    read_table,
    sample_training_examples,
)
from adoptgauge.llm.decontamination import mark_contamination
from adoptgauge.llm.jaccard_join import cluster_near_duplicates
from adoptgauge.llm.licenses import scan_licenses
from adoptgauge.llm.secret_examples import generate_synthetic_findings
from adoptgauge.llm.secret_scan import fit_secret_forest, scan_secrets
from adoptgauge.llm.substrings import remove_repeated_passages

# Matches for these phrases are always reported, even when a more specific rule suppresses them.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credential spans (`start-end` in code points) and a hash of its redacted text."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    scanned_df = scan_secrets(
        read_table(spark, folder, "documents"), forest, path=col("source")
    )
    spans = transform(
        "findings", lambda finding: concat_ws("-", finding["start"], finding["end"])
    )
    return scanned_df.select(
        "doc_id",
        "n_candidates",
        size("findings").cast("long").alias("n_secrets"),
        array_join(spans, ",").alias("spans"),
        coalesce(array_max("findings.score"), lit(0.0)).alias("score"),
        _sha256(coalesce("redacted", lit(""))).alias("redacted_sha256"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licenses and the word positions of its `BASE_PHRASES` matches."""
    scanned_df = scan_licenses(read_table(spark, folder, "documents"))
    matches_df = scanned_df.withColumn(
        "base", F.filter("detections", lambda x: x["pattern"].isin(*BASE_PHRASES))
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        _join_sorted_distinct(col("base.label")).alias("base_labels"),
        _join_sorted_distinct(concat("base.label", "licenses")).alias("labels"),
        "score",
        _join_sorted_distinct(col("licenses")).alias("resolved_labels"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: the number of words covered and the items matched."""
    marked_df = mark_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return marked_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(_join_sorted_distinct(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labelled documents outside the holdout set."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(
        sample_distinct_training_examples(docs, labels, "toxic", toxicity.MAX_EXAMPLES)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a k-NN model trained on labelled documents outside the holdout set."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = quality.fit_quality(
        sample_training_examples(docs, labels, "quality", quality.MAX_EXAMPLES)
    )
    return _select_predictions(quality.score_quality(docs, model), quality.THRESHOLD)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster and how many documents share 80% of its five-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and report the removed word count and a hash of the rest."""
    deduped_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalised = trim(regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(normalised).alias("kept_sha256"),
        "repeat_level",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count, with hashes of its token ids and decoded bytes."""
    tokens = ByteBpe(spark).round_trip(col("text"), packed=True)
    encoded_df = read_table(spark, folder, "documents").select(
        "doc_id", tokens.alias("tokens")
    )
    return encoded_df.select(
        "doc_id",
        (length("tokens.ids") / PACKED_ID.itemsize).cast("long").alias("n_tokens"),
        _sha256(col("tokens.ids")).alias("ids_sha256"),
        _sha256(col("tokens.decoded")).alias("decoded_sha256"),
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
