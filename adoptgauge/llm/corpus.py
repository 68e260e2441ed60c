"""Helpers for reading corpus tables, joining and sampling documents, and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, crc32, lit, xxhash64

from adoptgauge.frames import broadcast_if_small, prefilter_by_keys
from adoptgauge.session import session_settings
from adoptgauge.sources.scratch import make_scratch_path

FOLDS = 5

STEP_SETTINGS = {
    # Upstream shuffle files are no longer needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker's memory usage is several times its batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the corpus table `<name>.parquet`: documents, labels, benchmark or conversations."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, step_name: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = make_scratch_path(spark, step_name)
    with session_settings(spark, STEP_SETTINGS):
        df.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)


def join_with_prefilter(
    small_df: DataFrame, large_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join a materialized table to a much larger one, shuffling only matching rows if its keys can be broadcast."""
    return small_df.join(
        prefilter_by_keys(large_df, small_df.select(join_keys), small_df.count()),
        join_keys,
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_version() -> Column:
    """Return a content hash that distinguishes different texts with the same id."""
    return F.hash(text_or_empty())


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `version` and `text`."""
    return docs.select(
        col("doc_id").cast("long"),
        text_version().alias("version"),
        text_or_empty().alias("text"),
    )


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` onto `docs`. `results` must have at most one row per `doc_id` and `version`."""
    result_cols = [
        name for name in results.columns if name not in ("doc_id", "version")
    ]
    # Compute the version before the join so the text is only shuffled if it is needed downstream. Store it under
    # the name of a result column, since only those names are guaranteed not to collide.
    keyed = (
        docs.drop(*result_cols).withColumn(result_cols[0], text_version()).alias("doc")
    )
    version = col(f"doc.{result_cols[0]}")
    condition = col("doc.doc_id").eqNullSafe(col("found.doc_id")) & (
        version == col("found.version")
    )
    return keyed.join(results.alias("found"), condition, "left").drop(
        version, col("found.doc_id"), col("found.version")
    )


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from classifier training. False for a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0, lit(False)
    )


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `text` and `label` for a deterministic sample of up to `max_examples` labelled, non-holdout ids.

    Only labels 0 and 1 are used, and ids with both are dropped. Sampling uses only the ids, which avoids
    shuffling the text.
    """
    eligible = _filter_valid_labels(labels, label_col).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = eligible.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(sample, max_examples), "doc_id"
    )
    return examples.select("text", col("label").cast("int"))


def text_sampling_key() -> Column:
    """Return `draw`, a hash shared by duplicate texts that gives a deterministic pseudorandom sort order."""
    return xxhash64(text_or_empty()).alias("draw")


def sample_distinct_examples(examples: DataFrame, max_examples: int) -> DataFrame:
    """Return `text` and `label` for a deterministic sample of up to `max_examples` distinct texts.

    Only labels 0 and 1 are used. Each text gets the majority label of its duplicates and is dropped on a tie.
    Sampling uses hashes, so only the sampled texts are shuffled. Null text is treated as empty.
    """
    valid_examples = examples.filter(col("label").isin(0, 1))
    return _sample_texts(
        valid_examples,
        valid_examples.select(text_sampling_key(), "label"),
        max_examples,
    )


def sample_distinct_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample distinct texts from all ids eligible for `sample_training_examples`.

    Deduplicates as in `sample_distinct_examples`, so duplicates do not displace other texts.
    """
    votes = docs.select("doc_id", text_sampling_key()).join(
        _filter_valid_labels(labels, label_col), "doc_id"
    )
    return materialize(_sample_texts(docs, votes, max_examples), "examples")


def _filter_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    means = (
        labels.filter(col(label_col).isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
    )
    return means.filter(col("label").isin(0, 1))


def _sample_texts(texts: DataFrame, votes: DataFrame, max_examples: int) -> DataFrame:
    majority_labels = (
        votes.groupBy("draw")
        .agg(avg("label").alias("label"))
        .filter(col("label") != 0.5)
    )
    sample = broadcast_if_small(
        majority_labels.orderBy("draw").limit(max_examples), max_examples
    )
    sampled_texts = texts.select(
        text_sampling_key(), text_or_empty().alias("text")
    ).join(sample, "draw")
    return sampled_texts.select(
        "text", F.round("label").cast("int").alias("label")
    ).distinct()
