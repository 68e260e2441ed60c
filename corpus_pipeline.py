"""From raw documents to token ids: filter by quality, deduplicate, decontaminate, redact, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which also contains
the `labels` and `benchmark` tables. Every stage except the last returns the same columns as its input. Null
text is treated as an empty string, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///tokens
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from adoptgauge.llm import quality
from adoptgauge.llm.byte_bpe import ByteBpe
from adoptgauge.llm.corpus import (
    read_table,
    text_version,
    sample_training_examples,
    select_versioned_texts,
    text_or_empty,
    materialize,
)
from adoptgauge.llm.decontamination import mark_contamination
from adoptgauge.llm.jaccard_join import keep_one_per_class
from adoptgauge.llm.secret_examples import generate_synthetic_findings
from adoptgauge.llm.secret_scan import fit_secret_forest, scan_secrets
from adoptgauge.session import build_session
from adoptgauge.sources import files


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose k-nearest-neighbour quality score meets the threshold, or all if there are no labels."""
    examples = sample_training_examples(
        docs, read_table(spark, sf_dir, "labels"), "quality", quality.MAX_EXAMPLES
    )
    scored_df = quality.score_quality(
        _with_row_struct(docs), quality.fit_quality(examples)
    )
    return scored_df.filter(col("score") >= quality.THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near-duplicates."""
    return keep_one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which benchmark passages account for less than 5% of the words."""
    flagged_df = mark_contamination(
        select_versioned_texts(docs), read_table(spark, sf_dir, "benchmark")
    )
    contaminated_df = materialize(
        flagged_df.filter("contaminated").select("doc_id", "version").distinct(),
        "contaminated",
    )
    join_condition = docs["doc_id"].eqNullSafe(contaminated_df["doc_id"]) & (
        text_version() == contaminated_df["version"]
    )
    return docs.join(contaminated_df, join_condition, "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` where the text changed. No documents are dropped."""
    scanned_df = scan_secrets(
        _with_row_struct(docs),
        fit_secret_forest(generate_synthetic_findings(spark)),
        path=col("row.source"),
    )
    n_chars = when(size("findings") > 0, length("redacted")).otherwise(
        col("row.n_chars")
    )
    overrides = {"text": col("redacted"), "n_chars": n_chars}
    return scanned_df.select(
        *(overrides.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids` and `n_tokens`. `round_trip` flags whether the ids decode back to its text."""
    return docs.withColumn("tokens", ByteBpe(spark).round_trip(col("text"))).select(
        "doc_id",
        "lang",
        "source",
        size("tokens.ids").cast("long").alias("n_tokens"),
        col("tokens.ids").alias("token_ids"),
        (col("tokens.decoded") == text_or_empty().cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run all stages on a corpus and write the token ids as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = spark or build_session("corpus pipeline")
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    run(spark, args.corpus).write.parquet(args.output)


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all input columns in a `row` struct so that operators cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
