"""Detect and redact credentials, using regexes to extract candidates and a random forest to filter false positives.

The forest is trained with Spark ML and compiled to a SQL expression, so the whole scan runs as a single projection
in the JVM, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    expr,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from adoptgauge.errors import MissingInputError
from adoptgauge.frames import cached
from adoptgauge.llm.arrays import let, match_spans
from adoptgauge.llm.corpus import text_or_empty
from adoptgauge.llm.secret_features import (
    CANDIDATE_PATTERN,
    CHARS_AFTER,
    CHARS_BEFORE,
    candidate_features,
)

MASK = "[REDACTED]"


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as one SQL expression per tree, each predicting 0 or 1 from the feature array `x`."""

    trees: tuple[str, ...]

    def votes(self, features_sql: str) -> Column:
        """Return each candidate's fraction of positive votes, given a SQL expression for an array of feature arrays."""
        vote_count_sql = f"aggregate(array({', '.join(self.trees)}), 0, (total, vote) -> total + vote)"
        return expr(
            f"transform({features_sql}, x -> {vote_count_sql} / {len(self.trees)})"
        )


def fit_secret_forest(
    findings: DataFrame, n_trees: int = 21, max_depth: int = 8, seed: int = 1
) -> SecretForest:
    """Train a forest on labelled findings: `value`, its `before` and `after` context, `path` and `is_secret` (1 or 0).

    Null strings are treated as empty, and unlabelled findings are ignored.
    """
    features = array_to_vector(
        candidate_features(*map(col, ("value", "before", "after", "path")))
    )
    features_df = findings.select(
        features.alias("features"), col("is_secret").cast("double").alias("label")
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=3,
        seed=seed,
    )
    with cached(features_df.filter(col("label").isin(0, 1))) as labelled_df:
        if labelled_df.isEmpty():
            raise MissingInputError("there are no labelled findings to learn from")
        model = classifier.fit(labelled_df)
    return SecretForest(
        tuple(
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in model.trees
        )
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: Column | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each row's full text for secrets. `path` is the row's source file path, if known.

    Adds these columns:

    - `findings`: the zero-based `start` and exclusive `end` (in code points) and the `score` of each candidate
      whose fraction of positive tree votes is at least `threshold`;
    - `redacted`: the text with each finding replaced by `MASK`, and otherwise unchanged;
    - `n_candidates`: the number of regex matches before classification.

    Rows are scanned independently, so ids may be null or duplicated. A null text has no candidates and stays null.
    """
    path = lit("") if path is None else path
    candidates_df = docs.withColumn(
        "findings", _extract_candidates(text_or_empty(), path)
    )
    findings_col = col("findings")
    scored_df = candidates_df.withColumn(
        "findings",
        struct("findings.*", forest.votes("findings.features").alias("scores")),
    )
    gaps = findings_col["gaps"]
    values = findings_col["values"]
    scores = findings_col["scores"]

    def build_finding(span: Column, score: Column) -> Column:
        return struct(
            span["start"].alias("start"), span["end"].alias("end"), score.alias("score")
        )

    scored_spans = zip_with(match_spans(gaps, values, length), scores, build_finding)
    masked_values = zip_with(
        values,
        scores,
        lambda value, score: when(score >= threshold, MASK).otherwise(value),
    )
    redacted = array_join(
        zip_with(gaps, masked_values, lambda gap, value: concat_ws("", gap, value)), ""
    )
    return scored_df.withColumns(
        {
            "n_candidates": size(values).cast("long"),
            "findings": F.filter(scored_spans, lambda span: span["score"] >= threshold),
            "redacted": when(col("text").isNotNull(), redacted),
        }
    )


def _extract_candidates(text: Column, path: Column) -> Column:
    """Return a struct of candidate `values`, their `features`, and the unmatched text around them (`gaps`)."""

    def build_candidates(values: Column, gaps: Column) -> Column:
        def featurise(value: Column, i: Column) -> Column:
            before = right(
                concat_ws("", get(gaps, i - 1), get(values, i - 1), gaps[i]),
                lit(CHARS_BEFORE),
            )
            after = left(
                concat_ws("", gaps[i + 1], get(values, i + 1)), lit(CHARS_AFTER)
            )
            return let(
                array(before, after),
                lambda context: candidate_features(value, context[0], context[1], path),
            )

        return struct(
            values.alias("values"),
            gaps.alias("gaps"),
            transform(values, featurise).alias("features"),
        )

    def attach_context(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return let(gaps, lambda bound_gaps: build_candidates(values, bound_gaps))

    return let(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), attach_context)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in `toDebugString` output to SQL. PySpark exposes tree nodes only in this form."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.removeprefix("Predict:"))))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(x[{feature_index}] <= {threshold}D, {left_sql}, {right_sql})"
