"""Group near-duplicates into dense clusters (the `crowd` column) to avoid pairwise comparisons within large groups.

- Jaccard distance is a metric. By the triangle inequality, shingle sets within half the maximum distance of a
  centroid are within the maximum distance of each other. They form a *clique*, in which every pair is linked.
- Sets similar to one hub member form a *star*. It covers more sets and is connected, but its pairwise links are unknown.

In both cases membership is verified by one exact comparison, regardless of cluster size. Candidates and centroids
are chosen heuristically. A poor choice leaves more pairs to compare but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    collect_list,
    desc,
    explode,
    inline,
    mode,
    size,
    struct,
    xxhash64,
)

from adoptgauge.frames import max_row_per_key, create_small_df, top_n_per_key
from adoptgauge.llm import minhash
from adoptgauge.llm.batches import apply_sliced_udf, to_list_array
from adoptgauge.llm.corpus import join_with_prefilter, materialize
from adoptgauge.llm.minhash import SimilarityConfig
from adoptgauge.schemas import INT, LONG, build_schema

ClusterStrategy = Callable[[DataFrame, float], DataFrame]

MEMBER_KEYS = ["doc_id", "version"]
BUCKET_KEYS = ["band", "key"]

# Members sampled per centroid. Keeping only shingles found in most of them filters out individual edits.
N_VOTERS = 9
# A set is a candidate if at least this fraction of its bands fall in hot buckets.
HOT_BUCKET_FRACTION = 0.15
# Prevents floating-point error from accepting a set just outside a clique's radius.
MARGIN = 1e-9


def find_dense_clusters(
    hot_rows: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    strategy: ClusterStrategy,
) -> DataFrame:
    """Return the cluster id (`crowd`) of each clustered `doc_id` and `version`. `strategy` is `cliques` or `stars`.

    `hot_rows` has one row per set per hot bucket (one too large for a single task). `texts` provides their `text`.
    """
    memberships = hot_rows.groupBy(MEMBER_KEYS).agg(
        collect_list(struct(*BUCKET_KEYS)).alias("buckets")
    )
    memberships = memberships.filter(
        size("buckets") >= HOT_BUCKET_FRACTION * similarity.bands
    )
    candidates = materialize(
        memberships.select(
            *MEMBER_KEYS, size("buckets").alias("n_crowded"), inline("buckets")
        ),
        "crowded_sets",
    )
    if candidates.isEmpty():
        return create_small_df(
            texts.sparkSession, [], build_schema(doc_id=LONG, version=INT, crowd=LONG)
        )
    shingles = apply_sliced_udf(
        partial(_compute_shingles, length=similarity.shingle_words),
        "array<long>",
        col("text"),
    )
    proposed = join_with_prefilter(
        _propose_clusters(candidates), texts, MEMBER_KEYS
    ).select(*MEMBER_KEYS, "crowd", shingles.alias("shingles"))
    verified = strategy(materialize(proposed, "crowd_shingles"), similarity.threshold)
    return materialize(verified.select(*MEMBER_KEYS, "crowd").distinct(), "crowds")


def cliques(proposed: DataFrame, threshold: float) -> DataFrame:
    """Keep the proposed members close enough to their centroid that every pair meets the similarity threshold."""
    return _with_centre(proposed).filter(
        _jaccard_similarity_to("centre") >= (1 + threshold) / 2 + MARGIN
    )


def stars(proposed: DataFrame, threshold: float) -> DataFrame:
    """Keep the proposed members that are similar to their hub, the member closest to the centroid."""
    scored = (
        _with_centre(proposed)
        .withColumn("closeness", _jaccard_similarity_to("centre"))
        .drop("centre")
    )
    hubs = top_n_per_key(
        scored, ["crowd"], [desc("closeness"), *MEMBER_KEYS], 1
    ).selectExpr("crowd", "shingles AS hub")
    return proposed.join(materialize(hubs, "crowd_hubs"), "crowd").filter(
        _jaccard_similarity_to("hub") >= threshold
    )


def build_cluster_links(shingle_sets: DataFrame) -> DataFrame:
    """Link each clustered set to its cluster's minimum id (`root`). `n_links` sums the other members' `copies`."""
    members = shingle_sets.filter(col("crowd").isNotNull())
    totals = members.groupBy("crowd").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("total")
    )
    joined = members.join(materialize(totals, "crowd_totals"), "crowd")
    return joined.selectExpr(
        "doc_id AS node", "version", "root", "total - copies AS n_links"
    )


def _propose_clusters(candidates: DataFrame) -> DataFrame:
    """Assign each set to the most common leader of its buckets. A leader is the member in the most hot buckets."""
    leaders = max_row_per_key(candidates, BUCKET_KEYS, ["n_crowded", "doc_id"]).select(
        *BUCKET_KEYS, col("doc_id").alias("leader")
    )
    votes = candidates.join(materialize(leaders, "bucket_leaders"), BUCKET_KEYS)
    return materialize(
        votes.groupBy(MEMBER_KEYS).agg(
            mode("leader", deterministic=True).alias("crowd")
        ),
        "crowd_proposals",
    )


def _with_centre(proposed: DataFrame) -> DataFrame:
    """Add each proposed cluster's centroid as `centre`. It is under twice the size of the largest sampled set."""
    sample = top_n_per_key(proposed, ["crowd"], [xxhash64(*MEMBER_KEYS)], N_VOTERS)
    counts = (
        sample.select("crowd", explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    centroids = (
        counts.filter(2 * col("count") > N_VOTERS)
        .groupBy("crowd")
        .agg(collect_list("shingle").alias("centre"))
    )
    return proposed.join(materialize(centroids, "crowd_centres"), "crowd")


def _jaccard_similarity_to(other_col: str) -> Column:
    return size(array_intersect("shingles", other_col)) / size(
        array_union("shingles", other_col)
    )


def _compute_shingles(texts: pa.Array, length: int) -> pa.ListArray:
    shingle_sets = minhash.shingle_sets(texts, length)
    return to_list_array(
        np.concatenate(shingle_sets).view(np.int64),
        [len(shingles) for shingles in shingle_sets],
    )
