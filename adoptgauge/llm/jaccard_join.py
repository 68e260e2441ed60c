"""Self-join a corpus on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a MinHash band form a bucket. Near-duplicates in large buckets are grouped into
   dense clusters (the `crowd` column), whose members are not compared with each other.
3. Large buckets are hash-partitioned into blocks, and each pair of blocks forms a *tile*, which bounds the work
   per task. No tile is generated for two blocks of the bucket's largest dense cluster.
4. Within each tile, signatures are compared band by band, and a pair is pruned once it is too unlikely to reach
   the threshold (Satuluri and Parthasarathy, 2012). This step shuffles signatures only, not texts.
5. Members of the remaining candidate pairs are joined to their texts, and those pairs are verified exactly.

Pairs are never shuffled. A tile emits each member's link count and one edge that preserves its connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from adoptgauge.frames import max_row_per_key
from adoptgauge.llm import hashing, minhash
from adoptgauge.llm.batches import (
    apply_sliced_udf,
    split_by_budget,
    to_list_array,
    iter_slices,
)
from adoptgauge.llm.components import find_connected_components, find_local_components
from adoptgauge.llm.corpus import (
    join_with_prefilter,
    select_versioned_texts,
    materialize,
)
from adoptgauge.llm.crowds import (
    BUCKET_KEYS,
    MEMBER_KEYS,
    ClusterStrategy,
    cliques,
    build_cluster_links,
    find_dense_clusters,
    stars,
)
from adoptgauge.llm.minhash import SimilarityConfig

# Each bucket is split into enough blocks to keep the average block within both limits.
BLOCK_MEMBERS = 1_024
BLOCK_SHINGLES = 1_000_000
PAIRS_AT_ONCE = 1 << 20

TILE_KEYS = (*BUCKET_KEYS, "low_block", "high_block")
SKETCH_SCHEMA = "set_key binary, n_shingles long, signature array<long>"
LINKS_SCHEMA = "node long, version int, root long, n_links long"


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return one row per `doc_id`, with its `class_id` and `n_links`.

    Two documents are linked if their similarity is at or above the threshold. A class is a connected component
    of the link graph, identified by its smallest id. Null and empty texts are duplicates of each other.
    Duplicate rows count once. If an id has several distinct texts, the links of all of them count towards that
    id. Rows with a null id are ignored.
    """
    return _cluster_documents(docs, similarity, cliques)


def keep_one_per_class(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per class, keeping the smallest id. Rows with a null id pass through unclustered.

    Link counts are not needed here, so the cost is linear in the number of near-duplicates of a document.
    """
    representative_ids = (
        _cluster_documents(docs, similarity, stars)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    representatives = docs.join(
        materialize(representative_ids, "class_keepers"), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    deduplicated = (
        representatives.select(struct("*").alias("row"), row_number.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )
    return docs.filter(col("doc_id").isNull()).unionByName(deduplicated)


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, strategy: ClusterStrategy
) -> DataFrame:
    """Implement `cluster_near_duplicates` with the given dense cluster strategy.

    All pairs within a dense cluster are counted as links, which is exact for cliques.
    """
    texts = select_versioned_texts(docs).filter(col("doc_id").isNotNull())
    sketch = apply_sliced_udf(
        partial(_compute_sketches, similarity=similarity), SKETCH_SCHEMA, col("text")
    )
    raw_sketches = texts.select("doc_id", "version", sketch.alias("sketch")).select(
        "doc_id", "version", "sketch.*"
    )
    sketches = materialize(raw_sketches.distinct(), "minhash_sketches")
    representative = F.min(
        struct("doc_id", "version", "n_shingles", "signature")
    ).alias("first")
    deduplicated = sketches.groupBy("set_key").agg(
        representative, count("*").alias("copies")
    )
    sets = materialize(
        deduplicated.select("set_key", "copies", "first.*"), "shingle_sets"
    )

    buckets = materialize(
        _aggregate_sizes(_explode_bands(sets), *BUCKET_KEYS).filter("n_members > 1"),
        "minhash_buckets",
    )
    large_buckets = buckets.filter(_n_blocks(col("n_members"), col("n_shingles")) > 1)
    dense_clusters = find_dense_clusters(
        join_with_prefilter(
            large_buckets.select(BUCKET_KEYS), _explode_bands(sets), BUCKET_KEYS
        ),
        texts,
        similarity,
        strategy,
    )
    sets = sets.join(dense_clusters, MEMBER_KEYS, "left")

    tiles = _tiles(sets, buckets)
    candidates = _partition_by_tile(tiles).mapInArrow(
        partial(_find_candidate_members, similarity=similarity), tiles.schema
    )
    with_texts = materialize(candidates, "plausible_members").join(texts, MEMBER_KEYS)
    links = materialize(
        _partition_by_tile(with_texts).mapInArrow(
            partial(_compute_links, similarity=similarity), LINKS_SCHEMA
        ),
        "tile_links",
    )
    links = links.unionByName(build_cluster_links(sets))

    link_counts = links.groupBy("node", "version").agg(
        F.sum("n_links").alias("n_links")
    )
    per_set = sets.withColumnRenamed("doc_id", "node").join(
        link_counts, ["node", "version"], "left"
    )
    n_links = (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links")
    per_set = per_set.select("set_key", col("node").alias("root"), n_links)
    members = (
        sketches.select(col("doc_id").alias("node"), "set_key")
        .join(per_set, "set_key")
        .drop("set_key")
    )
    members = materialize(members, "set_members")

    edges = (
        members.select("node", "root")
        .union(links.select("node", "root"))
        .filter("node != root")
    )
    totals = members.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    classes = totals.join(find_connected_components(edges), "node", "left")
    return classes.select(
        col("node").alias("doc_id"),
        coalesce("root", "node").alias("class_id"),
        "n_links",
    )


def _explode_bands(sets: DataFrame, *also: str) -> DataFrame:
    return sets.select(
        *MEMBER_KEYS, "n_shingles", *also, posexplode("signature").alias(*BUCKET_KEYS)
    )


def _aggregate_sizes(band_rows: DataFrame, *keys: str) -> DataFrame:
    return band_rows.groupBy(*keys).agg(
        count("*").alias("n_members"), F.sum("n_shingles").alias("n_shingles")
    )


def _n_blocks(n_members: Column, n_shingles: Column) -> Column:
    return ceil(greatest(n_members / BLOCK_MEMBERS, n_shingles / BLOCK_SHINGLES)).cast(
        "int"
    )


def _layouts(sets: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return each bucket's largest dense cluster as `inner`, with block counts for it and for the other members.

    Buckets that consist of a single dense cluster have no pairs left to compare and are omitted.
    """
    cluster_sizes = _aggregate_sizes(
        _explode_bands(sets.filter(col("crowd").isNotNull()), "crowd"),
        *BUCKET_KEYS,
        "crowd",
    )
    largest = max_row_per_key(
        cluster_sizes, BUCKET_KEYS, ["n_members", "n_shingles", "crowd"]
    )
    bucket_sizes = buckets.join(
        largest.toDF(*BUCKET_KEYS, "inner_members", "inner_shingles", "inner"),
        BUCKET_KEYS,
        "left",
    )
    inner_members = zeroifnull("inner_members")
    inner_shingles = zeroifnull("inner_shingles")
    n_outer = _n_blocks(
        col("n_members") - inner_members, col("n_shingles") - inner_shingles
    )
    layouts = bucket_sizes.select(
        *BUCKET_KEYS,
        "inner",
        _n_blocks(inner_members, inner_shingles).alias("n_inner"),
        n_outer.alias("n_outer"),
    )
    return materialize(layouts.filter("n_outer > 0"), "bucket_layouts")


def _tiles(sets: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return one row per tile and member.

    A bucket's outer blocks are numbered first and paired with every block; inner blocks only with outer blocks.
    """
    members = (
        _explode_bands(sets)
        .drop("n_shingles")
        .join(_layouts(sets, buckets), BUCKET_KEYS)
    )
    members = members.join(
        sets.select(*MEMBER_KEYS, "copies", "crowd", "signature"), MEMBER_KEYS
    )
    is_inner = col("crowd") == col("inner")
    n_outer = col("n_outer")
    id_hash = F.hash("doc_id")
    block = when(is_inner, n_outer + pmod(id_hash, "n_inner")).otherwise(
        pmod(id_hash, n_outer)
    )
    n_paired_blocks = when(is_inner, n_outer).otherwise(n_outer + col("n_inner"))
    members = members.withColumn("block", block).withColumn(
        "facing", explode(sequence(lit(0), n_paired_blocks - 1))
    )
    block_columns = {
        "low_block": least("block", "facing"),
        "high_block": greatest("block", "facing"),
    }
    return members.withColumns(block_columns).drop(
        "facing", "inner", "n_inner", "n_outer"
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "block", "doc_id", "version"
    )


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    sets = minhash.shingle_sets(texts, similarity.shingle_words)
    signatures = to_list_array(
        minhash.compute_signatures(sets, similarity.bands).ravel(),
        [similarity.bands] * len(sets),
    )
    columns = [
        pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        pa.array(map(len, sets)),
        signatures,
    ]
    return pa.StructArray.from_arrays(columns, ["set_key", "n_shingles", "signature"])


def _find_candidate_members(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each tile that belong to at least one of its candidate pairs."""
    for members in _rebatch_by_tile(batches):
        is_candidate = np.zeros(len(members), bool)
        for left, right in _find_candidate_pairs(members, similarity):
            is_candidate[left] = is_candidate[right] = True
        yield members.filter(is_candidate)


def _compute_links(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs and yield each linked member's link count and smallest reachable id."""
    for members in _rebatch_by_tile(batches):
        texts, ids, copies = (
            members["text"],
            members["doc_id"].to_numpy(),
            members["copies"].to_numpy(),
        )
        sets = [
            shingles
            for chunk in iter_slices(texts)
            for shingles in minhash.shingle_sets(texts[chunk], similarity.shingle_words)
        ]
        for left, right in _find_candidate_pairs(members, similarity):
            components = find_local_components(left, right, len(members))[left]
            order = np.argsort(components, kind="stable")
            groups = np.split(
                order, np.flatnonzero(hashing.run_starts(components[order]))[1:]
            )
            exact_scores = np.concatenate(
                [minhash.jaccard(sets, left[group], right[group]) for group in groups]
            )
            verified = order[exact_scores >= similarity.threshold]
            left, right = left[verified], right[verified]

            n_links = np.bincount(left, copies[right], len(members)) + np.bincount(
                right, copies[left], len(members)
            )
            roots = find_local_components(left, right, len(members))
            min_ids = ids.copy()
            np.minimum.at(min_ids, roots, ids)
            columns = [
                ids,
                members["version"],
                min_ids[roots],
                n_links.astype(np.int64),
            ]
            yield pa.record_batch(
                columns, ["node", "version", "root", "n_links"]
            ).filter(n_links > 0)


def _find_candidate_pairs(
    members: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs that survive pruning, in chunks of bounded size.

    A single-block tile pairs each member with those after it; a two-block tile pairs members across the blocks.
    Pairs within a dense cluster are skipped because they are already counted.
    """
    band, low_block, high_block = (
        members[name].to_numpy() for name in ("band", "low_block", "high_block")
    )
    rows = np.arange(len(members))
    first_partner = np.where(
        low_block == high_block, rows + 1, _group_ends(members, *TILE_KEYS, "block")
    )
    n_partners = _group_ends(members, *TILE_KEYS) - first_partner
    band_keys = np.ascontiguousarray(
        members["signature"].flatten().to_numpy().reshape(len(members), -1).T
    )
    min_matches = similarity.least_matches()
    cluster_codes = (
        members["crowd"].dictionary_encode().indices.fill_null(-1).to_numpy()
    )
    cluster_ids = np.where(cluster_codes < 0, -1 - rows, cluster_codes)
    for chunk in split_by_budget(n_partners, PAIRS_AT_ONCE):
        left = np.repeat(rows[chunk], n_partners[chunk])
        right = hashing.concat_ranges(first_partner[chunk], n_partners[chunk])
        is_cross_cluster = cluster_ids[left] != cluster_ids[right]
        left, right = minhash.prune_candidate_pairs(
            band_keys,
            left[is_cross_cluster],
            right[is_cross_cluster],
            band,
            min_matches,
        )
        if len(left):
            yield left, right


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches to tile boundaries, dropping the duplicate rows caused by repeated documents."""
    pending = []
    for batch in batches:
        members = pa.concat_batches([*pending, batch])
        members = members.filter(
            _group_starts(members, *TILE_KEYS, "doc_id", "version")
        )
        last_tile_start = np.flatnonzero(_group_starts(members, *TILE_KEYS))[-1]
        if last_tile_start:
            yield members[:last_tile_start]
        pending = [members[last_tile_start:]]
    yield from pending


def _group_starts(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    return np.logical_or.reduce(
        [hashing.run_starts(batch[key].to_numpy()) for key in keys]
    )


def _group_ends(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the exclusive end index of each row's group in a sorted batch."""
    starts = _group_starts(batch, *keys)
    return np.append(np.flatnonzero(starts), len(batch))[np.cumsum(starts)]
