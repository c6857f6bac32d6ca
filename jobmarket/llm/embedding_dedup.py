"""Find near-duplicate vectors by joining on spherical-cap filters and verifying cosine similarity.

A vector falls into many filter buckets but has neighbors in few, if any. Compact sketches are
shuffled first, and the full vector is sent only to buckets where its sketch has a candidate match.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm import links
from jobmarket.llm.cap_filters import NUM_SUBSPACES, CapFilters, unit_vectors
from jobmarket.llm.tasks import apply_arrow_udf, build_list_array, map_groups
from jobmarket.llm.vector_sketches import may_be_similar, compute_sketches
from jobmarket.operators.partitions import repartition_by_key
from jobmarket.sources.storage import checkpoint

# Each code has one filter per this many vectors in a group, so buckets do not grow with group size.
VECTORS_PER_FILTER = 64
VECTOR_BATCH_SIZE = 1024
BUCKET_COLUMNS = ["group", "size", "bucket"]
NO_CLIQUE = -1
ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    filters: CapFilters = CapFilters(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    block_members: int = links.MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return each input row's id, ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors with the same group and dimension are linked when their double-precision cosine
    similarity is at least ``filters.min_cosine``. There are no false positives, and the false
    negative rate is at most about ``1 - filters.recall``. ``component_id`` is the minimum id in the
    connected component, and the row with that id is kept.

    A row has no links and is kept if its id or group is null, or if its vector is null, empty, all
    zeros or contains a null or non-finite element. Repeated rows count as ordinary duplicates, and
    each gets its own output row. Other columns are ignored.
    """
    df = embeddings_df.select(
        embeddings_df[id_column].alias("id"),
        embeddings_df[vector_column].alias("vector"),
        (embeddings_df[group_column] if group_column else F.lit(0)).alias("group"),
    )
    is_valid = (
        F.col("id").isNotNull()
        & F.col("group").isNotNull()
        & _is_finite_nonzero(F.col("vector"))
    )
    digest = F.array(*(F.xxhash64(F.lit(salt), "group", "vector") for salt in range(2)))
    df = df.withColumn("digest", F.when(is_valid, digest))
    linker = links.Linker(checkpoint(df.drop("vector")), BUCKET_COLUMNS, block_members)

    distinct_df = links.deduplicate_by_digest(
        df, *(F.first(c).alias(c) for c in ("group", "vector"))
    )
    buckets = apply_arrow_udf(
        partial(_get_matching_filters, filters), "array<long>", "vector", "words"
    )
    sketch = apply_arrow_udf(_compute_sketches, "binary", "vector")
    members_df = checkpoint(
        linker.narrowed(distinct_df)
        .join(linker.lookup(_compute_codebook_sizes(linker.rows)), "group")
        .withColumns({"size": F.size("vector"), "buckets": buckets, "sketch": sketch})
    )
    hot_buckets_df = linker.crowded_buckets(links.place(members_df))
    bucketed_df = links.place(
        _filter_candidates(members_df, hot_buckets_df, linker, filters.min_cosine)
    )
    bucketed_df, clique_links_df = _find_cliques(
        bucketed_df, hot_buckets_df, linker, filters.min_cosine
    )

    def compare_blocks(left: pa.Table, right: pa.Table) -> np.ndarray:
        cosines = (
            _normalize_vectors(left["vector"]) @ _normalize_vectors(right["vector"]).T
        )
        left_clique = left["clique"].to_numpy()[:, None]
        right_clique = right["clique"].to_numpy()
        return (cosines >= filters.min_cosine) & (
            (left_clique != right_clique) | (left_clique == NO_CLIQUE)
        )

    links_df = linker.find_links(bucketed_df, compare_blocks).union(clique_links_df)
    return linker.classes(members_df, links_df).select(
        F.col("id").alias(id_column),
        "n_links",
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _filter_candidates(
    members_df: DataFrame,
    hot_buckets_df: DataFrame,
    linker: links.Linker,
    min_cosine: float,
) -> DataFrame:
    """Return members with candidate matches, pruning ``buckets`` to those that may contain one.

    Linked pairs retain all their shared buckets. Hot buckets are kept without comparing sketches.
    """

    def filter_by_sketch(bucket: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(bucket["sketch"].to_pylist()), np.int8)
        is_candidate = may_be_similar(
            sketches.reshape(len(bucket), -1), bucket["size"][0].as_py(), min_cosine
        )
        return bucket.select(["key", "bucket"]).filter(is_candidate.sum(axis=1) > 1)

    # Hash collisions are harmless: the affected members just retain extra buckets.
    members_df = members_df.withColumn("key", F.xxhash64("member"))
    sketches_df = links.place(members_df).select(*BUCKET_COLUMNS, "key", "sketch")
    hot_df = sketches_df.join(hot_buckets_df, BUCKET_COLUMNS, "semi").select(
        "key", "bucket"
    )
    regular_df = repartition_by_key(
        sketches_df.join(hot_buckets_df, BUCKET_COLUMNS, "anti"), *BUCKET_COLUMNS
    )
    candidate_buckets_df = (
        map_groups(regular_df, BUCKET_COLUMNS, filter_by_sketch, hot_df.schema)
        .union(hot_df)
        .groupBy("key")
        .agg(F.collect_set("bucket").alias("promising"))
    )
    return (
        members_df.join(linker.lookup(candidate_buckets_df), "key")
        .withColumn("buckets", F.array_intersect("buckets", "promising"))
        .drop("key", "sketch", "promising")
    )


def _find_cliques(
    bucketed_df: DataFrame,
    hot_buckets_df: DataFrame,
    linker: links.Linker,
    min_cosine: float,
) -> tuple[DataFrame, DataFrame]:
    """Find cliques in hot buckets so their links can be counted without pairwise comparisons.

    Vectors within half the maximum angle of a centre form a clique. Returns the bucketed members
    with ``clique`` and ``settled`` (in the bucket's most common clique), and the clique links.
    """
    if hot_buckets_df.isEmpty():
        empty_links_df = bucketed_df.select("member", "member", "copies").limit(0)
        return (
            bucketed_df.withColumns(
                {"clique": F.lit(NO_CLIQUE), "settled": F.lit(False)}
            ),
            empty_links_df,
        )

    def compute_centre(block: pa.Table) -> pa.Table:
        normalized = _normalize_vectors(block["vector"])
        median = np.median(normalized, axis=0)
        centre = pa.array([median if median.any() else normalized[0]])
        return block.select(BUCKET_COLUMNS)[:1].append_column("centre", centre)

    def compute_cosines(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(
            left.to_numpy(zero_copy_only=False), right.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [np.dot(*unit_vectors(np.stack(pair))) for pair in pairs], pa.float64()
        )

    hot_df = bucketed_df.join(hot_buckets_df, BUCKET_COLUMNS)
    first_block_df = hot_df.where(links.assign_block("blocks") == 0)
    centre_similarity = apply_arrow_udf(compute_cosines, "double", "vector", "centre")
    centre_schema = hot_df.select(
        *BUCKET_COLUMNS, F.lit(None).cast("array<double>").alias("centre")
    ).schema
    cliques_df = linker.lookup(
        hot_df.join(
            linker.lookup(
                map_groups(
                    first_block_df, BUCKET_COLUMNS, compute_centre, centre_schema
                )
            ),
            BUCKET_COLUMNS,
        )
        .where(centre_similarity >= math.sqrt((1 + min_cosine) / 2) + ROUNDING_MARGIN)
        .groupBy("member", "copies")
        .agg(F.max(F.struct("blocks", *BUCKET_COLUMNS)).alias("home"))
    )
    totals_df = cliques_df.groupBy("home").agg(F.min("member"), F.sum("copies"))
    clique_links_df = cliques_df.join(
        linker.lookup(totals_df.toDF("home", "lowest", "total")), "home"
    ).select("member", "lowest", F.col("total") - F.col("copies"))

    clique = F.col("home.bucket")
    bucketed_df = bucketed_df.join(cliques_df.drop("copies"), "member", "left")
    main_clique_df = (
        bucketed_df.join(hot_buckets_df, BUCKET_COLUMNS)
        .groupBy(BUCKET_COLUMNS)
        .agg(F.mode(clique).alias("main"))
    )
    in_main_clique = F.coalesce(clique == F.col("main"), F.lit(False))
    bucketed_df = bucketed_df.join(
        linker.lookup(main_clique_df), BUCKET_COLUMNS, "left"
    ).withColumns(
        {"clique": F.coalesce(clique, F.lit(NO_CLIQUE)), "settled": in_main_clique}
    )
    return bucketed_df.drop("home", "main"), clique_links_df


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _compute_codebook_sizes(df: DataFrame) -> DataFrame:
    """Return each group's codewords per subspace (``words``), in steps that double filter count."""
    log2_filters = F.greatest(
        F.lit(0), F.round(F.log2(F.count("*") / VECTORS_PER_FILTER))
    )
    codebook_size = F.round(F.pow(F.lit(2), log2_filters / NUM_SUBSPACES)).cast("int")
    return df.groupBy("group").agg(codebook_size.alias("words"))


def _get_matching_filters(
    filters: CapFilters, vectors: pa.Array, words: pa.Array
) -> pa.Array:
    shapes = np.column_stack([pc.list_value_length(vectors), words])
    row_indices = [np.empty(0, np.int64)]
    filter_ids = [np.empty(0, np.int64)]
    for shape in np.unique(shapes, axis=0):
        indices = np.flatnonzero((shapes == shape).all(axis=1))
        for batch_indices in np.split(
            indices, range(VECTOR_BATCH_SIZE, len(indices), VECTOR_BATCH_SIZE)
        ):
            rows, matches = filters.passed_by(
                _normalize_vectors(vectors.take(batch_indices)), int(shape[1])
            )
            row_indices.append(batch_indices[rows])
            filter_ids.append(matches)
    row_indices = np.concatenate(row_indices)
    filter_ids = np.concatenate(filter_ids)
    return build_list_array(
        filter_ids[row_indices.argsort()],
        np.bincount(row_indices, minlength=len(vectors)),
    )


def _compute_sketches(vectors: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(vectors).to_numpy()
    sketches = np.empty(len(vectors), object)
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        for row, sketch in zip(
            indices, compute_sketches(_normalize_vectors(vectors.take(indices)))
        ):
            sketches[row] = sketch.tobytes()
    return pa.array(sketches, pa.binary())


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unit_vectors(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))
