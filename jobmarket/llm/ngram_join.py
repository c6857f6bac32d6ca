"""Exact self-join of documents by the Jaccard similarity of their word n-grams.

The join itself traverses a prefix tree of globally ordered sets (``set_trie``). The preceding steps
(here and in ``shingle_counts``) generate candidates without introducing false negatives:

1. Filter out documents if too few of their lowest shingle hashes occur anywhere else. This removes
   most documents after shuffling only a third of their hashes.
2. Deduplicate identical sets into one member.
3. Count the members' shingles and rank them globally by frequency, rarest first.
4. Apply prefix filtering: similar sets share a shingle among their first few in that order. All
   members with a given prefix shingle go to the bucket of one leader among them. Each member is
   therefore shuffled once per leader (two or three times) rather than once per shingle.
5. In an oversized bucket, members reachable from the leader already form one component, so compare
   them only with the bucket's other members. When counting links, this applies only to the bucket's
   clique (``core``), whose members are so close to its centroid that every pair is linked.

Shingles are compared by 57-bit hashes. The prefix bounds are from Wang, Li and Feng, "Can We
Beat the Prefix Filtering?" (2012).
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm import links
from jobmarket.llm.set_trie import Sets, match_similar_sets
from jobmarket.llm.shingle_counts import (
    rank_shingles_by_frequency,
    prefilter_candidates,
    batch_shingle_sets,
)
from jobmarket.llm.shingles import (
    TEXT_CHUNK_BYTES,
    SimilarityConfig,
    digest_of,
    build_shingle_sets,
)
from jobmarket.llm.tasks import (
    apply_arrow_udf,
    limit_arrow_batch_size,
    split_list_array,
    map_groups,
    iter_chunks,
)
from jobmarket.operators.joins import broadcast_if_small
from jobmarket.operators.partitions import get_shuffle_partitions, repartition_by_key
from jobmarket.sources.storage import checkpoint

SHINGLES_PER_SHARD = 2**21
LEADER_HASH_BITS = 36
# Members beyond this many hops from the leader are compared with all others, so no links are lost.
MAX_LEADER_HOPS = 3
# Clique IDs are bucket IDs, which are negative, so 0 is a safe sentinel.
NO_CLIQUE = 0


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
    block_members: int = links.MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return each row's ID, ``n_shingles`` and ``component_id``, the minimum ID in its component.

    ``count_links`` adds ``n_links``, the number of other rows linked directly. In a group of
    near-duplicates, links within the clique are counted without pairwise comparison; the cost for
    the remaining members is their count times the group size.

    Rows with a null ID or no words have no links. Repeated rows are treated like any other
    duplicate, and each gets its own output row. Other columns are ignored.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        documents[id_column].alias("id"), documents[text_column].alias("text")
    )
    summaries = checkpoint(_summarize_shingle_sets(texts, similarity))
    n_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    n_shards = max(
        4 * get_shuffle_partitions(summaries),
        math.ceil(n_shingles / SHINGLES_PER_SHARD),
    )
    linker = links.Linker(summaries, ["bucket"], block_members)

    prefiltered = prefilter_candidates(texts, summaries, similarity, n_shards)
    candidates = linker.lookup(
        links.deduplicate_by_digest(prefiltered, F.max("size").alias("size"))
    )
    shingle_sets = checkpoint(batch_shingle_sets(candidates, texts, similarity))
    shingle_sets = checkpoint(
        linker.narrowed(rank_shingles_by_frequency(shingle_sets, similarity, n_shards))
    )
    shingle_sets = checkpoint(linker.narrowed(_assign_buckets(shingle_sets, linker)))

    def compare(build_side: pa.Table, probe_side: pa.Table) -> np.ndarray:
        return match_similar_sets(
            _to_sets(build_side), _to_sets(probe_side), similarity.threshold
        )

    bucketed = links.place(shingle_sets).withColumn("settled", F.lit(False))
    if (oversized_buckets := linker.crowded_buckets(bucketed)).isEmpty():
        edges = linker.find_links(bucketed, compare)
    elif count_links:
        cliques = _find_cliques(
            bucketed.join(oversized_buckets, "bucket"), linker, similarity.threshold
        )
        edges = _count_links(bucketed, cliques, linker, compare)
    else:
        connected_members = linker.lookup(
            _find_leader_connected_members(
                bucketed.join(oversized_buckets, "bucket"), compare
            )
        )
        bucketed = bucketed.join(connected_members, ["bucket", "member"], "left")
        edges = linker.find_links(
            bucketed.withColumn("settled", F.isnotnull("leader")), compare
        )
        edges = edges.union(connected_members.select("member", "leader", F.lit(0)))

    # Exact duplicates share all their shingles, so every duplicated set is among the candidates.
    components = linker.classes(candidates, edges).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the document with the minimum ID in each component, with all columns unchanged.

    Rows with a null ID or no words are all kept. Rows with the same ID and text are deduplicated.
    """
    components = jaccard_join(documents, similarity, id_column, text_column)
    duplicate_ids = broadcast_if_small(
        components.groupBy(id_column)
        .agg(
            F.bool_or(F.col("component_id") == F.col(id_column)).alias("stays"),
            F.count("*"),
        )
        .toDF(id_column, "stays", "rows")
        .where(~F.col("stays") | (F.col("rows") > 1))
    )
    deduplicated = documents.join(duplicate_ids, id_column, "anti")
    repeated_root_ids = duplicate_ids.where("stays")
    if not repeated_root_ids.isEmpty():
        repeated_rows = documents.join(repeated_root_ids, id_column, "semi")
        deduplicated = deduplicated.union(
            repeated_rows.dropDuplicates([id_column, text_column])
        )
    return deduplicated.to(documents.schema.toNullable())


def _summarize_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the ``size`` and ``digest`` of each row's shingle set."""

    def summarize(batch: pa.Array) -> pa.Array:
        summaries = [
            (len(shingles), digest_of(shingles))
            for chunk in iter_chunks(batch, TEXT_CHUNK_BYTES)
            for shingles in build_shingle_sets(chunk, similarity.width)
        ]
        return pa.array(
            summaries, pa.struct({"size": pa.int64(), "digest": pa.binary()})
        )

    return (
        texts.select(
            "id",
            apply_arrow_udf(summarize, "size long, digest binary", "text").alias(
                "summary"
            ),
        )
        .select("id", "summary.*")
        .withColumn("digest", F.when(F.col("id").isNotNull(), F.col("digest")))
    )


def _assign_buckets(ranked_sets: DataFrame, linker: links.Linker) -> DataFrame:
    """Add ``buckets``, the leader buckets of each set's prefix shingles.

    The leader is the set with the longest prefix, as it is likely to lead the other shingles too.
    """
    tie_break = F.shiftrightunsigned(F.xxhash64("member"), 64 - LEADER_HASH_BITS)
    ranked_sets = ranked_sets.withColumn(
        "own_bucket", tie_break - F.shiftleft("prefix", LEADER_HASH_BITS)
    )
    prefix = F.slice("ranks", 1, F.col("prefix").cast("int"))
    postings = ranked_sets.select(
        "member", "own_bucket", F.explode(prefix).alias("rank")
    )
    leaders = (
        postings.groupBy("rank")
        .agg(F.min("own_bucket").alias("bucket"), F.count("*").alias("sets"))
        .where(F.col("sets") > 1)
        .drop("sets")
    )
    # Checkpoint the leaders so Spark can split join partitions skewed by a very common shingle.
    buckets = (
        postings.join(checkpoint(linker.narrowed(leaders)).hint("merge"), "rank")
        .groupBy("member")
        .agg(F.collect_set("bucket").alias("buckets"))
    )
    return ranked_sets.join(buckets, "member")


def _find_leader_connected_members(
    bucket_members: DataFrame, compare: links.Comparison
) -> DataFrame:
    """Return ``(bucket, member, leader)`` for members reachable from the leader within their block.

    The leader of an oversized bucket is replicated to each of its blocks for this search.
    """

    def find_reachable(block: pa.Table) -> pa.Table:
        block = block.sort_by([("leads", "descending"), ("member", "ascending")])
        hops = np.r_[0, np.full(len(block) - 1, -1)]
        for hop in range(MAX_LEADER_HOPS):
            frontier = np.flatnonzero(hops == hop)
            unvisited = np.flatnonzero(hops < 0)
            if len(frontier) and len(unvisited):
                matches = compare(block.take(unvisited), block.take(frontier))
                hops[unvisited[matches.any(axis=1)]] = hop + 1
        # Emit the leader from the first block only.
        min_hops = 1 if block["block"][0].as_py() else 0
        reachable = block.select(["bucket", "member"]).filter(hops >= min_hops)
        return reachable.append_column(
            "leader", pa.repeat(block["member"][0], len(reachable))
        )

    all_block_ids = F.sequence(F.lit(0), F.col("blocks") - 1)
    block_ids = F.when(F.col("leads"), all_block_ids).otherwise(
        F.array(links.assign_block("blocks"))
    )
    bucket_members = bucket_members.withColumn(
        "leads", F.col("bucket") == F.col("own_bucket")
    )
    partitioned = repartition_by_key(
        bucket_members.withColumn("block", F.explode(block_ids)), "bucket", "block"
    )
    output_template = bucket_members.select(
        "bucket", "member", F.col("member").alias("leader")
    )
    return map_groups(
        partitioned, ["bucket", "block"], find_reachable, output_template.schema
    )


def _find_cliques(
    bucket_members: DataFrame, linker: links.Linker, threshold: Fraction
) -> DataFrame:
    """Return ``(member, copies, core)`` for cliques, in which every pair is guaranteed to link.

    A bucket's centroid is the c shingles found in a majority of one block's members. Two sets that
    together lack m of them and have e others share at least c - m out of at most c + e. They link
    if m + threshold * e <= (1 - threshold) * c, so each clique member may use half of that budget.
    """

    def compute_centroid(block: pa.Table) -> pa.Table:
        ranks, counts = np.unique(
            np.concatenate(split_list_array(block["ranks"])), return_counts=True
        )
        centroid = pa.array([ranks[2 * counts > len(block)]], pa.list_(pa.int64()))
        return block.select(["bucket"])[:1].append_column("centre", centroid)

    sample_block = bucket_members.where(links.assign_block("blocks") == 0).select(
        "bucket", "ranks"
    )
    centroids = map_groups(
        sample_block, ["bucket"], compute_centroid, "bucket long, centre array<long>"
    )
    centroid_size = F.size("centre").cast("long")
    overlap = F.size(F.array_intersect("ranks", "centre"))
    numerator, denominator = threshold.as_integer_ratio()
    deviation = denominator * (centroid_size - overlap) + numerator * (
        F.col("size") - overlap
    )
    return linker.lookup(
        bucket_members.join(linker.lookup(centroids), "bucket")
        .where(2 * deviation <= (denominator - numerator) * centroid_size)
        .groupBy("member", "copies")
        .agg(F.max(F.struct("blocks", "bucket"))["bucket"].alias("core"))
    )


def _count_links(
    bucketed: DataFrame,
    cliques: DataFrame,
    linker: links.Linker,
    compare: links.Comparison,
) -> DataFrame:
    """Count links within each clique from its size, and all other links by pairwise comparison."""

    def compare_across_cliques(
        build_side: pa.Table, probe_side: pa.Table
    ) -> np.ndarray:
        build_cliques = build_side["core"].to_numpy()[:, None]
        probe_cliques = probe_side["core"].to_numpy()
        return compare(build_side, probe_side) & (
            (build_cliques != probe_cliques) | (build_cliques == NO_CLIQUE)
        )

    clique_totals = cliques.groupBy("core").agg(F.min("member"), F.sum("copies"))
    clique_links = cliques.join(
        linker.lookup(clique_totals.toDF("core", "lowest", "total")), "core"
    ).select("member", "lowest", F.col("total") - F.col("copies"))
    bucketed = bucketed.join(cliques.drop("copies"), "member", "left")
    dominant_cliques = (
        bucketed.where(F.isnotnull("core"))
        .groupBy("bucket")
        .agg(F.mode("core").alias("main"))
    )
    is_resolved = F.coalesce(F.col("core") == F.col("main"), F.lit(False))
    bucketed = bucketed.join(
        linker.lookup(dominant_cliques), "bucket", "left"
    ).withColumns(
        {"core": F.coalesce("core", F.lit(NO_CLIQUE)), "settled": is_resolved}
    )
    return linker.find_links(bucketed.drop("main"), compare_across_cliques).union(
        clique_links
    )


def _to_sets(members: pa.Table) -> Sets:
    return Sets(split_list_array(members["ranks"]), members["size"].to_numpy())
