"""Shared similarity join utilities: skew-tolerant bucket comparison and clustering of linked rows.

Rows with identical content share a ``digest`` and are deduplicated into one ``member``, a struct of
their minimum ``id`` and that digest. Linked pairs are only materialized as a bounded matrix within
a task. For each member, the task emits a link count and one representative of its component.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.tasks import map_groups
from jobmarket.operators.components import connected_components
from jobmarket.operators.joins import broadcast_if_small
from jobmarket.operators.partitions import (
    repartition_by_key,
    num_partitions_for_checkpoint,
)
from jobmarket.sources.storage import checkpoint

# Takes two tables of members and returns a boolean matrix marking the similar pairs.
Comparison = Callable[[pa.Table, pa.Table], np.ndarray]

MEMBERS_PER_BLOCK = 1024
# A member with more values than this takes up more than one slot in its block.
VALUES_PER_PLACE = 2048


def deduplicate_by_digest(rows: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Group ``(id, digest)`` rows by non-null digest into ``member``, ``copies`` and aggregates."""
    return (
        rows.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), *agg_exprs)
        .withColumn("member", F.struct("id", "digest"))
        .drop("id", "digest")
    )


def place(members: DataFrame) -> DataFrame:
    """Explode ``buckets`` into one row per member and ``bucket``."""
    return members.withColumn("bucket", F.explode("buckets"))


def assign_block(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("member", "bucket"), n_blocks)


class Linker:
    """Links checkpointed ``rows`` of ``(id, digest)`` by comparing their bucketed members.

    ``bucket_columns`` form the bucket key. A member's ``size`` is its number of values.
    """

    def __init__(
        self, rows: DataFrame, bucket_columns: Sequence[str], block_members: int
    ) -> None:
        self.rows = rows
        self.bucket = list(bucket_columns)
        self.block_members = block_members
        self._width = num_partitions_for_checkpoint(rows)

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Coalesce to the input's partition count, which is enough for any smaller result."""
        return df.coalesce(self._width)

    def lookup(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(self.narrowed(df))

    def crowded_buckets(self, bucketed: DataFrame) -> DataFrame:
        """Return a lookup table of the oversized buckets that need multiple ``blocks``."""
        block_counts = bucketed.groupBy(self.bucket).agg(
            self._blocks_for(F.lit(True)).alias("blocks")
        )
        return self.lookup(block_counts.where(F.col("blocks") > 1))

    def find_links(self, bucketed: DataFrame, compare: Comparison) -> DataFrame:
        """Compare the members of each bucket and return ``(member, neighbour, n_links)``.

        Oversized buckets are split into blocks, and each block pair is processed as a separate
        tile, so no task holds more than two blocks. A bucket's ``settled`` members are known to be
        connected and are not compared with each other, avoiding quadratic cost on near-duplicates.
        """
        is_resolved = F.col("settled")
        block_counts = bucketed.groupBy(self.bucket).agg(
            self._blocks_for(~is_resolved).alias("open"),
            self._blocks_for(is_resolved).alias("closed"),
        )
        split_buckets = self.lookup(
            block_counts.where((F.col("open") > 1) | (F.col("closed") > 0))
        )
        n_unresolved = F.coalesce("open", F.lit(1))
        n_resolved = F.coalesce("closed", F.lit(0))
        block_id = F.when(
            is_resolved, n_unresolved + assign_block(n_resolved)
        ).otherwise(assign_block(n_unresolved))
        n_paired_blocks = F.when(is_resolved, n_unresolved).otherwise(
            n_unresolved + n_resolved
        )
        tiled = (
            bucketed.join(split_buckets, self.bucket, "left")
            .where(n_paired_blocks > 0)
            .withColumn("block", block_id)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
            .withColumn("low", F.least("block", "partner"))
            .withColumn("high", F.greatest("block", "partner"))
        )
        tile_keys = [*self.bucket, "low", "high"]
        output_template = bucketed.select("member", "member", "copies").toDF(
            "member", "neighbour", "n_links"
        )

        def link_group(rows: pa.Table) -> pa.Table:
            return _link_tile(rows, compare)

        links = checkpoint(
            map_groups(
                repartition_by_key(tiled, *tile_keys),
                tile_keys,
                link_group,
                output_template.schema,
            )
        )
        return self.narrowed(links)

    def classes(self, members: DataFrame, links: DataFrame) -> DataFrame:
        """Add ``n_links`` and ``component_id`` to each row. Exact duplicates count as linked.

        The component ID is the minimum ID in the row's connected component, including its own.
        """

        def select_link_stats(
            df: DataFrame, member_column: str, root_column: str, n_links: Column
        ) -> DataFrame:
            return df.select(
                F.col(member_column)["digest"].alias("digest"),
                F.col(root_column)["id"].alias("component_id"),
                n_links.alias("n_links"),
            )

        components = connected_components(links.select("member", "neighbour"))
        digest_stats = (
            select_link_stats(
                members.where(F.col("copies") > 1),
                "member",
                "member",
                F.col("copies") - 1,
            )
            .union(select_link_stats(links, "member", "member", F.col("n_links")))
            .union(select_link_stats(components, "node", "root", F.lit(0)))
            .groupBy("digest")
            .agg(
                F.min("component_id").alias("component_id"),
                F.sum("n_links").alias("n_links"),
            )
        )
        return self.rows.join(self.lookup(digest_stats), "digest", "left").withColumns(
            {
                "component_id": F.coalesce("component_id", "id"),
                "n_links": F.coalesce("n_links", F.lit(0)),
            }
        )

    def _blocks_for(self, condition: Column) -> Column:
        slots = F.when(
            condition, F.greatest(F.lit(1), F.col("size") / VALUES_PER_PLACE)
        ).otherwise(0)
        return F.ceil(F.sum(slots) / self.block_members)


def _link_tile(tile: pa.Table, compare: Comparison) -> pa.Table:
    block_ids = tile["block"].to_numpy()
    rows, columns = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    matches = np.zeros((len(rows), len(columns)), bool)
    if matches.size and len(tile) > 1:
        matches = compare(tile.take(rows), tile.take(columns))
        if rows[0] == columns[0]:
            matches = np.triu(matches, 1)
        _deduplicate_bucket_pairs(matches, tile, rows, columns)

    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(rows, columns)] = matches
    adjacency |= adjacency.T
    linked_nodes = np.flatnonzero(adjacency.any(axis=1))
    members = tile["member"].combine_chunks()
    sorted_nodes = linked_nodes[
        members.field("id").to_numpy(zero_copy_only=False)[linked_nodes].argsort()
    ]
    return pa.table(
        {
            "member": members.take(linked_nodes),
            "neighbour": members.take(
                _label_components(adjacency, sorted_nodes)[linked_nodes]
            ),
            "n_links": adjacency[linked_nodes] @ tile["copies"].to_numpy(),
        }
    )


def _label_components(adjacency: np.ndarray, start_nodes: np.ndarray) -> np.ndarray:
    """Label each node with the first start node that can reach it, or -1 if it is unreachable."""
    labels = np.full(len(adjacency), -1)
    for start in start_nodes:
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _deduplicate_bucket_pairs(
    matches: np.ndarray, tile: pa.Table, rows: np.ndarray, columns: np.ndarray
) -> None:
    """Clear pairs that also share a lower-numbered bucket, so each link is counted exactly once."""
    current_bucket = tile["bucket"][0].as_py()

    def group_by_lower_bucket(
        member_indices: np.ndarray, has_links: np.ndarray
    ) -> dict[int, list[int]]:
        positions = np.flatnonzero(has_links)
        positions_by_bucket = defaultdict(list)
        for position, buckets in zip(
            positions, tile["buckets"].take(member_indices[positions]).to_pylist()
        ):
            for bucket in buckets:
                if bucket < current_bucket:
                    positions_by_bucket[bucket].append(position)
        return positions_by_bucket

    rows_by_bucket = group_by_lower_bucket(rows, matches.any(axis=1))
    columns_by_bucket = group_by_lower_bucket(columns, matches.any(axis=0))
    for bucket in rows_by_bucket.keys() & columns_by_bucket.keys():
        matches[np.ix_(rows_by_bucket[bucket], columns_by_bucket[bucket])] = False
