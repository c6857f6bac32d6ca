"""Count shingles across the corpus to prune sets that cannot match and rank shingles by frequency.

Shingles are hash-partitioned into shards and shuffled as arrays, one per source batch and shard.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from jobmarket.llm.shingles import (
    SHINGLE_BITS,
    TEXT_CHUNK_BYTES,
    SimilarityConfig,
    digest_of,
    build_shingle_sets,
)
from jobmarket.llm.tasks import (
    Batches,
    build_list_array,
    map_batches,
    map_groups,
    iter_chunks,
)

# Fraction of a set that the prefilter checks beyond the minimum prefix. A longer prefix requires
# that many more shared shingles, so an incidental common phrase is not enough to pass the filter.
PREFILTER_MARGIN = Fraction(3, 20)
# Sentinels that replace a shingle already known to be shared and its owner, respectively.
VOUCHER, NO_OWNER = -1, 0


def prefilter_candidates(
    texts: DataFrame, rows: DataFrame, similarity: SimilarityConfig, shards: int
) -> DataFrame:
    """Keep rows that share enough of their lowest shingle hashes with the rest of the corpus."""
    packets = map_batches(
        # Sort so that a retried task produces the same chunks.
        texts.select(F.xxhash64("id").alias("owner"), "text").sortWithinPartitions(
            "owner"
        ),
        partial(_emit_lowest_shingles, similarity, shards),
        "shard long, shingles array<long>, owners array<long>",
    )
    shared_owners = map_groups(
        packets, ["shard"], _find_shared_shingle_owners, "owner long"
    )
    min_overlap = _ceil_fraction(similarity.threshold, F.col("size"))
    return (
        rows.join(
            shared_owners.groupBy("owner").count(), F.xxhash64("id") == F.col("owner")
        )
        .where(F.col("count") >= _ceil_fraction(PREFILTER_MARGIN, min_overlap))
        .select(rows.columns)
    )


def batch_shingle_sets(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each member's ``shingles`` and assign it to a batch (``lot``) that fits in memory."""
    joined = texts.join(members, F.col("id") == F.col("member.id"))
    passthrough_columns = members.columns

    def add_shingles(batches: Batches) -> Batches:
        for batch in batches:
            offset = 0
            for chunk in filter(len, iter_chunks(batch["text"], TEXT_CHUNK_BYTES)):
                lot, sets = batch.slice(offset, len(chunk)), build_shingle_sets(
                    chunk, similarity.width
                )
                offset += len(chunk)
                columns = {name: lot[name] for name in passthrough_columns}
                columns["lot"] = pa.repeat(lot["lot"][0], len(lot))
                columns["shingles"] = pa.array(sets, pa.list_(pa.int64()))
                # If several texts share an id, the digest identifies the correct one.
                digests = pa.array(map(digest_of, sets), pa.binary())
                yield pa.record_batch(columns).filter(
                    pc.equal(digests, lot["member"].field(1))
                )

    schema = (
        StructType([*members.schema])
        .add("lot", "long")
        .add("shingles", ArrayType(LongType()))
    )
    with_row_ids = joined.withColumn("lot", F.monotonically_increasing_id())
    return map_batches(with_row_ids, add_shingles, schema)


def rank_shingles_by_frequency(
    sets: DataFrame, similarity: SimilarityConfig, shards: int
) -> DataFrame:
    """Return each set's sorted global shingle ``ranks`` and its ``prefix`` length.

    Each batch requests a shingle's rank only once, so frequent shingles do not skew a shard.
    Shingles unique to one set would sort first and cannot match, so they are omitted and only
    shorten its prefix. Sets with an empty prefix are dropped.
    """
    requests = map_batches(
        sets.select("lot", "shingles"),
        partial(_emit_rank_requests, shards),
        "shard long, shingles array<long>, counts array<long>, lot long",
    )
    responses = map_groups(
        requests, ["shard"], _rank_shingles, "asker long, ranks array<long>"
    )
    min_overlap = _ceil_fraction(similarity.threshold, F.col("size"))
    return (
        sets.groupBy("lot")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(_apply_ranks, sets.schema)
        .select("member", "copies", "size", F.col("shingles").alias("ranks"))
        .withColumn("prefix", F.size("ranks") - min_overlap + 1)
        .where(F.col("prefix") > 0)
    )


def _emit_lowest_shingles(
    similarity: SimilarityConfig, shards: int, batches: Batches
) -> Batches:
    """Emit each text's lowest shingle hashes to their shards, deduplicated within each chunk.

    A shingle repeated within a chunk is emitted once with ``NO_OWNER``, and each of its owners
    gets a ``VOUCHER`` sentinel that counts as a shared shingle.
    """
    for batch in batches:
        owner_iter = iter(batch["owner"].to_pylist())
        for chunk in filter(len, iter_chunks(batch["text"], TEXT_CHUNK_BYTES)):
            sets = build_shingle_sets(chunk, similarity.width)
            prefixes = [
                hashes[: _prefilter_size(len(hashes), similarity)] for hashes in sets
            ]
            owners = np.repeat(
                list(islice(owner_iter, len(sets))), list(map(len, prefixes))
            )
            shingles = np.concatenate(prefixes)
            is_duplicate = _is_duplicate(shingles)
            duplicates = np.unique(shingles[is_duplicate])
            shard_keys = np.where(is_duplicate, owners, shingles)
            yield _pack_by_shard(
                np.r_[shard_keys, duplicates] % shards,
                shingles=np.r_[np.where(is_duplicate, VOUCHER, shingles), duplicates],
                owners=np.r_[owners, np.full(len(duplicates), NO_OWNER)],
            )


def _find_shared_shingle_owners(packets: pa.Table) -> pa.Table:
    shingles, owners = _unpack_columns(packets, "shingles", "owners")
    return pa.table({"owner": owners[(shingles == VOUCHER) | _is_duplicate(shingles)]})


def _emit_rank_requests(shards: int, batches: Batches) -> Batches:
    for batch in batches:
        for lot_id in batch["lot"].unique():
            lot_shingles = (
                batch["shingles"]
                .filter(pc.equal(batch["lot"], lot_id))
                .flatten()
                .to_numpy()
            )
            shingles, counts = np.unique(lot_shingles, return_counts=True)
            packets = _pack_by_shard(
                shingles % shards, shingles=shingles, counts=counts
            )
            yield packets.append_column("lot", pa.repeat(lot_id, len(packets)))


def _rank_shingles(packets: pa.Table) -> pa.Table:
    """Rank each shared shingle by packing its log2 document frequency above its hash bits."""
    shingles, counts = _unpack_columns(packets, "shingles", "counts")
    _, inverse = np.unique(shingles, return_inverse=True)
    doc_freqs = np.bincount(inverse, counts)[inverse]
    ranks = np.log2(doc_freqs).astype(np.int64) << SHINGLE_BITS | shingles
    request_indices = pc.list_parent_indices(packets["shingles"]).to_numpy()[
        doc_freqs > 1
    ]
    lengths = np.bincount(request_indices, minlength=len(packets))
    return pa.table(
        {
            "asker": packets["lot"],
            "ranks": build_list_array(ranks[doc_freqs > 1], lengths),
        }
    )


def _apply_ranks(lot: pa.Table, answers: pa.Table) -> pa.Table:
    [ranks], [shingles] = _unpack_columns(answers, "ranks"), _unpack_columns(
        lot, "shingles"
    )
    rank_indices = pc.index_in(shingles, pa.array(ranks % 2**SHINGLE_BITS))
    row_indices = (
        pc.list_parent_indices(lot["shingles"])
        .filter(rank_indices.is_valid())
        .to_numpy()
    )
    matched_ranks = ranks[rank_indices.drop_null().to_numpy()]
    lengths = np.bincount(row_indices, minlength=len(lot))
    sorted_ranks = build_list_array(
        matched_ranks[np.lexsort((matched_ranks, row_indices))], lengths
    )
    return lot.drop_columns("shingles").append_column("shingles", sorted_ranks)


def _prefilter_size(size: int, similarity: SimilarityConfig) -> int:
    """Return the prefix length checked by the prefilter, which may exceed the set size."""
    return (
        size
        - math.ceil(similarity.threshold * size)
        + math.ceil(PREFILTER_MARGIN * size)
    )


def _ceil_fraction(fraction: Fraction, size: Column) -> Column:
    return F.ceil(size * fraction.numerator / fraction.denominator)


def _pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into one row of arrays per shard, far cheaper to shuffle than a row per value."""
    order = np.argsort(shards, kind="stable")
    shard_ids, lengths = np.unique(shards, return_counts=True)
    list_columns = {
        name: build_list_array(values[order], lengths)
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shard_ids, **list_columns})


def _unpack_columns(packets: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(packets[name]).to_numpy() for name in names]


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
