"""Mix data sources to target weights, with a cap on the number of epochs per source.

Document text is never shuffled. Planning produces one row per source, from which each document's
repeat count is computed independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.operators.joins import broadcast_if_small
from jobmarket.operators.ordering import number_rows
from jobmarket.operators.partitions import num_partitions_for_checkpoint
from jobmarket.sources.storage import checkpoint

# Each source's sampling hashes are split into 2**HISTOGRAM_BITS bins of roughly equal size.
HISTOGRAM_BITS = 12


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(
    documents: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``(source, weight)`` by cycling ``weights`` over the sorted sources, nulls last."""
    sources = documents.select(documents[source_column].alias("source")).distinct()
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "number")
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("number") - 1) % len(weights),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each ``row`` as a struct, with ``source_size``, source ``target`` and ``repeats``.

    The total budget is ``fraction`` times the corpus size, allocated according to ``weights``,
    which has the columns ``source`` and ``weight``. Each document is included once per full epoch
    of its source. The remainder is filled by sampling documents in a seeded order, which brings
    the source to within half a document of its target.

    A null source is treated like any other, and a null size counts as 0. Sources with zero size or
    no positive weight are excluded; multiple weights for a source are summed. Duplicate rows count
    as one document of their combined size. The result is independent of partitioning and row order.
    """
    if fraction < 0 or max_epochs < 1:
        raise ValueError(
            "The share must not be negative, and a source must be allowed an epoch"
        )
    rows = documents.select(
        F.struct("*").alias("row"),
        # Wrap the source in a struct to make it a null-safe join key.
        F.struct(documents[source_column].alias("name")).alias("source"),
        F.xxhash64(F.lit(seed), documents[id_column]).alias("draw"),
        F.coalesce(size, F.lit(0)).alias("size"),
    )
    doc_hashes = checkpoint(rows.drop("row"))
    source_weights = (
        weights.where(F.col("weight") > 0)
        .groupBy(F.struct(F.col("source").alias("name")).alias("source"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_hashes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = checkpoint(
        source_sizes.join(source_weights, "source", "left").coalesce(
            num_partitions_for_checkpoint(doc_hashes)
        )
    )
    targets = (
        allocate_targets(sources, fraction, max_epochs)
        .withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    plan = targets.join(
        _find_sampling_cutoffs(doc_hashes, targets), "source", "left"
    ).coalesce(num_partitions_for_checkpoint(doc_hashes))
    extra_repeat = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return rows.join(broadcast_if_small(plan), "source").select(
        "row",
        "source_size",
        "target",
        (F.col("epochs") + extra_repeat).cast("int").alias("repeats"),
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Return each document in the plan ``repeats`` times, with its original columns."""
    return plan.select(F.inline(F.array_repeat("row", "repeats")))


def allocate_targets(sources: DataFrame, fraction: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` to rows of ``source_size`` and ``weight`` using capped water-filling.

    The level is the target per unit of weight. Sources that would exceed ``max_epochs`` are capped,
    and their excess is redistributed until no other source exceeds its cap. If all are capped, the
    mix is smaller than requested. Each iteration collects one row, regardless of the source count.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.coalesce("weight", F.lit(0.0))
    level = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= weight * level)
        remaining_budget = F.sum(
            F.col("source_size") * fraction - F.when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(capacity, weight * level))
        level = next_level


def _find_sampling_cutoffs(doc_hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's sampling cutoff as ``last_draw``.

    The cutoff is the highest hash whose document fits at least halfway into the remaining budget
    (``rest``). A histogram of sizes locates the bin where the budget runs out. Only that bin is
    sorted, so even the largest source is never shuffled into a single task.
    """
    n_partitions = num_partitions_for_checkpoint(doc_hashes)
    size = F.col("size")
    doc_hashes = doc_hashes.withColumn(
        "stretch", F.shiftright("draw", 64 - HISTOGRAM_BITS)
    )
    preceding_size = (
        F.sum(size).over(Window.partitionBy("source").orderBy("stretch")) - size
    )
    cutoff_bins = (
        doc_hashes.groupBy("source", "stretch")
        .agg(F.sum(size).alias("size"))
        .join(targets.select("source", "rest"), "source")
        .withColumn("rest", F.col("rest") - preceding_size)
        .where((F.col("rest") > 0) & (F.col("rest") <= size))
        .drop("size")
    )
    hash_window = Window.partitionBy("source").orderBy("draw")
    midpoint = (
        F.sum(size).over(hash_window)
        - F.sum(size).over(hash_window.rangeBetween(0, 0)) / 2
    )
    cutoff_hash = F.max(F.when(F.col("halfway") < F.col("rest"), F.col("draw")))
    return (
        doc_hashes.join(
            broadcast_if_small(cutoff_bins.coalesce(n_partitions)),
            ["source", "stretch"],
        )
        .withColumn("halfway", midpoint)
        .groupBy("source")
        .agg(
            F.coalesce(cutoff_hash, F.try_subtract(F.min("draw"), F.lit(1))).alias(
                "last_draw"
            )
        )
    )
