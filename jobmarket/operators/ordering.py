"""Row numbers and running totals over a table or group of any size.

A window function processes a whole window partition in one task. These operators range-partition
the rows into roughly equal partitions instead. Each partition is processed independently, and only
one subtotal per partition is needed to compute the offsets between them.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.operators.joins import broadcast_if_small
from jobmarket.operators.ranking import Order
from jobmarket.sources.storage import checkpoint

PARTITION_ID_COLUMN = "_slice"
ROW_INDEX_COLUMN = "_place"


def range_partition_with_index(df: DataFrame, order: Order) -> DataFrame:
    """Sort the rows and add ``PARTITION_ID_COLUMN`` and ``ROW_INDEX_COLUMN``.

    Partition ids increase with the sort order, and the row index starts at 0 in each partition.

    Spark picks the range bounds from a sample, so the result is checkpointed: every reader, and
    every retry after a lost executor, must see the same partitioning. ``order`` must have no ties.
    """
    # The lower 33 bits of this id are the row index within the partition.
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    index_cols = {
        PARTITION_ID_COLUMN: F.spark_partition_id(),
        ROW_INDEX_COLUMN: row_index,
    }
    return checkpoint(df.orderBy(*order).withColumns(index_cols))


def number_rows(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers in the given order, starting at 1.

    Only one row count per shuffle partition is collected to the driver.
    """
    indexed_df = range_partition_with_index(df, order)
    is_multi_partition = indexed_df.rdd.getNumPartitions() > 1
    row_counts = (
        dict(indexed_df.groupBy(PARTITION_ID_COLUMN).count().collect())
        if is_multi_partition
        else {}
    )
    ordered_counts = (
        row_counts.get(partition_id, 0)
        for partition_id in range(max(row_counts, default=0))
    )
    offsets = F.from_json(
        F.lit(json.dumps(list(accumulate(ordered_counts, initial=1)))), "array<bigint>"
    )
    return indexed_df.select(
        *df.columns,
        (F.get(offsets, PARTITION_ID_COLUMN) + F.col(ROW_INDEX_COLUMN)).alias(
            output_col
        )
    )


def with_running_total(
    df: DataFrame, value: Column | str, order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add the ``running_total`` of a non-null value and its ``total``, per ``within`` group."""
    # A segment is one group's rows in one partition. Its struct key makes the join null-safe.
    segmented_df = range_partition_with_index(df, [*within, *order]).withColumn(
        "_piece", F.struct(PARTITION_ID_COLUMN, *within)
    )
    group_window = Window.partitionBy(*(F.col("_piece")[column] for column in within))
    segment_offsets = (
        segmented_df.groupBy("_piece")
        .agg(F.sum(value).alias("_sum"))
        .select(
            "_piece",
            (F.sum("_sum").over(group_window.orderBy("_piece")) - F.col("_sum")).alias(
                "_carried"
            ),
            F.sum("_sum").over(group_window).alias("total"),
        )
    )
    segment_running_total = F.sum(value).over(
        Window.partitionBy("_piece").orderBy(ROW_INDEX_COLUMN)
    )
    return segmented_df.join(broadcast_if_small(segment_offsets), "_piece").select(
        *df.columns,
        (F.col("_carried") + segment_running_total).alias("running_total"),
        "total"
    )
