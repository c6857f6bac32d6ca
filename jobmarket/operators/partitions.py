"""Choose partition counts when input size is a poor estimate of the workload."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

TASKS_PER_GROUP = 1000
NARROW_ROWS_PER_TASK = 500_000
WIDE_ROWS_PER_TASK = 100_000


def task_group() -> Column:
    """Return a group id shared by up to ``TASKS_PER_GROUP`` tasks of a scan.

    Each task emits its own sketch. Aggregating in two stages, first by this id and then by key
    alone, avoids merging all sketches in a single task.
    """
    return F.floor(F.spark_partition_id() / TASKS_PER_GROUP).alias("task_group")


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by key across all shuffle partitions, for small but compute-heavy inputs."""
    return rows.repartition(get_shuffle_partitions(rows), *key)


def copartition(key: str, *dfs: DataFrame) -> list[DataFrame]:
    """Co-partition narrow DataFrames so joins and aggregations on the key run in balanced tasks.

    A row of ids takes a few bytes on disk but about a hundred in a sort or hash table, so
    partitions are sized by row count, whereas Spark uses bytes. The inputs must be cheap to count.
    """
    n_rows = max(df.count() for df in dfs)
    n_partitions = num_partitions_for_rows(
        dfs[0].sparkSession, n_rows, NARROW_ROWS_PER_TASK
    )
    return [df.repartition(n_partitions, key) for df in dfs]


def num_partitions_for_rows(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Return a partition count targeting ``rows_per_task``, with at least one per core."""
    return max(math.ceil(n_rows / rows_per_task), spark.sparkContext.defaultParallelism)


def num_partitions_for_schema(rows: DataFrame, n_rows: int) -> int:
    """Return the partition count needed to sort or join ``n_rows`` rows with this schema."""
    is_narrow = all(isinstance(field.dataType, NumericType) for field in rows.schema)
    rows_per_task = NARROW_ROWS_PER_TASK if is_narrow else WIDE_ROWS_PER_TASK
    return num_partitions_for_rows(rows.sparkSession, n_rows, rows_per_task)


def num_partitions_for_checkpoint(checkpoint_df: DataFrame) -> int:
    """Return the maximum useful partition count for data smaller than this checkpoint."""
    return max(
        checkpoint_df.rdd.getNumPartitions(),
        checkpoint_df.sparkSession.sparkContext.defaultParallelism,
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
