"""Build SCD Type 2 version history from repeated observations of a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.operators.joins import broadcast_if_small
from jobmarket.operators.ordering import PARTITION_ID_COLUMN, range_partition_with_index

MAX_ROWS_PER_WINDOW = 10_000


def build_version_history(
    df: DataFrame,
    key_col: str,
    order_col: str,
    tracked_cols: Sequence[str],
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Return one row per run of a key's consecutive observations with unchanged tracked columns.

    The result has the key, a 1-based ``version``, the tracked columns, ``valid_from``, ``valid_to``
    (the start of the next version, or null) and ``n_observations``. Rows with the same key and order
    value are assumed to be exact duplicates and count once. Keys must not be null.

    A non-skewed key needs one shuffle and a window. A key with more than ``max_rows_per_window``
    rows is range partitioned; its runs are computed per partition and then merged.
    """
    observations = df.select(
        F.col(key_col).alias("key"),
        F.col(order_col).alias("at"),
        F.struct(*tracked_cols).alias("state"),
    )
    skewed_counts = (
        observations.groupBy("key").count().where(F.col("count") > max_rows_per_window)
    )
    skewed_keys = broadcast_if_small(skewed_counts.select("key"))
    non_skewed_df = (
        observations.join(skewed_keys, "key", "anti").repartition("key").distinct()
    )
    history = _collapse_unchanged_rows(non_skewed_df, ["key"])
    if not skewed_keys.isEmpty():
        skewed_df = range_partition_with_index(
            observations.join(skewed_keys, "key", "semi").distinct(), ["key", "at"]
        )
        history = history.unionByName(
            _merge_runs_across_slices(
                _collapse_unchanged_rows(skewed_df, ["key", PARTITION_ID_COLUMN])
            )
        )
    return history.select(
        F.col("key").alias(key_col),
        F.col("version").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
        "n_observations",
    )


def _collapse_unchanged_rows(
    observations: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    partition_window = Window.partitionBy(*partition_cols)
    ordered_window = partition_window.orderBy("at")
    run_starts = observations.withColumns(
        {
            "changed": ~F.col("state").eqNullSafe(F.lag("state").over(ordered_window)),
            "place": F.row_number().over(ordered_window),
            "end": F.count("*").over(partition_window) + 1,
        }
    ).where("changed")
    next_run_position = F.coalesce(F.lead("place").over(ordered_window), "end")
    return run_starts.select(
        *partition_cols,
        F.row_number().over(ordered_window).alias("version"),
        "state",
        F.col("at").alias("valid_from"),
        F.lead("at").over(ordered_window).alias("valid_to"),
        (next_run_position - F.col("place")).alias("n_observations"),
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Renumber a key's runs across range partitions, merging runs split by a partition boundary."""
    partition_stats = runs.groupBy("key", PARTITION_ID_COLUMN).agg(
        F.count("*").alias("n_runs"),
        F.min("valid_from").alias("starts_at"),
        F.min_by("state", "version").alias("first_state"),
        F.max_by("state", "version").alias("last_state"),
    )
    ordered_window = Window.partitionBy("key").orderBy(PARTITION_ID_COLUMN)
    continues_previous_run = F.col("first_state").eqNullSafe(
        F.lag("last_state").over(ordered_window)
    )
    partition_offsets = partition_stats.withColumn(
        "n_new", F.col("n_runs") - continues_previous_run.cast("int")
    ).select(
        "key",
        PARTITION_ID_COLUMN,
        (F.sum("n_new").over(ordered_window) - F.col("n_runs")).alias("shift"),
        F.lead("starts_at").over(ordered_window).alias("next_slice_at"),
    )
    return (
        runs.join(partition_offsets, ["key", PARTITION_ID_COLUMN])
        .groupBy("key", (F.col("version") + F.col("shift")).alias("version"), "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(
                F.coalesce("valid_to", "next_slice_at"), PARTITION_ID_COLUMN
            ).alias("valid_to"),
            F.sum("n_observations").alias("n_observations"),
        )
    )
