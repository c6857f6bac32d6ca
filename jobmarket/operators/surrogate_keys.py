"""Assign consecutive surrogate keys to dimension members in order of first occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.ordering import number_rows
from jobmarket.operators.partitions import num_partitions_for_schema
from jobmarket.sources.storage import checkpoint_with_count


def get_first_occurrences(
    df: DataFrame, key: Sequence[str], order_col: str
) -> DataFrame:
    """Return the earliest row per key by ``order_col``, which must be unique within each key."""
    value_cols = [column for column in df.columns if column not in (*key, order_col)]
    return df.groupBy(*key).agg(
        F.min(order_col).alias(order_col),
        *(F.min_by(column, order_col).alias(column) for column in value_cols),
    )


def assign_new_member_ids(
    members: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return members whose key is not in ``existing_df``, replacing ``order`` columns with ``id``.

    New ids continue from the maximum existing id, so previously assigned ids never change.
    """
    max_id = 0
    if existing_df is not None:
        max_id, n_existing = existing_df.agg(
            F.zeroifnull(F.max("id")), F.count("*")
        ).first()
        # Without a checkpoint, Spark would join before grouping and sort a key's rows in one task.
        members, n_members = checkpoint_with_count(members)
        n_partitions = num_partitions_for_schema(members, max(n_members, n_existing))
        existing_keys = (
            existing_df.select(*key).repartition(n_partitions, *key).hint("merge")
        )
        members = members.join(existing_keys, list(key), "anti")
    return number_rows(members, order, "id").select(
        (F.col("id") + max_id).alias("id"),
        *(column for column in members.columns if column not in order),
    )
