"""Join a very large table with one that is usually small, but not guaranteed to be."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampType,
)

from jobmarket.operators import partitions
from jobmarket.operators.partitions import (
    num_partitions_for_rows,
    num_partitions_for_schema,
)
from jobmarket.operators.ranking import HOT_KEY_SAMPLES, SAMPLES_PER_TASK
from jobmarket.sources.storage import checkpoint, checkpoint_with_count

MAX_BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 32
FIELD_BYTES = 8
SALT_COLUMN = "_piece"
SALT_COUNT_COLUMN = "_pieces"


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the lookup side of a join and hint a join strategy from its measured size.

    Spark relies on size estimates that ignore the effect of filters and explodes, so it may
    shuffle the large side to join a handful of rows, or even broadcast the large side.

    Above ``max_bytes`` a sort-merge join is used. Adaptive execution can then split a skewed key,
    which it could not do if the lookup came directly from an aggregation on that key.
    """
    materialized_df, n_bytes = _materialize_with_size(lookup_df)
    return materialized_df.hint("broadcast" if n_bytes <= max_bytes else "merge")


def join_skew_aware(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join narrow rows with a lookup, keeping partitions balanced under key skew.

    A small lookup is broadcast. Otherwise a sample sets the partition count and detects hot keys,
    which are salted, with their lookup rows replicated for each salt. Spark would split such a key
    only once it has millions of rows. The result does not depend on the sample.
    """
    materialized_df, n_bytes = _materialize_with_size(lookup_df)
    if n_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(materialized_df.hint("broadcast"), key)

    fraction = min(SAMPLES_PER_TASK / partitions.NARROW_ROWS_PER_TASK, 1.0)
    sample_df, n_sampled = checkpoint_with_count(
        rows.select(key).sample(fraction, seed=0)
    )
    width = num_partitions_for_rows(
        rows.sparkSession, round(n_sampled / fraction), partitions.NARROW_ROWS_PER_TASK
    )
    salt_counts = sample_df.groupBy(key).agg(
        F.ceil(F.count("*") / HOT_KEY_SAMPLES).alias(SALT_COUNT_COLUMN)
    )
    hot_keys = broadcast_if_small(salt_counts.where(F.col(SALT_COUNT_COLUMN) > 1))
    n_salts = F.coalesce(SALT_COUNT_COLUMN, F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = df.join(hot_keys, key, "left").select(
            *df.columns, salt.alias(SALT_COLUMN)
        )
        return salted_df.repartition(width, key, SALT_COLUMN)

    salted_rows = salt_and_repartition(rows, F.pmod(F.xxhash64(*rows.columns), n_salts))
    replicated_lookup = salt_and_repartition(
        materialized_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [key, SALT_COLUMN]).drop(
        SALT_COLUMN
    )


def prepare_join_keys(keys_df: DataFrame, width: int) -> DataFrame:
    """Materialize the right side of a semi or anti join on all of its columns.

    A small key set is broadcast. A large one is shuffled into at least ``width`` partitions, and
    Spark then shuffles the other side to match.
    """
    materialized_df, n_bytes = _materialize_with_size(keys_df)
    if n_bytes <= MAX_BROADCAST_BYTES:
        return materialized_df.hint("broadcast")
    width = max(
        width, num_partitions_for_schema(materialized_df, materialized_df.count())
    )
    return materialized_df.repartition(width, *materialized_df.columns).hint("merge")


class KeyScope:
    """The ids of a batch, used to prune much larger stored tables before comparing with them.

    A plain anti join would read and shuffle every stored key for even the smallest batch. Instead,
    the id range is pushed down to the stored table's scan. The remaining rows are filtered to the
    exact ids with a broadcast join, or else a bucketed join.
    """

    def __init__(self, batch_df: DataFrame, id_col: str) -> None:
        self.ids = batch_df.select(id_col)
        min_id, max_id, self.n_ids = batch_df.agg(
            F.min(id_col), F.max(id_col), F.count("*")
        ).first()
        self.in_range = F.col(id_col).between(min_id, max_id)
        # Spark underestimates the size of one column of a wide table and would broadcast it.
        if self.n_ids * (ROW_OVERHEAD_BYTES + FIELD_BYTES) > MAX_BROADCAST_BYTES:
            self.ids = self.ids.hint("merge")

    def restrict(self, existing_df: DataFrame) -> DataFrame:
        return existing_df.where(self.in_range).join(self.ids, self.ids.columns, "semi")

    def not_stored(
        self,
        rows: DataFrame,
        existing_df: DataFrame,
        key: Sequence[str],
        most_rows: int | None = None,
    ) -> DataFrame:
        """Return the batch rows whose key is not in ``existing_df``.

        If an id can have several rows, pass ``most_rows``, an upper bound on the total row count,
        to size the partitions.
        """
        width = num_partitions_for_schema(rows, most_rows or self.n_ids)
        return rows.join(
            prepare_join_keys(self.restrict(existing_df).select(*key), width),
            list(key),
            "anti",
        )


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    field_sizes = (
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    observation = Observation()
    total_bytes = F.sum(sum(field_sizes, F.lit(ROW_OVERHEAD_BYTES))).alias("bytes")
    materialized_df = checkpoint(df.observe(observation, total_bytes))
    return materialized_df, observation.get["bytes"] or 0


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (NumericType, BooleanType, DateType, TimestampType)):
        return F.lit(FIELD_BYTES)
    return F.coalesce(F.octet_length(column.cast("string")), F.lit(0)) + FIELD_BYTES
