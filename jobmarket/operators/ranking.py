"""Top-k selection over a whole DataFrame or per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.operators import partitions

Order = Sequence[Column | str]

# A key is hot if its rows would fill a tenth of a partition.
SAMPLES_PER_TASK = 200
HOT_KEY_SAMPLES = 20


def top_rows(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_per_key(
    df: DataFrame, key: Sequence[str], order: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows per key, with their rank.

    Spark applies the limit on the map side too (``WindowGroupLimit``), so however many rows a key
    has, each task sends at most ``k`` of them through the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked_df.where(F.col(rank_col) <= k)


def first_per_key(df: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key. Unlike ``dropDuplicates``, ``order`` determines which row is kept."""
    return top_per_key(df, key, order, 1, "_rank").drop("_rank")


def first_per_key_skew_aware(
    df: DataFrame, key: Sequence[str], order: Order
) -> DataFrame:
    """Run ``first_per_key`` with balanced partitions, for wide rows whose keys are cheap to read.

    The map-side limit sorts a whole input split, which is many times larger in memory than on
    disk. That is only worthwhile for hot keys, of which sampling finds at most ten per task. All
    other rows are shuffled before they are sorted. The result does not depend on the sample.
    """
    n_rows = df.count()
    if n_rows <= partitions.WIDE_ROWS_PER_TASK:
        return first_per_key(df, key, order)
    key_hash = F.xxhash64(*key)
    fraction = min(SAMPLES_PER_TASK / partitions.WIDE_ROWS_PER_TASK, 1.0)
    sample_counts = (
        df.select(key_hash.alias("label"))
        .sample(fraction, seed=0)
        .groupBy("label")
        .count()
    )
    hot_key_hashes = [
        row.label
        for row in sample_counts.where(F.col("count") >= HOT_KEY_SAMPLES).collect()
    ]
    if hot_key_hashes:
        deduplicated_hot_df = first_per_key(
            df.where(key_hash.isin(hot_key_hashes)), key, order
        )
        df = df.where(~key_hash.isin(hot_key_hashes)).unionByName(deduplicated_hot_df)
    return first_per_key(
        df.repartition(partitions.num_partitions_for_schema(df, n_rows), *key),
        key,
        order,
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest count, breaking ties by the smallest value."""
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))
