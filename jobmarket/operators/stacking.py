"""Union multiple DataFrames that have the same columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, adding each one's name in a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
