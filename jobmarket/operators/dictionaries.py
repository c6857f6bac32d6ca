"""Whole-value replacement using manually maintained lookup dictionaries.

A value is matched exactly and replaced once, so chained or cyclic entries are safe.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark scans a map literal linearly, which is faster than a join only for small maps.
MAX_INLINE_ENTRIES = 1_000


@dataclass(frozen=True)
class InlineDictionary:
    """A small dictionary embedded in the query plan as a literal to avoid a join."""

    entries: Mapping[str, str]

    def translate(
        self,
        df: DataFrame,
        column: str,
        into: str | None = None,
        default: str | None = None,
    ) -> DataFrame:
        """Map a column's values. Null and unmapped values are kept unless ``default`` is set."""
        target = self._target(F.col(column))
        return df.withColumn(
            into or column, F.coalesce(target, _fallback(column, default))
        )

    def translate_list(self, df: DataFrame, column: str, key: str) -> DataFrame:
        """Map each element of an array column; ``key`` uniquely identifies a row."""

        def translate_element(value: Column) -> Column:
            # Most elements have no entry, and a hash set check is much faster than a map scan.
            return F.when(
                value.isin(list(self.entries)), self._target(value)
            ).otherwise(value)

        return df.withColumn(column, F.transform(column, translate_element))

    def keep_listed(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to rows whose ``column`` value is in the dictionary."""
        return df.where(F.col(column).isin(list(self.entries)))

    def _target(self, value: Column) -> Column:
        lookup_map = F.from_json(
            F.lit(json.dumps(dict(self.entries))), "map<string,string>"
        )
        return F.try_element_at(lookup_map, value)


@dataclass(frozen=True)
class TableDictionary:
    """Join-based equivalent of ``InlineDictionary`` for ``(source, target)`` tables of any size."""

    entries: DataFrame

    def translate(
        self,
        df: DataFrame,
        column: str,
        into: str | None = None,
        default: str | None = None,
    ) -> DataFrame:
        joined_df = df.join(self._renamed(), F.col(column) == F.col("_source"), "left")
        translated = F.coalesce("_target", _fallback(column, default))
        return joined_df.withColumn(into or column, translated).drop(
            "_source", "_target"
        )

    def translate_list(self, df: DataFrame, column: str, key: str) -> DataFrame:
        elements = df.select(key, F.posexplode(column).alias("place", "value"))
        ordered_values = F.sort_array(F.collect_list(F.struct("place", "value")))[
            "value"
        ]
        translated_df = (
            self.translate(elements, "value")
            .groupBy(key)
            .agg(ordered_values.alias("_translated"))
        )
        joined_df = df.join(translated_df, key, "left")
        return joined_df.withColumn(column, F.coalesce("_translated", column)).select(
            df.columns
        )

    def keep_listed(self, df: DataFrame, column: str) -> DataFrame:
        return df.join(self._renamed(), F.col(column) == F.col("_source"), "semi")

    def _renamed(self) -> DataFrame:
        return self.entries.select("source", "target").toDF("_source", "_target")


Dictionary = InlineDictionary | TableDictionary


def load_dictionaries(
    entries: DataFrame, names: Iterable[str], max_inline: int = MAX_INLINE_ENTRIES
) -> dict[str, Dictionary]:
    """Split a ``(dictionary, source, target)`` table into the named dictionaries.

    They are inlined if the whole table has at most ``max_inline`` entries, and joined otherwise.
    """
    head_rows = entries.take(max_inline + 1)
    if len(head_rows) > max_inline:
        return {
            name: TableDictionary(entries.where(F.col("dictionary") == name))
            for name in names
        }
    return {
        name: InlineDictionary(
            {row.source: row.target for row in head_rows if row.dictionary == name}
        )
        for name in names
    }


def _fallback(column: str, default: str | None) -> Column:
    return F.col(column) if default is None else F.lit(default)
