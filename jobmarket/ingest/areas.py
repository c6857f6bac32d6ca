"""Parse the job board's area hierarchy, landed as one JSON array per snapshot.

The body is split into one flat part per node. The parts already appear in depth-first order in the
text, so no per-level iteration is needed and there is no depth limit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.functions.strict_json import split_array_by_depth, start_of_part
from jobmarket.sources.storage import checkpoint

# Substrings of the target country's name, in its Latin and Cyrillic spellings.
DEFAULT_AREA_HINTS = ("uzbekistan", "ўзбекистон", "uzbek")

NODE_SCHEMA = "id STRING, name STRING, areas ARRAY<STRING>, items ARRAY<STRING>"
# One nesting level for the node object and one for its child arrays.
LEVELS_PER_NODE = 2


def flatten(area_trees: DataFrame) -> DataFrame:
    """Flatten each snapshot to one row per node, with its depth-first ``visit_order``.

    Children come from ``areas``, falling back to ``items`` if there are none. A non-object child
    becomes a node with a null id and name. A body that is not a JSON array produces no rows.
    """
    parts = _split_area_trees(area_trees)
    edges = parts.select(
        "snapshot_id",
        F.col("start").alias("parent_start"),
        F.col("area_id").alias("parent_id"),
        "depth",
        F.posexplode(F.transform("children", start_of_part)).alias("place", "start"),
    )
    candidate_nodes = parts.where(F.col("depth") > 0).drop("depth")

    # A child without its own part is ordered directly after its previous sibling.
    sibling_window = Window.partitionBy("snapshot_id", "parent_start").orderBy("place")
    position = F.coalesce("start", F.max("end").over(sibling_window), "parent_start")
    dfs_window = Window.partitionBy("snapshot_id").orderBy(
        "position", F.isnull("start"), "place"
    )
    # Skip parts that are not referenced as a child, along with their descendants.
    skip_until = F.max(F.when(F.isnull("place"), F.col("end"))).over(dfs_window)
    return (
        edges.join(candidate_nodes, ["snapshot_id", "start"], "full")
        .withColumn("position", position)
        .withColumn(
            "is_visited", F.coalesce(F.col("position") > skip_until, F.lit(True))
        )
        .where("is_visited")
        .select(
            "snapshot_id",
            F.row_number().over(dfs_window).cast("long").alias("visit_order"),
            "area_id",
            "name",
            "parent_id",
            "depth",
            F.coalesce(F.array_size("children"), F.lit(0)).alias("n_children"),
        )
    )


def find_area(
    area_trees: DataFrame, hints: Sequence[str] = DEFAULT_AREA_HINTS
) -> DataFrame:
    """Find each snapshot's first node (depth-first) whose name contains a hint, ignoring case."""
    lowercase_hints = F.array(*(F.lit(hint.lower()) for hint in hints))
    first_matches = (
        flatten(area_trees)
        .where(F.exists(lowercase_hints, lambda hint: F.lower("name").contains(hint)))
        .groupBy("snapshot_id")
        .agg(
            F.min_by(F.struct("area_id", "name", "depth"), "visit_order").alias("area")
        )
    )
    return area_trees.join(first_matches, "snapshot_id", "left").select(
        "snapshot_id", "area.*"
    )


def get_latest_areas(area_trees: DataFrame) -> DataFrame:
    """Return the nodes of the latest non-empty snapshot."""
    nodes = checkpoint(flatten(area_trees))
    return nodes.where(
        F.col("snapshot_id") == nodes.agg(F.max("snapshot_id")).first()[0]
    )


def _split_area_trees(area_trees: DataFrame) -> DataFrame:
    """Return one row per candidate node, plus the array of root nodes at depth 0."""
    node = F.col("node")
    children = (
        F.when(F.col("depth") == 0, F.from_json("text", "ARRAY<STRING>"))
        .when(F.size(node["areas"]) > 0, node["areas"])
        .otherwise(node["items"])
    )
    return checkpoint(
        area_trees.repartition("snapshot_id")
        .select(
            "snapshot_id",
            F.inline(split_array_by_depth(F.col("body"), LEVELS_PER_NODE)),
        )
        .withColumn("node", F.from_json("text", NODE_SCHEMA))
        .withColumns(
            {"area_id": node["id"], "name": node["name"], "children": children}
        )
        .drop("text", "node")
    )
