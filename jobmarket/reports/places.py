"""Vacancy counts rolled up to every level of the area hierarchy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.operators.joins import broadcast_if_small
from jobmarket.operators.ranking import first_per_key


def roll_up(nodes: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Count each node's direct vacancies, and the vacancies and companies in its subtree.

    ``nodes`` is a single flattened area tree. A vacancy maps to the first node matching its city
    name. Vacancies are pre-aggregated by city and company before the join fans out to ancestors.
    """
    counts = (
        vacancies.groupBy("location", "company")
        .count()
        .join(broadcast_if_small(_find_ancestors(nodes)), "location")
        .groupBy("visit_order")
        .agg(
            F.sum(F.when(F.col("is_home"), F.col("count"))).alias("own_count"),
            F.sum("count").alias("total_count"),
            F.count_distinct("company").alias("company_count"),
        )
    )
    node_attributes = nodes.select("visit_order", "area_id", "name", "depth")
    return node_attributes.join(counts, "visit_order", "left").fillna(0)


def _find_ancestors(nodes: DataFrame) -> DataFrame:
    """Map each ``location`` name to its first node (flagged ``is_home``) and that node's ancestors.

    In preorder, a node's ancestor at a given depth is the last preceding node at that depth.
    """
    ancestor_lookups = first_per_key(
        nodes.dropna(subset="name"), ["name"], ["visit_order"]
    ).select(
        "visit_order",
        F.explode(F.sequence(F.lit(0), "depth")).alias("depth"),
        F.col("name").alias("location"),
    )
    node_order = F.when(F.isnull("location"), F.col("visit_order"))
    return (
        ancestor_lookups.unionByName(
            nodes.select("visit_order", "depth"), allowMissingColumns=True
        )
        .withColumn(
            "above",
            F.max(node_order).over(Window.partitionBy("depth").orderBy("visit_order")),
        )
        .dropna(subset="location")
        .withColumn("is_home", F.col("above") == F.col("visit_order"))
        .select("location", F.col("above").alias("visit_order"), "is_home")
    )
