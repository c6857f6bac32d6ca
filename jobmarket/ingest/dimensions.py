"""Build the company, location and skill dimensions from a batch and link vacancies to them.

Members are matched to stored rows by natural key rather than surrogate id, so ids stay stable
regardless of the order of later batches.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.joins import broadcast_if_small, join_skew_aware
from jobmarket.operators.surrogate_keys import (
    get_first_occurrences,
    assign_new_member_ids,
)
from jobmarket.schemas import COMPANIES, LOCATIONS, SKILLS, Table
from jobmarket.session import run_concurrently
from jobmarket.sources.tables import Tables


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its member extractor (``mentions``), natural key and id ordering."""

    table: Table
    mentions: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    order: tuple[str, ...] = ("seq",)

    def members(self, batch: DataFrame) -> DataFrame:
        """Return the first occurrence of each member in the batch, before ids are assigned."""
        return get_first_occurrences(self.mentions(batch), self.key, "seq")

    def new_rows(self, batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        """Return the rows to insert into ``stored``, or the batch's full dimension if omitted."""
        return assign_new_member_ids(self.members(batch), self.key, self.order, stored)


def _extract_companies(batch: DataFrame) -> DataFrame:
    """Extract companies. The dimension uses the website from the first posting, even if null."""
    return batch.select(F.col("company").alias("name"), "website", "seq").dropna(
        subset="name"
    )


def _extract_locations(batch: DataFrame) -> DataFrame:
    """Extract locations. An empty city is a valid dimension member."""
    return batch.select("country", F.col("location").alias("city"), "seq")


def _extract_skills(batch: DataFrame) -> DataFrame:
    """Extract skills with their array position, which breaks ties within a posting."""
    return batch.select(
        "seq", F.posexplode(F.array_distinct("skill_names")).alias("place", "name")
    )


COMPANY_DIM = Dimension(COMPANIES, _extract_companies, key=("name",))
LOCATION_DIM = Dimension(LOCATIONS, _extract_locations, key=("country", "city"))
SKILL_DIM = Dimension(SKILLS, _extract_skills, key=("name",), order=("seq", "place"))
DIMENSIONS = (COMPANY_DIM, LOCATION_DIM, SKILL_DIM)


def extract_dimension_members(batch: DataFrame) -> dict[str, DataFrame]:
    """Return the members of all three dimensions, keyed by table name."""
    return {dimension.table.name: dimension.members(batch) for dimension in DIMENSIONS}


def with_new_ids(
    members: Mapping[str, DataFrame], stored: Tables | None = None
) -> dict[str, DataFrame]:
    """Return each dimension's new rows with surrogate ids. Without ``stored``, all rows are new."""

    def assign_ids(dimension: Dimension) -> DataFrame:
        existing = stored.read(dimension.table) if stored else None
        return assign_new_member_ids(
            members[dimension.table.name], dimension.key, dimension.order, existing
        )

    tasks = {
        dimension.table.name: partial(assign_ids, dimension) for dimension in DIMENSIONS
    }
    return run_concurrently(members[SKILLS.name].sparkSession, tasks)


def build_skill_links(batch: DataFrame, skills: DataFrame) -> DataFrame:
    """Build the ``(h_id, skill_id, skill_name)`` bridge rows, using the ids in ``skills``."""
    skill_ids = skills.groupBy(F.col("name").alias("skill_name")).agg(
        F.min("id").alias("skill_id")
    )
    vacancy_skills = batch.select(
        "h_id", F.explode(F.array_distinct("skill_names")).alias("skill_name")
    )
    return join_skew_aware(vacancy_skills, skill_ids, "skill_name").select(
        "h_id", "skill_id", "skill_name"
    )


def estimate_max_links(batch: DataFrame) -> int:
    """Return an upper bound on the batch's skill link count without building the links."""
    return batch.agg(F.sum(F.array_size("skill_names"))).first()[0] or 0


def with_dimension_ids(
    batch: DataFrame, companies: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add ``company_id`` and ``location_id``. Each dimension must be unique on its natural key."""
    company_ids = companies.select(
        F.col("name").alias("company"), F.col("id").alias("company_id")
    )
    location_ids = locations.select(
        "country", F.col("city").alias("location"), F.col("id").alias("location_id")
    )
    with_company = batch.join(broadcast_if_small(company_ids), "company", "left")
    return with_company.join(
        broadcast_if_small(location_ids), ["country", "location"], "left"
    )
