"""Normalize a batch into five self-contained tables, with dimension ids starting at 1."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.ingest import dimensions
from jobmarket.ingest.postings import triage
from jobmarket.schemas import SKILLS, VACANCIES, VACANCY_SKILL
from jobmarket.session import run_concurrently
from jobmarket.sources.storage import staged
from jobmarket.sources.tables import set_aside, write_table


def build_batch_tables(
    batch: DataFrame, members: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build the five tables from a staged batch and its dimension members, keyed by table name."""
    dimension_tables = dimensions.with_new_ids(members)
    links = dimensions.build_skill_links(batch, dimension_tables[SKILLS.name])
    return {
        **dimension_tables,
        VACANCIES.name: batch.select(VACANCIES.columns),
        VACANCY_SKILL.name: links.select(VACANCY_SKILL.columns),
    }


@contextmanager
def staged_batch(
    spark: SparkSession, postings: DataFrame, quarantine_dir: str
) -> Iterator[DataFrame]:
    """Stage the batch for the duration of the context, quarantining postings without a valid id."""
    with staged(spark, triage(postings)) as staged_df:
        rejected_df = staged_df.where(F.isnull("h_id")).select("rejected.*")
        set_aside(rejected_df, quarantine_dir, "postings", key=["seq"])
        yield staged_df.where(F.isnotnull("h_id")).drop("rejected")


def normalize(postings: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the postings to a new directory as five normalized tables and return the written tables.

    Invalid postings go to the ``quarantine`` subdirectory. An empty batch writes no tables.
    """
    spark = postings.sparkSession
    with staged_batch(spark, postings, f"{output_dir}/quarantine") as batch:
        if batch.isEmpty():
            return {}
        return run_concurrently(
            spark,
            {
                name: partial(write_table, df, output_dir, name)
                for name, df in build_batch_tables(
                    batch, dimensions.extract_dimension_members(batch)
                ).items()
            },
        )
