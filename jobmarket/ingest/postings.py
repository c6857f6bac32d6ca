"""Clean and deduplicate vacancy documents into a batch.

A *batch* has one row per vacancy: the warehouse columns, the employer's ``website``, the array
``skill_names``, and ``seq``, a unique sort key of any orderable type that defines arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions import fields
from jobmarket.functions.text import clean_text, join_list
from jobmarket.operators.ranking import first_per_key_skew_aware
from jobmarket.schemas import VACANCIES


def get_valid_postings(postings: DataFrame) -> DataFrame:
    """Return the postings with a valid id, adding it as the numeric column ``h_id``."""
    valid_postings = postings.where(fields.is_vacancy_id(F.col("id")))
    return valid_postings.withColumn("h_id", F.col("id").try_cast("long"))


def get_invalid_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that cannot be stored because they lack a valid id."""
    return postings.where(~fields.is_vacancy_id(F.col("id")))


def get_first_versions(postings: DataFrame) -> DataFrame:
    """Return the earliest fetched version of each vacancy."""
    return first_per_key_skew_aware(get_valid_postings(postings), ["h_id"], ["seq"])


def latest_versions(postings: DataFrame) -> DataFrame:
    return first_per_key_skew_aware(
        get_valid_postings(postings), ["h_id"], [F.desc("seq")]
    )


def flatten(
    documents: DataFrame,
    home_country: str = fields.DEFAULT_COUNTRY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten and clean documents that have ``seq`` and ``h_id``; ``keep`` columns pass through."""
    country, city = fields.split_country_and_city(F.col("area.name"), home_country)
    category = fields.category(F.col("professional_roles"), F.col("specializations"))
    return documents.withColumns(
        {
            "title": clean_text("name"),
            "skill_names": fields.extract_skill_names(F.col("key_skills")),
        }
    ).select(
        "seq",
        "h_id",
        "title",
        fields.position(F.col("title")).alias("position"),
        category.alias("category"),
        fields.publish_date(F.col("published_at")).alias("publish_date"),
        clean_text("employer.name").alias("company"),
        join_list("skill_names").alias("skills"),
        country.alias("country"),
        city.alias("location"),
        F.col("salary.from").alias("min_salary"),
        F.col("salary.to").alias("max_salary"),
        "salary.currency",
        F.col("employer.alternate_url").alias("website"),
        "skill_names",
        *keep,
    )


def clean_batch(
    postings: DataFrame, home_country: str = fields.DEFAULT_COUNTRY
) -> DataFrame:
    """Build a batch from postings, deduplicating first to skip text cleaning on later versions."""
    return flatten(get_first_versions(postings), home_country)


def triage(
    postings: DataFrame, home_country: str = fields.DEFAULT_COUNTRY
) -> DataFrame:
    """Return the batch and the invalid postings in a single pass.

    Each invalid posting appears once, with a null ``h_id`` and its full record in ``rejected``.
    """
    has_valid_id = fields.is_vacancy_id(F.col("id"))
    keyed_postings = postings.withColumns(
        {
            "h_id": F.when(has_valid_id, F.col("id").try_cast("long")),
            "rejected_seq": F.when(~has_valid_id, F.col("seq")),
            "rejected": F.when(~has_valid_id, F.struct(*postings.columns)),
        }
    )
    deduplicated = first_per_key_skew_aware(
        keyed_postings, ["h_id", "rejected_seq"], ["seq"]
    )
    return flatten(deduplicated, home_country, keep=["rejected"])


def preview(postings: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` vacancies of the batch in arrival order.

    Selection uses only the id columns, so full documents are read only for the selected vacancies.
    """
    first_seen = (
        get_valid_postings(postings).groupBy("h_id").agg(F.min("seq").alias("seq"))
    )
    earliest_seqs = [row.seq for row in first_seen.orderBy("seq").take(n)]
    batch = clean_batch(postings.where(F.col("seq").isin(earliest_seqs)))
    return batch.select("seq", *VACANCIES.columns).orderBy("seq")
