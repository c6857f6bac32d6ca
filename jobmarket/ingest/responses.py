"""Parse and validate raw vacancy detail responses."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from jobmarket.functions.fields import is_vacancy_id
from jobmarket.functions.strict_json import parse_object
from jobmarket.ingest.listings import is_successful
from jobmarket.schemas import MONEY, document_fields, build_struct

ACCEPTED = "accepted"

REQUEST_COLUMNS = ("seq", "crawl_id", "vacancy_id", "fetched_at", "http_status")
SALARY_BOUNDS = ("salary.from", "salary.to")


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse batch or streaming responses without failing on bad bodies or removing duplicates.

    ``outcome`` is the first match among ``failed`` (not HTTP 200), ``empty``, ``malformed`` (not a
    JSON object with the expected schema), ``no_id`` and ``accepted``. Accepted rows have ``h_id``
    and the typed ``document``; rejected rows retain the raw ``body``. If a salary amount overflows
    its type, it is set to null in the document and the accepted row also retains its ``body``.
    """
    parsed_body = F.when(is_successful(), _parse_body())
    # The generator stops Spark from inlining the parse into downstream filters on the outcome.
    parsed_df = responses_df.withColumn("document", F.explode(F.array(parsed_body)))

    document = F.col("document")
    is_malformed = document.isNull()
    has_overflow = F.lit(False)
    for bound in SALARY_BOUNDS:
        amount = F.col(f"document.{bound}")
        is_malformed |= _is_non_numeric(amount)
        is_present = amount.isNotNull() & ~F.is_variant_null(amount)
        has_overflow |= is_present & amount.try_cast(MONEY).isNull()
        document = document.withField(bound, amount.try_cast(MONEY))
    outcome = (
        F.when(~is_successful(), "failed")
        .when(F.coalesce("body", F.lit("")) == "", "empty")
        .when(is_malformed, "malformed")
        .when(~is_vacancy_id(F.col("document.id")), "no_id")
        .otherwise(ACCEPTED)
    )
    return parsed_df.withColumn("outcome", outcome).select(
        *REQUEST_COLUMNS,
        "outcome",
        F.when(is_accepted(), F.col("document.id").try_cast("long")).alias("h_id"),
        F.when(is_accepted(), document).alias("document"),
        F.when(~is_accepted() | has_overflow, F.col("body")).alias("body"),
    )


def is_accepted() -> Column:
    return F.col("outcome") == ACCEPTED


def get_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return accepted documents with all posting columns and the raw ``body``, if retained."""
    return parsed_df.where(is_accepted()).select(*REQUEST_COLUMNS, "document.*", "body")


def get_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return rejected responses with the rejection ``reason`` and the raw body."""
    return parsed_df.where(~is_accepted()).select(
        *REQUEST_COLUMNS, F.col("outcome").alias("reason"), "body"
    )


def get_error_records(parsed_df: DataFrame) -> DataFrame:
    """Return rejected responses, plus accepted responses whose salary amount overflowed."""
    has_overflow = is_accepted() & F.col("body").isNotNull()
    outcome = F.when(has_overflow, "amount_too_large").otherwise(F.col("outcome"))
    return get_rejected(parsed_df.withColumn("outcome", outcome))


def summarize_responses(parsed_df: DataFrame) -> DataFrame:
    """Return one row per distinct response, with the main fields (uncleaned) if it was accepted."""
    n_skills = F.coalesce(F.array_size("document.key_skills"), F.lit(0))
    return parsed_df.select(
        "seq",
        "outcome",
        "h_id",
        "document.name",
        "document.published_at",
        F.col("document.employer.name").alias("employer_name"),
        F.col("document.area.name").alias("area_name"),
        F.col("document.salary.from").alias("salary_from"),
        F.col("document.salary.to").alias("salary_to"),
        "document.salary.currency",
        F.when(is_accepted(), n_skills).alias("n_skills"),
    ).distinct()


@cache
def _parse_body() -> Column:
    """Parse the body, reading amounts as variants so Spark does not coerce "500" to a decimal."""
    return parse_object(
        F.col("body"), build_struct(**document_fields(amount=VariantType()))
    )


def _is_non_numeric(value: Column) -> Column:
    return F.schema_of_variant(value).rlike("^(STRING|BOOLEAN|ARRAY|OBJECT)")
