"""Join a crawl's search pages with its detail responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.ingest import listings
from jobmarket.ingest.responses import is_accepted
from jobmarket.operators.ranking import first_per_key, first_per_key_skew_aware

FOUND = "found"
LISTING_KEY = ["crawl_id", "vacancy_id"]


def match_listings(search_pages: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Match each listed id to its first accepted response in the same crawl.

    ``status`` is ``found``, ``rejected`` if no response was accepted, or ``missing`` if there was
    no response. A successful retry therefore overrides a failure. ``h_id`` comes from the response
    body and may differ from the requested id.
    """
    accepted_seq = F.when(is_accepted(), F.col("seq"))
    response_summary = parsed_responses.groupBy(LISTING_KEY).agg(
        F.when(F.bool_or(is_accepted()), FOUND).otherwise("rejected").alias("status"),
        F.min(accepted_seq).alias("detail_seq"),
        F.min_by("h_id", accepted_seq).alias("h_id"),
    )
    first_listings = listings.get_first_listings(listings.get_valid_pages(search_pages))
    return first_listings.join(response_summary, LISTING_KEY, "left").fillna(
        {"status": "missing"}
    )


def get_unmatched_listings(matches: DataFrame) -> DataFrame:
    """Return the listings that have no accepted response and would need to be refetched."""
    return matches.where(F.col("status") != FOUND).select(
        *LISTING_KEY, "page", "position", "status"
    )


def get_first_documents(matches: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Return each vacancy's first document by listing order, which becomes its ``seq``.

    Vacancies are deduplicated on a narrow projection, so the documents are shuffled only once.
    """
    matched_keys = matches.where(F.col("status") == FOUND).select(
        "h_id", F.struct("crawl_id", "page", "position").alias("seq"), "detail_seq"
    )
    documents = parsed_responses.where(is_accepted()).select(
        F.col("seq").alias("detail_seq"), "document"
    )
    return (
        first_per_key(matched_keys, ["h_id"], ["seq"])
        .join(
            first_per_key_skew_aware(documents, ["detail_seq"], ["detail_seq"]),
            "detail_seq",
        )
        .select("seq", "h_id", "document.*")
    )


def summarize_crawls(search_pages: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Return each crawl's page cutoff, stop reason, and listing and document counts."""
    counts = (
        match_listings(search_pages, parsed_responses)
        .groupBy("crawl_id")
        .agg(
            F.sum("n_listings").alias("ids_listed"),
            F.count("*").alias("ids_distinct"),
            F.count("detail_seq").alias("documents_found"),
        )
    )
    return (
        listings.compute_crawl_cutoffs(search_pages)
        .join(counts, "crawl_id", "left")
        .fillna(0)
    )
