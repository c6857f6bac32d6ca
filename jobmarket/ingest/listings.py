"""Select valid search pages and extract the vacancy ids they list.

Pages can be heavily skewed by crawl, so no step processes a whole crawl at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.dates import utc_date
from jobmarket.operators.joins import broadcast_if_small
from jobmarket.operators.ordering import with_running_total
from jobmarket.operators.ranking import first_per_key
from jobmarket.sources.storage import checkpoint

HTTP_OK = 200
PAGES_PER_BLOCK = 64


def is_successful() -> Column:
    """Check whether a request returned HTTP 200. The status is null after a network failure."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def compute_crawl_cutoffs(search_pages: DataFrame) -> DataFrame:
    """Return each crawl's page cutoff as ``(crawl_id, pages_kept, stop_reason)``.

    A crawl ends before its first ``missing``, ``failed`` or ``empty`` page. It also ends when it is
    ``capped`` or ``complete`` according to the limits on page 0, which never exclude page 0 itself.
    """
    is_first_page = F.col("page") == 0
    crawls = (
        _find_page_errors(search_pages)
        .groupBy("crawl_id")
        .agg(
            F.min(F.when(F.col("fault").isNotNull(), F.struct("page", "fault"))).alias(
                "first_bad"
            ),
            F.max(F.when(is_first_page, F.coalesce("pages", F.lit(1)))).alias(
                "declared"
            ),
            F.max(F.when(is_first_page, F.col("max_pages"))).alias("cap"),
        )
    )
    cutoff = F.least("first_bad.page", F.greatest(F.lit(1), F.least("declared", "cap")))
    stop_reason = (
        F.when((cutoff > 0) & (cutoff >= F.col("cap")), "capped")
        .when((cutoff > 0) & (cutoff >= F.col("declared")), "complete")
        .otherwise(F.col("first_bad.fault"))
    )
    return crawls.select(
        "crawl_id", cutoff.alias("pages_kept"), stop_reason.alias("stop_reason")
    )


def _find_page_errors(search_pages: DataFrame) -> DataFrame:
    """Return the error, if any, for page 0, each requested page and the page after it.

    These candidates always include a crawl's first missing page, so no sort is needed to find it.
    """
    requested_page = F.col("page").cast("long")
    candidates = search_pages.withColumns(
        {
            "requested": requested_page,
            "page": F.explode(F.array(F.lit(0), requested_page, requested_page + 1)),
        }
    ).where(F.col("page") >= 0)
    is_requested = F.col("page") == F.col("requested")
    success_seq = F.when(is_requested & is_successful(), F.col("seq"))
    error = (
        F.when(~F.bool_or(is_requested), "missing")
        .when(F.min(success_seq).isNull(), "failed")
        .when(
            F.min_by(F.coalesce(F.array_size("items"), F.lit(0)), success_seq) == 0,
            "empty",
        )
    )
    return candidates.groupBy("crawl_id", "page").agg(
        error.alias("fault"),
        F.min_by("pages", success_seq).alias("pages"),
        F.min_by("max_pages", success_seq).alias("max_pages"),
    )


def get_valid_pages(search_pages: DataFrame) -> DataFrame:
    """Return ``(crawl_id, page, seq, ids)``: the first successful response per page below the cutoff."""
    first_responses = first_per_key(
        search_pages.where(is_successful() & (F.col("page") >= 0)).select(
            "crawl_id", "page", "seq", F.col("items.id").alias("ids")
        ),
        ["crawl_id", "page"],
        ["seq"],
    )
    # Salt the join by replicating the cutoff per block of pages, so long crawls do not cause skew.
    blocks = F.sequence(F.lit(0), F.floor(F.col("pages_kept") / PAGES_PER_BLOCK))
    cutoffs = compute_crawl_cutoffs(search_pages).withColumn("block", F.explode(blocks))
    return (
        first_responses.withColumn("block", F.floor(F.col("page") / PAGES_PER_BLOCK))
        .join(cutoffs, ["crawl_id", "block"])
        .where(F.col("page") < F.col("pages_kept"))
        .select(first_responses.columns)
    )


def get_first_listings(pages: DataFrame) -> DataFrame:
    """Return each id's first listing per crawl: ``(crawl_id, vacancy_id, page, position, n_listings)``."""
    sort_key = F.shiftleft(F.col("page").cast("long"), 32) + F.col("position")
    return (
        _explode_items(pages)
        .groupBy("crawl_id", "vacancy_id")
        .agg(
            F.min("page").alias("page"),
            F.min_by("position", sort_key).alias("position"),
            F.count("*").alias("n_listings"),
        )
    )


def get_ordered_listings(pages: DataFrame) -> DataFrame:
    """Return every id on the valid pages with its per-crawl ``list_order`` and ``is_first`` flag."""
    pages = checkpoint(pages)
    indexed_ids = F.transform(
        "ids",
        lambda vacancy_id, index: F.struct(
            index.alias("position"), vacancy_id.alias("vacancy_id")
        ),
    )
    items = F.filter(indexed_ids, lambda item: item["vacancy_id"].isNotNull()).alias(
        "items"
    )
    pages_with_counts = pages.select("crawl_id", "page", items).withColumn(
        "n_ids", F.size("items")
    )
    listings = (
        with_running_total(pages_with_counts, "n_ids", ["page"], within=["crawl_id"])
        .select("*", F.posexplode("items").alias("index", "item"))
        .select(
            "crawl_id",
            "page",
            "item.*",
            (F.col("running_total") - F.col("n_ids") + F.col("index") + 1).alias(
                "list_order"
            ),
        )
    )
    join_keys = ["crawl_id", "page", "position"]
    first_listings = get_first_listings(pages).select(
        *join_keys, F.lit(True).alias("is_first")
    )
    return listings.join(broadcast_if_small(first_listings), join_keys, "left").fillna(
        {"is_first": False}
    )


def compute_lifetimes(search_pages: DataFrame) -> DataFrame:
    """Compute when each id was first and last seen on any successful page, and its days unseen.

    The warehouse never expires vacancies, so this is how open and closed ones are distinguished.
    """
    successful_pages = search_pages.where(is_successful()).select(
        "crawl_id", "fetched_at", F.array_compact("items.id").alias("ids")
    )
    max_fetched_at = (
        successful_pages.where(F.size("ids") > 0).select(F.max("fetched_at")).scalar()
    )
    return (
        successful_pages.withColumn("vacancy_id", F.explode("ids"))
        .groupBy("vacancy_id")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count_distinct("crawl_id").alias("n_crawls"),
        )
        .select(
            "vacancy_id",
            "first_seen",
            "last_seen",
            (F.datediff(utc_date("last_seen"), utc_date("first_seen")) + 1).alias(
                "days_listed"
            ),
            "n_crawls",
            F.datediff(utc_date(max_fetched_at), utc_date("last_seen")).alias(
                "days_unseen"
            ),
        )
    )


def _explode_items(pages: DataFrame) -> DataFrame:
    items = pages.select(
        "crawl_id", "page", F.posexplode("ids").alias("position", "vacancy_id")
    )
    return items.where(F.col("vacancy_id").isNotNull())
