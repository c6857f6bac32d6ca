"""Queries over the landing tables in a data directory: crawls, areas and cleaned postings."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions import fields
from jobmarket.functions.text import null_if_empty
from jobmarket.ingest import areas, crawls, dimensions, listings, postings, responses
from jobmarket.schemas import VACANCIES
from jobmarket.session import run_concurrently
from jobmarket.sources.storage import checkpoint
from jobmarket.sources.tables import open_folder


def listing_page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's valid search pages with the selected response and its item count."""
    pages = listings.get_valid_pages(open_folder(spark, data_dir).search_pages)
    return pages.select("crawl_id", "page", "seq", F.size("ids").alias("n_items"))


def listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's vacancy ids, numbered in search result order."""
    pages = listings.get_valid_pages(open_folder(spark, data_dir).search_pages)
    return listings.get_ordered_listings(pages)


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each vacancy stayed in the search results."""
    return listings.compute_lifetimes(open_folder(spark, data_dir).search_pages)


def listed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's listed ids with their accepted detail response, if any."""
    tables = open_folder(spark, data_dir)
    parsed_responses = responses.parse_responses(tables.detail_responses)
    return crawls.match_listings(tables.search_pages, parsed_responses).drop(
        "n_listings"
    )


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's page cutoff, stop reason, and listing and document counts."""
    tables = open_folder(spark, data_dir)
    return crawls.summarize_crawls(
        tables.search_pages, responses.parse_responses(tables.detail_responses)
    )


def area_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every snapshot of the area hierarchy to one row per node."""
    return areas.flatten(open_folder(spark, data_dir).area_trees)


def area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the area to crawl in each snapshot of the area hierarchy."""
    return areas.find_area(open_folder(spark, data_dir).area_trees)


def dedupe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting retained for each vacancy after deduplication."""
    deduplicated = postings.get_first_versions(open_folder(spark, data_dir).postings)
    return deduplicated.select("h_id", "seq", "id", "name")


def flatten_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat row per distinct fetch of a vacancy, including later versions."""
    valid_postings = postings.get_valid_postings(open_folder(spark, data_dir).postings)
    return postings.flatten(valid_postings).drop("skill_names").distinct()


def vacancy_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch in the warehouse schema without writing anything."""
    return _load_batch(spark, data_dir).select(VACANCIES.columns)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five vacancies of the batch in arrival order."""
    return postings.preview(open_folder(spark, data_dir).postings)


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy's title, company and category with normalized whitespace."""
    return _load_batch(spark, data_dir).select("h_id", "title", "company", "category")


def extract_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy's salary as posted, without plausibility checks."""
    return _load_batch(spark, data_dir).select(
        "h_id", "min_salary", "max_salary", "currency"
    )


def skill_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy's normalized skills as a delimited string, with their distinct count."""
    n_distinct = F.coalesce(F.array_size(F.array_distinct("skill_names")), F.lit(0))
    return _load_batch(spark, data_dir).select(
        "h_id", "skills", n_distinct.alias("n_distinct")
    )


def extract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies per category, across current and legacy document formats."""
    return _count_by(_load_batch(spark, data_dir), "category")


def publish_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies per local publish date. Unparseable dates are grouped under null."""
    return _count_by(_load_batch(spark, data_dir), "publish_date")


def infer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies per title and derive the position by removing bracketed text."""
    title_counts = _count_by(_load_batch(spark, data_dir), "title")
    return title_counts.withColumn("position", fields.position(F.col("title")))


def split_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies per raw area name and split each name into country and city."""
    documents = postings.get_first_versions(open_folder(spark, data_dir).postings)
    country, city = fields.split_country_and_city(F.col("area_name"))
    area_counts = _count_by(documents, F.col("area.name").alias("area_name"))
    return area_counts.withColumns({"country": country, "city": city})


def normalize_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each raw skill name and add its normalized name."""
    documents = postings.get_first_versions(open_folder(spark, data_dir).postings)
    skill_counts = _count_by(
        documents.select(F.explode("key_skills.name").alias("raw_name")), "raw_name"
    )
    return skill_counts.withColumn(
        "name", null_if_empty(fields.skill_name(F.col("raw_name")))
    )


def dim_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch's company dimension, assigning ids in first-seen order."""
    return dimensions.COMPANY_DIM.new_rows(_load_batch(spark, data_dir))


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch's location dimension, assigning ids in first-seen order."""
    return dimensions.LOCATION_DIM.new_rows(_load_batch(spark, data_dir))


def dim_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch's skill dimension, assigning ids in first-seen order."""
    return dimensions.SKILL_DIM.new_rows(_load_batch(spark, data_dir))


def vacancy_skill_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch's vacancy-skill bridge table, using the ids from ``dim_skills``."""
    batch = checkpoint(
        _load_batch(spark, data_dir).select("seq", "h_id", "skill_names")
    )
    return dimensions.build_skill_links(batch, dimensions.SKILL_DIM.new_rows(batch))


def attach_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy with its foreign keys to ``dim_companies`` and ``dim_locations``."""
    batch = checkpoint(
        _load_batch(spark, data_dir).select(
            "seq", "h_id", "company", "website", "country", "location"
        )
    )
    dim_tables = run_concurrently(
        spark,
        {
            "companies": partial(dimensions.COMPANY_DIM.new_rows, batch),
            "locations": partial(dimensions.LOCATION_DIM.new_rows, batch),
        },
    )
    return dimensions.with_dimension_ids(batch, **dim_tables).select(
        "h_id",
        "company",
        "company_id",
        "country",
        F.col("location").alias("city"),
        "location_id",
    )


def _load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.clean_batch(open_folder(spark, data_dir).postings)


def _count_by(rows: DataFrame, group_col: Column | str) -> DataFrame:
    return rows.groupBy(group_col).agg(F.count("*").alias("n"))
