"""Streaming crawl monitoring: response validation and listing-to-detail fetch latency.

Both jobs must retain every row, since a duplicate or a join match can arrive arbitrarily late. A
state store would grow without bound. However, duplicates have the same ``fetched_at`` and matches
are close in time, so rows are logged in daily partitions, and each batch lists and reads only the
partitions it touches.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobmarket.functions.dates import SECONDS_PER_DAY, period_number, utc_hour_start
from jobmarket.ingest import responses
from jobmarket.ingest.listings import is_successful
from jobmarket.operators.joins import broadcast_if_small
from jobmarket.operators.ranking import first_per_key
from jobmarket.session import run_concurrently
from jobmarket.sources.storage import checkpoint, staged
from jobmarket.streaming import runner
from jobmarket.streaming.outputs import BatchLog, PartitionedLog, result_table

HTTP_TOO_MANY_REQUESTS = 429
MAX_FETCH_DELAY = timedelta(hours=1)


def accepted_table(spark: SparkSession, job_dir: str) -> BatchLog:
    return BatchLog(spark, f"{job_dir}/accepted")


def quarantine_table(spark: SparkSession, job_dir: str) -> BatchLog:
    return BatchLog(spark, f"{job_dir}/quarantine")


def matches_table(spark: SparkSession, job_dir: str) -> BatchLog:
    return BatchLog(spark, f"{job_dir}/matches")


def start_intake(
    detail_responses: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate responses, route them to the accepted or quarantine table, and count by hour."""
    spark = detail_responses.sparkSession
    accepted_log = accepted_table(spark, job_dir)
    quarantine_log = quarantine_table(spark, job_dir)
    dedup_log = PartitionedLog(spark, f"{job_dir}/seen", _day_number())
    hourly_table = result_table(spark, job_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(spark, first_per_key(batch_df, ["seq"], ["seq"])) as parsed_df:
            batch_keys = parsed_df.select("seq", "fetched_at")
            existing_keys = dedup_log.before(
                batch_id, dedup_log.parts_of(batch_keys), batch_keys.schema
            )
            duplicate_keys = broadcast_if_small(
                existing_keys.join(batch_keys, "seq", "semi")
            )
            new_df = parsed_df.join(duplicate_keys, "seq", "anti")
            write_results = run_concurrently(
                spark,
                {
                    "sound": partial(
                        accepted_log.write, batch_id, responses.get_accepted(new_df)
                    ),
                    "faulty": partial(
                        quarantine_log.write, batch_id, responses.get_rejected(new_df)
                    ),
                    "seen": partial(
                        dedup_log.append, batch_id, new_df.select(batch_keys.columns)
                    ),
                },
            )
        outcome_counts = _to_outcome_counts(
            write_results["sound"], F.lit(responses.ACCEPTED)
        ).unionByName(_to_outcome_counts(write_results["faulty"], F.col("reason")))
        hourly_table.add(batch_id, outcome_counts, key=["hour_start", "outcome"])

    return runner.start(
        responses.parse_responses(detail_responses), process_batch, job_dir, interval
    )


def _to_outcome_counts(df: DataFrame, outcome: Column) -> DataFrame:
    is_rate_limited = F.col("http_status").eqNullSafe(HTTP_TOO_MANY_REQUESTS)
    return df.select(
        utc_hour_start("fetched_at").alias("hour_start"),
        outcome.alias("outcome"),
        F.lit(1).cast("long").alias("n"),
        is_rate_limited.cast("long").alias("n_rate_limited"),
    )


def start_listing_match(
    search_pages: DataFrame,
    detail_responses: DataFrame,
    job_dir: str,
    interval: str | None = None,
    max_delay: timedelta = MAX_FETCH_DELAY,
) -> StreamingQuery:
    """Join search pages to their vacancies' detail responses fetched within ``max_delay``.

    Only successful requests are matched, and either side may arrive first. Each match is logged
    once, by the batch that contains the later arrival.
    """
    spark = search_pages.sparkSession
    event_cols = ["seq", "crawl_id", "vacancy_id", "fetched_at"]
    listings = search_pages.where(is_successful()).withColumn(
        "vacancy_id", F.explode("items.id")
    )
    events = listings.select(*event_cols, F.lit(True).alias("is_listing")).unionByName(
        detail_responses.where(is_successful()).select(
            *event_cols, F.lit(False).alias("is_listing")
        )
    )
    event_log = PartitionedLog(spark, f"{job_dir}/sightings", _day_number())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(spark, batch_df) as incoming_df:
            candidates_df = event_log.before(
                batch_id,
                _collect_days_within_margin(incoming_df, max_delay),
                incoming_df.schema,
            )
            existing_df = checkpoint(
                candidates_df.join(incoming_df, ["crawl_id", "vacancy_id"], "semi")
            )
            new_df = checkpoint(
                incoming_df.distinct().join(existing_df, incoming_df.columns, "anti")
            )
        matches_df = _join_within_delay(
            new_df, existing_df.unionByName(new_df), max_delay
        ).unionByName(_join_within_delay(existing_df, new_df, max_delay))
        run_concurrently(
            spark,
            {
                "sightings": partial(event_log.append, batch_id, new_df),
                "pairs": partial(
                    matches_table(spark, job_dir).write, batch_id, matches_df
                ),
            },
        )

    return runner.start(
        events.dropna(subset="vacancy_id"), process_batch, job_dir, interval
    )


def _join_within_delay(
    listings: DataFrame, details: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Join listings to the detail responses fetched at most ``max_delay`` later.

    The join key includes a time bucket, which limits fan-out for frequently listed IDs.
    """
    period_seconds = int(max_delay.total_seconds()) + 1
    period = period_number("fetched_at", period_seconds)
    join_keys = ["crawl_id", "vacancy_id"]
    listings = listings.where("is_listing").select(
        *join_keys,
        F.explode(F.array(period, period + 1)).alias("period"),
        F.col("seq").alias("page_seq"),
        F.unix_micros("fetched_at").alias("listed_at"),
    )
    details = details.where("NOT is_listing").select(
        *join_keys,
        period.alias("period"),
        F.col("seq").alias("detail_seq"),
        "fetched_at",
    )
    delay_micros = F.unix_micros("fetched_at") - F.col("listed_at")
    return (
        listings.join(details, [*join_keys, "period"])
        .where(delay_micros.between(0, max_delay // timedelta(microseconds=1)))
        .select(
            "page_seq",
            "detail_seq",
            *join_keys,
            F.floor(delay_micros / 1000).alias("delay_ms"),
        )
    )


def _day_number(offset: timedelta = timedelta(0)) -> Column:
    return period_number(F.col("fetched_at") + F.lit(offset), SECONDS_PER_DAY)


def _collect_days_within_margin(df: DataFrame, margin: timedelta) -> list[int]:
    """Return the distinct day numbers within ``margin`` of any row's ``fetched_at``."""
    days = F.explode(F.sequence(_day_number(-margin), _day_number(margin)))
    return [day for (day,) in df.select(days).distinct().collect()]
