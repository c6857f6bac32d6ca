"""The daily trend and company leaderboard, updated incrementally from out-of-order postings.

Both use the version of each vacancy with the lowest ``seq``. When a lower one arrives late, the
previous version must be retracted, which a streaming aggregation cannot do. Each batch therefore
weights new versions +1 and superseded versions -1, and applies these deltas to totals per company
and day. Versions, totals and reports are all partitioned, and a batch reads and writes only the
affected partitions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobmarket.functions.dates import month_number
from jobmarket.functions.money import STRICT_POLICY
from jobmarket.functions.ratios import mean
from jobmarket.ingest.postings import clean_batch
from jobmarket.operators.ranking import first_per_key
from jobmarket.session import run_concurrently
from jobmarket.sources.storage import checkpoint
from jobmarket.streaming import runner
from jobmarket.streaming.outputs import PartitionedLog, result_table, sum_by

USD_TOTAL_TYPE = "decimal(38,10)"
# The job board assigns IDs sequentially, so a batch's postings fall into only a few ID ranges.
IDS_PER_RANGE, ID_RANGES = 2**22, 4096
COMPANY_BUCKETS = 32


def start_daily_trend(
    postings: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily vacancy and company counts and a running total, with null dates first."""
    output_table = result_table(postings.sparkSession, job_dir)
    month = month_number("publish_date")

    def write_report(
        totals_df: DataFrame, affected_months: list[int], batch_id: int
    ) -> None:
        daily_df = (
            totals_df.where(F.col("n_vacancies") > 0)
            .groupBy("publish_date")
            .agg(
                F.sum("n_vacancies").alias("vacancies_posted"),
                F.count("company").alias("unique_companies"),
            )
        )
        daily_df = daily_df.union(
            output_table.before(batch_id, daily_df.schema).where(
                ~month.isin(affected_months)
            )
        )
        running_total = F.sum("vacancies_posted").over(
            Window.orderBy(F.asc_nulls_first("publish_date"))
        )
        output_table.write(
            batch_id, daily_df.withColumn("cumulative_total", running_total)
        )

    return _start_report_query(postings, month, write_report, job_dir, interval)


def start_leaderboard(
    postings: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each company's vacancy count, posting date range and average maximum salary."""
    output_table = _leaderboard_table(postings.sparkSession, job_dir)

    def write_report(totals_df: DataFrame, _buckets: list[int], batch_id: int) -> None:
        active_date = F.when(F.col("n_vacancies") > 0, F.col("publish_date"))
        companies_df = totals_df.groupBy("company").agg(
            F.sum("n_vacancies").alias("open_positions"),
            F.min(active_date).alias("first_posted"),
            F.max(active_date).alias("last_posted"),
            mean(F.sum("total_usd"), F.sum("n_salaries")).alias("avg_max_salary_usd"),
        )
        output_table.replace(batch_id, companies_df)

    return _start_report_query(
        postings, output_table.part, write_report, job_dir, interval
    )


def read_leaderboard(spark: SparkSession, job_dir: str) -> DataFrame:
    companies_df = _leaderboard_table(spark, job_dir).read()
    return companies_df.where(
        F.col("company").isNotNull() & (F.col("open_positions") > 0)
    )


def _leaderboard_table(spark: SparkSession, job_dir: str) -> PartitionedLog:
    """Return the leaderboard table, hash-partitioned by company.

    A company whose vacancies were all retracted keeps a tombstone row overriding its previous one.
    """
    return PartitionedLog(
        spark, f"{job_dir}/result", F.pmod(F.hash("company"), COMPANY_BUCKETS)
    )


def _start_report_query(
    postings: DataFrame,
    partition_expr: Column,
    write_report: Callable[[DataFrame, list[int], int], None],
    job_dir: str,
    interval: str | None,
) -> StreamingQuery:
    spark = postings.sparkSession
    id_range = F.pmod(F.expr(f"h_id div {IDS_PER_RANGE}"), ID_RANGES)
    version_log = PartitionedLog(
        spark, f"{job_dir}/versions", id_range, fold=_deduplicate_versions
    )
    totals_log = PartitionedLog(
        spark, f"{job_dir}/company_days", partition_expr, fold=_aggregate_daily_totals
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(
            clean_batch(batch_df).select(
                "h_id",
                "seq",
                "company",
                "publish_date",
                STRICT_POLICY.to_usd("max_salary").alias("usd"),
            )
        )
        logged_df = version_log.before(
            batch_id, version_log.parts_of(incoming_df), incoming_df.schema
        )
        changes_df = checkpoint(_build_weighted_changes(incoming_df, logged_df))
        new_versions_df = changes_df.where("weight > 0").drop("weight")
        deltas_df = _aggregate_daily_totals(_to_signed_measures(changes_df))
        affected_partitions = totals_log.parts_of(changes_df)
        totals_df = _aggregate_daily_totals(
            totals_log.before(batch_id, affected_partitions, deltas_df.schema).union(
                deltas_df
            )
        )
        run_concurrently(
            spark,
            {
                "versions": lambda: version_log.append(batch_id, new_versions_df),
                "totals": lambda: totals_log.append(batch_id, deltas_df),
                "report": lambda: write_report(
                    totals_df, affected_partitions, batch_id
                ),
            },
        )

    return runner.start(postings, process_batch, job_dir, interval)


def _deduplicate_versions(logged: DataFrame) -> DataFrame:
    return first_per_key(logged, ["h_id"], ["seq"])


def _aggregate_daily_totals(measures: DataFrame) -> DataFrame:
    return sum_by(measures, ["company", "publish_date"])


def _build_weighted_changes(incoming_df: DataFrame, logged: DataFrame) -> DataFrame:
    """Return new or lower-``seq`` versions with weight +1 and those they supersede with -1."""
    current_df = _deduplicate_versions(logged.join(incoming_df, "h_id", "semi"))

    def to_weighted_struct(df: DataFrame, weight: int, alias: str) -> DataFrame:
        version = F.struct(
            *incoming_df.drop("h_id").columns, F.lit(weight).alias("weight")
        )
        return df.select("h_id", version.alias(alias))

    return (
        to_weighted_struct(incoming_df, 1, "new")
        .join(to_weighted_struct(current_df, -1, "old"), "h_id", "left")
        .where(F.col("old").isNull() | (F.col("new.seq") < F.col("old.seq")))
        .select("h_id", F.inline(F.array_compact(F.array("new", "old"))))
    )


def _to_signed_measures(changes_df: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("long")
    signed_usd = F.when(weight > 0, F.col("usd")).otherwise(-F.col("usd"))
    return changes_df.select(
        "company",
        "publish_date",
        weight.alias("n_vacancies"),
        F.when(F.col("usd").isNotNull(), weight).otherwise(0).alias("n_salaries"),
        signed_usd.cast(USD_TOTAL_TYPE).alias("total_usd"),
    )
