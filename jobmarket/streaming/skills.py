"""Incremental skill demand aggregation over postings that may arrive out of order."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobmarket.ingest.postings import flatten, get_valid_postings
from jobmarket.sources.storage import staged
from jobmarket.streaming import runner
from jobmarket.streaming.outputs import result_table


def start_skill_demand(
    postings: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain distinct vacancy and company counts for each skill.

    Every version of a posting counts, so a vacancy can gain skills but never loses one. The state
    store holds one key per (skill, vacancy) or (skill, company) pair, and each batch increments the
    counts for new pairs only. The cost of a batch does not grow with the posting history.
    """
    spark = postings.sparkSession
    demand_table = result_table(spark, job_dir)
    by_vacancy = F.col("by_vacancy")
    pairs_df = (
        flatten(get_valid_postings(postings))
        .withColumn("skill_name", F.explode(F.array_distinct("skill_names")))
        .withColumn("by_vacancy", F.explode(F.lit([True, False])))
        .select(
            "skill_name",
            F.when(by_vacancy, F.col("h_id")).alias("h_id"),
            F.when(~by_vacancy, F.col("company")).alias("company"),
        )
    )
    distinct_pairs_df = _deduplicate_per_arrow_batch(pairs_df).dropDuplicates()

    def update_counts(new_pairs_df: DataFrame, batch_id: int) -> None:
        deltas_df = new_pairs_df.groupBy("skill_name").agg(
            F.count("h_id").alias("vacancy_count"),
            F.count("company").alias("company_count"),
        )
        with staged(spark, deltas_df) as staged_df:
            demand_table.add(batch_id, staged_df, key=["skill_name"])

    return runner.start(distinct_pairs_df, update_counts, job_dir, interval)


def _deduplicate_per_arrow_batch(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch to reduce downstream skew from hot keys.

    On a stream, ``distinct`` would pass every row through another state store.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
