"""Streaming ingestion of postings into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jobmarket.plans.compaction import compact
from jobmarket.plans.load import load_postings
from jobmarket.sources.warehouse import Warehouse
from jobmarket.streaming import runner

# Compacting after every batch would repeatedly rewrite the same rows.
COMPACT_EVERY = 8


def start_ingest(
    postings: DataFrame,
    warehouse: Warehouse,
    job_dir: str,
    interval: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Load each micro-batch of postings and compact small files every ``compact_every`` batches.

    The warehouse is the only state, so replaying a batch is idempotent.
    """
    warehouse.create()

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_postings(warehouse, batch_df)
        if (batch_id + 1) % compact_every == 0:
            compact(warehouse)

    return runner.start(postings, load_batch, job_dir, interval)
