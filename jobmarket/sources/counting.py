"""Row count metrics collected during a write."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable that gets its row count after the write.

    This avoids a second pass, which would not work for an insert-only append anyway: rerunning the
    plan finds no new rows. Apply it as the last step, where Spark counts a retried task only once.
    """
    observation = Observation()
    return (
        df.observe(observation, F.count("*").alias("rows")),
        lambda: observation.get["rows"],
    )
