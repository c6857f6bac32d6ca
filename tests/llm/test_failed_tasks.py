"""Check that results are unchanged when every input task fails partway through and is retried.

All texts and addresses are synthetic.
"""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from jobmarket.llm import queries
from tests.builders import collect_sorted
from tests.llm.corpus import apply_random_edits, random_text, write_tables

TEXTS = [
    f"{apply_random_edits(random_text(n % 8, 200), n, n % 2)} to{n % 8}@mail.example"
    for n in range(24)
]


def inject_task_failure(df: DataFrame, failures) -> DataFrame:
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch
        failures.add(TaskContext.get().attemptNumber())

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    "query",
    [
        queries.ngram_jaccard_join,
        queries.warc_round_trip,
        queries.source_mix,
        queries.personal_data,
        queries.token_file_round_trip,
        queries.embedding_duplicates,
    ],
)
def test_task_retry_does_not_drop_or_duplicate_rows(
    spark, configure, monkeypatch, tmp_path, query
):
    data_dir = write_tables(
        tmp_path,
        documents=[(n, text, "en", f"source{n % 3}") for n, text in enumerate(TEXTS)],
        pages=[(n, f"https://site.example/{n}", text) for n, text in enumerate(TEXTS)],
        embeddings=[(n, [1.0, n % 4 + n / 1000], 0) for n in range(len(TEXTS))],
    )
    baseline = collect_sorted(query(spark, data_dir))

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    failures = spark.sparkContext.accumulator(0)
    read_table = queries.read_table
    monkeypatch.setattr(
        queries,
        "read_table",
        lambda *args: inject_task_failure(read_table(*args), failures),
    )
    assert collect_sorted(query(spark, data_dir)) == baseline
    assert len(baseline) == len(TEXTS) and failures.value > 0
