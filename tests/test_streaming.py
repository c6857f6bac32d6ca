"""Test streaming jobs with late data, cross-batch duplicates, restarts and batch replays."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobmarket.plans.load import load_postings
from jobmarket.plans.queries import create_trial_warehouse
from jobmarket.schemas import DETAIL_RESPONSES, POSTINGS, SEARCH_PAGES, SKILLS, Table
from jobmarket.sources.tables import open_folder
from jobmarket.streaming import crawls, hiring, ingest, outputs, runner, skills
from jobmarket.streaming.outputs import BatchLog, PartitionedLog, result_table, sum_by
from tests import odd_tables
from tests.builders import (
    timestamp_at,
    make_df,
    page,
    posting,
    response,
    salary,
    collect_sorted,
    write_parquet_file,
)
from tests.comparison import collect_warehouse_rows, to_row_multiset


class StreamingHarness:
    """Write input files to landing directories and restart a streaming job to process them."""

    def __init__(self, spark, root: Path) -> None:
        self.spark = spark
        self.root = root
        self.job_dir = str(root / "job")
        self.file_numbers = count()

    def land(self, table: Table, rows: list[dict]) -> None:
        write_parquet_file(
            self.root / table.name / f"{next(self.file_numbers)}.parquet", table, rows
        )

    def stream(self, table: Table, **options):
        return runner.read_landing_stream(
            self.spark, table, str(self.root / table.name), **options
        )

    def run(self, start, *tables: Table) -> None:
        start(*map(self.stream, tables), self.job_dir).awaitTermination()

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
        commits_dir = Path(self.job_dir, "progress", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()

    def result(self):
        return result_table(self.spark, self.job_dir).read()


@pytest.fixture
def scene(spark, tmp_path) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path)


def published_on(day: int) -> dict:
    return {"published_at": f"2025-09-{day:02}T10:00:00+0500"}


def test_streaming_ingest_with_replay_matches_batch_load(spark, scene, odd_dir):
    rows = [row for row in odd_tables.POSTINGS if row["id"] != "7"]
    tables = open_folder(spark, odd_dir)
    batch_warehouse = create_trial_warehouse(spark, tables)
    stream_warehouse = create_trial_warehouse(spark, tables)
    load_postings(batch_warehouse, make_df(spark, POSTINGS, rows))

    def start(postings_df, job_dir):
        return ingest.start_ingest(
            postings_df, stream_warehouse, job_dir, compact_every=2
        )

    scene.land(POSTINGS, [row for row in rows if row["seq"] <= 12])
    scene.run(start, POSTINGS)
    scene.forget_last_commit()
    scene.land(POSTINGS, [row for row in rows if row["seq"] >= 12])
    scene.run(start, POSTINGS)
    assert collect_warehouse_rows(stream_warehouse.tables) == collect_warehouse_rows(
        batch_warehouse.tables
    )
    assert len(stream_warehouse.files(SKILLS)) == 1


def test_late_arriving_earlier_version_replaces_counted_version(scene):
    usd_salary = salary(None, 900, "USD")
    scene.land(
        POSTINGS,
        [
            posting(50, "1", company="Acme", salary=usd_salary, **published_on(9)),
            posting(
                51,
                "2",
                company="Acme",
                salary=salary(None, 1_250_000, "UZS"),
                **published_on(5),
            ),
            posting(52, "3", company="Gone soon", **published_on(5)),
        ],
    )
    scene.run(hiring.start_leaderboard, POSTINGS)
    assert collect_sorted(hiring.read_leaderboard(scene.spark, scene.job_dir)) == [
        ("Acme", 2, date(2025, 9, 5), date(2025, 9, 9), 500.0),
        ("Gone soon", 1, date(2025, 9, 5), date(2025, 9, 5), None),
    ]

    scene.land(
        POSTINGS,
        [posting(20, "1", company="Interim"), posting(21, "3"), posting(60, "2")],
    )
    scene.run(hiring.start_leaderboard, POSTINGS)
    scene.forget_last_commit()
    scene.land(
        POSTINGS,
        [posting(10, "01", company="Beta", salary=usd_salary), posting(21, "3")],
    )
    scene.run(hiring.start_leaderboard, POSTINGS)
    assert collect_sorted(hiring.read_leaderboard(scene.spark, scene.job_dir)) == [
        ("Acme", 1, date(2025, 9, 5), date(2025, 9, 5), 100.0),
        ("Beta", 1, None, None, 900.0),
    ]


def test_daily_trend_is_correct_when_batches_exceed_snapshot_retention(scene):
    for rows in (
        [
            posting(2, "1", company="Later", **published_on(7)),
            posting(1, "1", company="Acme", **published_on(2)),
        ],
        [posting(3, "not an id", **published_on(2))],
        [
            posting(4, "2", company="Acme", **published_on(2)),
            posting(5, "3", **published_on(2)),
        ],
        [
            posting(6, "4", company="Acme"),
            posting(7, "2", company="Later", **published_on(7)),
        ],
    ):
        scene.land(POSTINGS, rows)
    query = hiring.start_daily_trend(
        scene.stream(POSTINGS, files_per_batch=1), scene.job_dir
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 3
    assert collect_sorted(scene.result()) == [
        (None, 1, 1, 1),
        (date(2025, 9, 2), 3, 1, 4),
    ]


def test_batch_reads_and_writes_only_affected_partitions(scene):
    def run_jobs():
        hiring.start_daily_trend(
            scene.stream(POSTINGS), f"{scene.job_dir}/a"
        ).awaitTermination()
        crawls.start_intake(
            scene.stream(DETAIL_RESPONSES), f"{scene.job_dir}/b"
        ).awaitTermination()

    def list_partition_files() -> set[Path]:
        return set(Path(scene.job_dir).glob("*/*/part=*/*/*.parquet"))

    months = range(1, 7)
    scene.land(
        POSTINGS,
        [posting(n, f"{n}00000000", published_at=f"2024-0{n}-01") for n in months],
    )
    scene.land(
        DETAIL_RESPONSES,
        [response(n, 1, "1", "", fetched_at=timestamp_at(days=n)) for n in months],
    )
    run_jobs()
    existing_files = list_partition_files()
    for file in existing_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"never opened")

    scene.land(POSTINGS, [posting(9, "9", **published_on(1))])
    scene.land(DETAIL_RESPONSES, [response(9, 1, "1", "")])
    run_jobs()
    assert (len(existing_files), len(list_partition_files() - existing_files)) == (
        18,
        3,
    )
    for job in "ab":
        assert result_table(scene.spark, f"{scene.job_dir}/{job}").read().count() == 7


def test_partition_file_count_stays_bounded_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_PIECES", 2)
    log = PartitionedLog(
        spark, str(tmp_path), F.col("key"), lambda df: sum_by(df, ["key"])
    )
    for batch_id in range(8):
        batch_df = make_df(spark, "key long, n long", [(0, 1), (batch_id % 3, 10)])
        assert len(log.before(batch_id, [0], batch_df.schema).inputFiles()) <= 2
        log.append(batch_id, batch_df)
        if batch_id > 5:
            log.append(batch_id, batch_df)
    assert collect_sorted(log.fold(log.read())) == [(0, 38), (1, 30), (2, 20)]
    assert len(list(tmp_path.glob("part=0/piece=*"))) <= 3


def test_cleanup_deletes_only_snapshots_written_by_current_run(spark, tmp_path):
    for batch_ids in (range(2), range(1, 7)):
        totals = result_table(spark, str(tmp_path))
        for batch_id in batch_ids:
            totals.add(batch_id, make_df(spark, "key long, n long", [(0, 1)]), ["key"])
    assert collect_sorted(totals.read()) == [(0, 7)]
    versions = (
        path.name.removeprefix("version-") for path in tmp_path.glob("result/version-*")
    )
    assert sorted(map(int, versions)) == [0, 4, 5, 6]


def test_replay_supersedes_previous_attempt_without_deleting_its_files(spark, tmp_path):
    def write_batch(value: int) -> set[str]:
        batch_df = make_df(spark, "key long, n long", [(0, value)])
        batch_log = BatchLog(spark, str(tmp_path / "plain"))
        partitioned_log = PartitionedLog(spark, str(tmp_path / "parted"), F.col("key"))
        snapshot = result_table(spark, str(tmp_path))
        batch_log.write(0, batch_df)
        partitioned_log.append(0, batch_df)
        snapshot.write(0, batch_df)
        assert [
            collect_sorted(table.read())
            for table in (batch_log, partitioned_log, snapshot)
        ] == [[(0, value)]] * 3
        return {file.name for file in tmp_path.rglob("*.parquet")}

    assert write_batch(1) < write_batch(2)


def test_skill_demand_counts_distinct_vacancies_and_companies(spark, scene):
    first_posting = posting(1, "1", company="Acme", skills=["SQL", " sql"])
    scene.land(
        POSTINGS, [first_posting, first_posting, posting(2, "2", skills=["sql", "R"])]
    )
    scene.run(skills.start_skill_demand, POSTINGS)
    assert collect_sorted(scene.result()) == [("r", 1, 0), ("sql", 2, 1)]

    scene.land(
        POSTINGS, [first_posting, posting(3, "1", company="Beta", skills=["sql", "Go"])]
    )
    scene.run(skills.start_skill_demand, POSTINGS)
    scene.forget_last_commit()
    scene.land(
        POSTINGS, [posting(0, "3", company="Acme", skills=["sql"]), posting(4, "2")]
    )
    scene.run(skills.start_skill_demand, POSTINGS)
    assert collect_sorted(scene.result()) == [("go", 1, 1), ("r", 1, 0), ("sql", 3, 2)]
    assert all(
        spark.conf.get(name, None) is None for name in runner.STATE_STORE_DEFAULTS
    )


def test_skill_demand_deduplicates_pairs_before_state_store(scene):
    scene.land(
        POSTINGS,
        [posting(n, str(n), company="Acme", skills=["sql"]) for n in range(100)],
    )
    query = skills.start_skill_demand(scene.stream(POSTINGS), scene.job_dir)
    query.awaitTermination()
    [state] = query.recentProgress[0].stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        101,
        0,
    )
    assert collect_sorted(scene.result()) == [("sql", 100, 1)]


def test_intake_routes_each_response_once_and_counts_by_utc_hour(
    spark, scene, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    valid_response = response(
        1, 1, "1", {"id": "1"}, fetched_at=timestamp_at(minutes=59)
    )
    throttled_response = response(
        2, 1, "2", "slow down", http_status=429, fetched_at=timestamp_at(minutes=60)
    )
    scene.land(
        DETAIL_RESPONSES, [valid_response, throttled_response, throttled_response]
    )
    scene.run(crawls.start_intake, DETAIL_RESPONSES)
    late_response = response(3, 1, "3", "{}", fetched_at=timestamp_at(days=-365))
    scene.land(DETAIL_RESPONSES, [valid_response, throttled_response, late_response])
    scene.run(crawls.start_intake, DETAIL_RESPONSES)
    scene.forget_last_commit()
    scene.run(crawls.start_intake, DETAIL_RESPONSES)

    assert sorted(to_row_multiset(scene.result()).elements()) == [
        (datetime(2024, 9, 1, 0), "no_id", 1, 0),
        (datetime(2025, 9, 1, 0), "accepted", 1, 0),
        (datetime(2025, 9, 1, 1), "failed", 1, 1),
    ]
    assert collect_sorted(
        crawls.accepted_table(spark, scene.job_dir).read(), "seq", "id"
    ) == [(1, "1")]
    quarantined_df = crawls.quarantine_table(spark, scene.job_dir).read()
    assert collect_sorted(quarantined_df, "reason", "body") == [
        ("failed", "slow down"),
        ("no_id", "{}"),
    ]


def test_listings_match_responses_regardless_of_arrival_order(spark, scene):
    def run_job():
        scene.run(crawls.start_listing_match, SEARCH_PAGES, DETAIL_RESPONSES)

    early_page = page(1, 1, 0, ["a", "a", None], fetched_at=timestamp_at(minutes=30))
    early_response = response(
        10, 1, "b", None, fetched_at=timestamp_at(days=9, microseconds=1999)
    )
    scene.land(SEARCH_PAGES, [early_page])
    scene.land(DETAIL_RESPONSES, [early_response])
    run_job()
    scene.land(SEARCH_PAGES, [page(2, 1, 1, ["b"], fetched_at=timestamp_at(days=9))])
    run_job()
    scene.land(
        DETAIL_RESPONSES,
        [
            response(11, 1, "a", None, fetched_at=timestamp_at(minutes=90)),
            response(
                12, 1, "a", None, fetched_at=timestamp_at(minutes=90, microseconds=1)
            ),
            response(
                13, 1, "a", None, fetched_at=timestamp_at(minutes=90), http_status=500
            ),
            response(14, 2, "a", None, fetched_at=timestamp_at(minutes=90)),
        ],
    )
    run_job()
    scene.forget_last_commit()
    scene.land(SEARCH_PAGES, [early_page])
    response_before_page = response(
        15, 1, "a", None, fetched_at=timestamp_at(minutes=29)
    )
    scene.land(DETAIL_RESPONSES, [early_response, response_before_page])
    run_job()

    matches_df = crawls.matches_table(spark, scene.job_dir).read()
    assert collect_sorted(matches_df) == [
        (1, 11, 1, "a", 3_600_000),
        (2, 10, 1, "b", 1),
    ]
