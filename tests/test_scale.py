"""Test the query plan and execution properties required to scale on a cluster."""

import re
import tempfile
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from jobmarket.curation.tables import curate_folder
from jobmarket.ingest import dimensions, postings, responses
from jobmarket.operators.joins import KeyScope, broadcast_if_small
from jobmarket.operators.ordering import number_rows
from jobmarket.operators.pairs import plan_probes
from jobmarket.plans.queries import create_trial_warehouse
from jobmarket.reports import queries as reports
from jobmarket.reports.views import evaluate_view
from jobmarket.schemas import SKILLS, VACANCIES, VACANCY_SKILL
from jobmarket.sources import storage
from jobmarket.sources.tables import open_folder
from jobmarket.sources.warehouse import Warehouse
from tests.builders import collect_sorted
from tests.comparison import get_physical_plan


@pytest.fixture
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_report_prunes_columns_and_avoids_dictionary_join(spark, small_dir):
    plan = get_physical_plan(reports.top_companies(spark, small_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<category:string,company:string>"
    ]
    assert "Join" not in plan and "TakeOrderedAndProject" in plan


def test_vacancy_curation_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        curate_folder(spark, small_dir).vacancies
    )


def test_postings_are_deduplicated_map_side_before_single_shuffle(spark, small_dir):
    plan = get_physical_plan(
        postings.clean_batch(open_folder(spark, small_dir).postings)
    )
    _, map_side = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", map_side)


def test_response_body_is_parsed_once_and_never_shuffled(spark, small_dir):
    parsed_df = responses.parse_responses(
        open_folder(spark, small_dir).detail_responses
    )
    assert get_physical_plan(responses.get_accepted(parsed_df)).count("from_json(") == 1
    reduce_side, _ = get_physical_plan(responses.summarize_responses(parsed_df)).split(
        "Exchange"
    )
    assert "body" not in reduce_side


@pytest.mark.usefixtures("nothing_is_small")
def test_bucketed_join_of_links_and_vacancies_avoids_shuffle(
    spark, small_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), buckets=4)
    warehouse.fill(open_folder(spark, small_dir))
    shuffle_marker = "hashpartitioning(h_id"
    assert shuffle_marker in get_physical_plan(
        reports.vw_skill_demand(spark, small_dir)
    )
    assert shuffle_marker not in get_physical_plan(
        evaluate_view("vw_skill_demand", warehouse.tables)
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "table", [VACANCIES, VACANCY_SKILL], ids=lambda table: table.name
)
def test_key_scope_pushes_down_filter_without_shuffling_stored_rows(
    spark, odd_dir, table
):
    stored_tables = open_folder(spark, odd_dir)
    scope = KeyScope(spark.range(2, 7).toDF("h_id"), "h_id")
    matched_df = scope.restrict(
        create_trial_warehouse(spark, stored_tables, table).read(table)
    )
    stored_side, _ = get_physical_plan(matched_df).split("Exchange")
    assert (
        "Bucketed: true" in stored_side and "GreaterThanOrEqual(h_id,2)" in stored_side
    )
    assert collect_sorted(matched_df) == collect_sorted(
        stored_tables.read(table).where("h_id BETWEEN 2 AND 6")
    )


@pytest.mark.parametrize(
    "name", ["salary_percentiles", "active_companies", "frequent_positions"]
)
def test_sketches_use_full_parallelism_and_two_level_merge(spark, small_dir, name):
    plan = get_physical_plan(getattr(reports, f"approx_{name}")(spark, small_dir))
    assert "Coalesce" not in plan and re.search(r"hashpartitioning\(.*task_group", plan)


def test_long_basket_probes_scale_linearly_despite_item_skew(spark):
    def count_probes(n_baskets: int) -> int:
        tail_items = F.expr(
            f"transform(sequence(id, id + 5), item -> item % {n_baskets})"
        )
        basket_items_df = spark.range(n_baskets).select(
            "id", F.explode(F.array_append(tail_items, -1))
        )
        pairs_df = spark.range(n_baskets).select(F.lit(-1).cast("long"), "id", F.lit(0))
        input_dfs = pairs_df.toDF("item_a", "item_b", "n"), basket_items_df.toDF(
            "basket", "item"
        )
        return plan_probes(*input_dfs, min_count=5, block_size=4).count()

    assert (count_probes(50), count_probes(200)) == (300, 1200)


@pytest.mark.usefixtures("nothing_is_small")
def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_df = spark.range(0, 40_000, 1, 8).withColumn(
        "key", F.expr("IF(id % 2 = 0, 0, id)")
    )
    joined_df = skewed_df.join(
        broadcast_if_small(skewed_df.groupBy("key").count(), max_bytes=0), "key"
    )
    assert joined_df.toArrow().num_rows == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("width", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_byte_limit(spark, width, join):
    lookup_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), width))
    assert join in get_physical_plan(
        spark.range(5).join(broadcast_if_small(lookup_df, max_bytes=1000), "id")
    )


def test_skill_links_broadcast_dimension_instead_of_exploded_skills(spark, small_dir):
    batch_df = postings.clean_batch(open_folder(spark, small_dir).postings)
    plan = get_physical_plan(
        dimensions.build_skill_links(batch_df, dimensions.SKILL_DIM.new_rows(batch_df))
    )
    streamed_side, broadcast_side = plan.split("BroadcastExchange")
    assert "explode" in streamed_side and "explode" not in broadcast_side


@pytest.mark.usefixtures("many_partitions")
def test_ids_and_row_counts_are_correct_after_task_retries(spark, tmp_path):
    @F.udf("long")
    def fail_on_first_attempt(value):
        if TaskContext.get().attemptNumber() == 0 and value % 10 == 9:
            raise OSError("lost")
        return value

    df = spark.range(0, 200, 1, 4).select(fail_on_first_attempt("id").alias("seq"))
    numbered_df = number_rows(df, [F.desc("seq")], "id")
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create([SKILLS])
    skills_df = numbered_df.select(
        "id", fail_on_first_attempt("seq").cast("string").alias("name")
    )
    assert warehouse.append(SKILLS, skills_df) == 200
    assert collect_sorted(warehouse.tables.skills) == [
        (n, str(200 - n)) for n in range(1, 201)
    ]


def test_staging_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with storage.staged(spark, spark.range(3)) as staged_df:
        [file, *_] = staged_df.inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file
    assert not storage.exists(spark, file)


def test_local_session_defaults_to_temporary_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    root = storage.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
    assert checkpoint_dirs == [root] and root.startswith(str(tmp_path))


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
