"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.operators.combine import skew_join
from quadlake.operators.dedupe import keep_last
from quadlake.plans.gathered import StagingTables
from quadlake.plans.media.starts import event_date
from quadlake.plans.tools.meetings import course_meetings, meeting_pages
from quadlake.registry import get_all_queries
from quadlake.session import get_shared_folder
from quadlake.sources.landed import PARSE_TASKS
from tests.campus import make_df, make_meeting_page
from tests.compare import get_executed_plan, collect_sorted_rows
from tests.odd_campus import build_edge_case_campus


@pytest.fixture
def plan_of(spark, sample_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    return lambda query_name: get_executed_plan(
        get_all_queries()[query_name](spark, str(sample_data / "sf0.001"))
    )


def test_event_filters_are_pushed_down_and_events_are_parsed_once(plan_of):
    plan = plan_of("media_started_hourly")
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert "In(ed_app" in pushed_filters and "EqualTo(action" in pushed_filters
    assert (
        "GreaterThan(event_time" in pushed_filters
        and "LessThan(event_time" in pushed_filters
    )
    assert "stored_at" not in read_schema and "object_id" not in read_schema
    assert plan.count("from_json(") == 1


def test_partitioned_inputs_are_pruned_and_match_unpartitioned_results(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    campus = build_edge_case_campus()
    events_df = campus.table("media_events").select("*", event_date())
    events_df.write.parquet(
        f"{tmp_path}/media_events.parquet", partitionBy="event_date"
    )
    log_df = campus.table("response_log")
    log_df.write.parquet(f"{tmp_path}/response_log.parquet", partitionBy="source")
    partitioned = StagingTables(spark, str(tmp_path))
    unpartitioned = campus.gathered()
    for table_name, partition_column in (
        ("hourly", "event_date"),
        ("courses", "source"),
    ):
        df = getattr(partitioned, table_name)
        assert re.search(
            rf"PartitionFilters: \[[^]]*{partition_column}#\d+ [<>=]",
            get_executed_plan(df),
        )
        assert collect_sorted_rows(df) == collect_sorted_rows(
            getattr(unpartitioned, table_name)
        )


@pytest.mark.parametrize(
    ("name", "sources"),
    [
        ("course_usage_daily", 1),
        ("account_term_summary", 4),
        ("foreign_key_orphans", 4),
    ],
)
def test_source_with_multiple_consumers_is_parsed_once(plan_of, name, sources):
    assert plan_of(name).count("from_json(") == sources


@pytest.mark.parametrize(
    "name", ["course_technology_profile", "launch_form_fields", "media_keyset_pages"]
)
def test_plan_has_no_python_udf_single_partition_or_forced_broadcast(
    plan_of, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.findall("Python|SinglePartition|Cartesian|Broadcast", plan_of(name))


def test_tool_adoption_uses_single_partition_only_for_report_groups(plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of("tool_adoption_by_account")
    assert not re.findall("Python|Cartesian|Broadcast", plan)
    for exchange_input in re.findall(r"SinglePartition.*\n(.*)", plan):
        assert "partial_collect_set(report_group" in exchange_input


def test_raw_text_is_repartitioned_for_parsing_only_when_configured(
    spark, sample_data, configure
):
    data_dir = str(sample_data / "sf0.001")
    default_df = StagingTables(spark, data_dir).courses
    configure({PARSE_TASKS: "5"})
    repartitioned_df = StagingTables(spark, data_dir).courses
    assert "REPARTITION" not in get_executed_plan(default_df)
    assert "5), REPARTITION" in get_executed_plan(repartitioned_df)
    assert collect_sorted_rows(default_df) == collect_sorted_rows(repartitioned_df)


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(lopsided):
    plan = get_executed_plan(keep_last(lopsided, ["key"], ["id"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_skew_join_splits_hot_key_when_regular_join_does_not(lopsided, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    dimension_df = lopsided.groupBy("key").agg(F.max("id").alias("top"))

    def has_skew_split(joined_df: DataFrame) -> bool:
        return "skew=true" in get_executed_plan(
            joined_df.groupBy("key", "top").agg(F.count_distinct("id"))
        )

    assert has_skew_split(skew_join(lopsided, dimension_df, ["key"]))
    assert not has_skew_split(lopsided.join(dimension_df, "key"))


def test_skewed_course_meetings_are_distributed_across_all_partitions(
    campus, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    page_counts = {0: 200} | dict.fromkeys(range(1, 401), 1)
    for course_id, page_count in page_counts.items():
        body = make_meeting_page(page_count, ("m", "h", "2020-03-01 09:30:00"), size=1)
        for page in range(1, page_count + 1):
            campus.respond("meetings", course_id, body, page)
    tabs = [(course_id, 10, "Zoom") for course_id in page_counts]
    placements_df = make_df("course_id bigint, account_id bigint, label string", tabs)

    meetings_df = course_meetings(
        placements_df, meeting_pages(campus.table("response_log"))
    )
    assignments = meetings_df.select("course_id", F.spark_partition_id()).collect()
    hot_key_counts = Counter(
        partition_id for course_id, partition_id in assignments if course_id == 0
    )
    assert (len(assignments), hot_key_counts.total(), len(hot_key_counts)) == (
        600,
        200,
        8,
    )
    assert max(hot_key_counts.values()) <= 50


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
