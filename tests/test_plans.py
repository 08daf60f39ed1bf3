"""Check physical plans for scalability problems that results on small tables would not reveal."""

import re

import pytest

from dugout.curation import collection
from dugout.curation.publish import publish
from dugout.jobs import JOBS
from dugout.operators.contracts import UINT32, Contract, Field, as_checked
from dugout.operators.integrity import check_foreign_key
from dugout.operators.repeats import flag_repeats
from dugout.plans.builds import TABLES, build_checked_table
from dugout.sources.responses import get_usable_responses
from dugout.sources.service import RecordedService
from dugout.sources.tables import read_table
from tests.operators.test_joins import LARGE_TABLE_SETTINGS
from tests.support import make_response, settings

LAZY_JOBS = [
    "plan_backfill_requests",
    "request_pacing_audit",
    "unique_value_collisions",
    "team_reference_violations",
    "snapshot_conflicts",
    "refresh_change_feed",
    "team_history_intervals",
    "division_membership_check",
    "league_turnover",
    "daily_season_phases",
    "venue_season_overlaps",
    "farm_systems",
]

# A few keys can be broadcast at this threshold, but not thousands.
LOW_BROADCAST_THRESHOLD_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "8k"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("table", TABLES)
def test_table_build_avoids_windows_and_python_udfs(spark, messy_dir, plan_of, table):
    plan = plan_of(build_checked_table(spark, messy_dir, table))
    assert not re.search(
        "Window|EvalPython|MapInArrow|SinglePartition|NestedLoop", plan
    )


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_job_avoids_cartesian_joins_and_single_partition_shuffles(
    spark, messy_dir, plan_of, job
):
    plan = plan_of(JOBS[job](spark, messy_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy_dir, plan_of):
    seasons_plan = plan_of(build_checked_table(spark, messy_dir, "seasons"))
    assert "PushedFilters: [IsNotNull(num_games), IsNotNull(num_teams)]" in seasons_plan
    teams_plan = plan_of(build_checked_table(spark, messy_dir, "teams"))
    read_schemas = set(re.findall("raw_teams.parquet.*\nReadSchema: (.*)", teams_plan))
    assert read_schemas == {"struct<id:bigint,active:boolean,link:string>"}
    assert "body" not in plan_of(JOBS["request_pacing_audit"](spark, messy_dir))


def count_scans(plan):
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE))


def count_shuffled_rows(df, plan_of):
    """Run a query and return the number of rows written by each shuffle."""
    df.collect()
    return [
        int(n) for n in re.findall(r"ShuffleQueryStage.*rowCount=(\d+)\)", plan_of(df))
    ]


@pytest.fixture
def log(spark, data):
    responses = [make_response(n, "teams", params={"season": n}) for n in range(50)]
    return read_table(
        spark, data(api_responses=responses + responses[:2]), "api_responses"
    )


def test_deduplication_shuffles_bodies_only_for_duplicate_ids(log, plan_of):
    usable_df = get_usable_responses(log)
    assert plan_of(usable_df).count("EqualTo(status,200)") == 2
    assert count_shuffled_rows(usable_df, plan_of) == [2] and usable_df.count() == 50


def test_replay_shuffles_bodies_only_for_pending_urls(log, plan_of):
    [batch_df] = RecordedService(log, with_retries=True).answer(
        log.filter("season = 7")
    )
    assert count_shuffled_rows(batch_df, plan_of) == [1]


def test_unique_key_checks_share_one_aggregation_without_shuffling_full_rows(
    spark, messy_dir, plan_of, staged
):
    sports_df = build_checked_table(spark, messy_dir, "sports")
    [duplicates_plan] = map(plan_of, staged["repeated-keys"])
    assert (
        count_scans(duplicates_plan) == duplicates_plan.count("hashpartitioning") == 1
    )
    assert count_shuffled_rows(sports_df, plan_of) == []


def test_publish_distributes_skewed_join_key_across_tasks(spark, out):
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS payload"
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        flagged_df = flag_repeats(skewed_df, {"is_repeated": ["key"]})
        checked_df = as_checked(
            flagged_df.selectExpr("*", "spark_partition_id() AS task")
        )
        published_df = publish(spark, {"facts": checked_df}, out)["facts"]
    rows_per_task = [
        n_rows for _, n_rows in published_df.groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == 90_000 and max(rows_per_task) < 9_000


def test_foreign_key_check_with_few_orphans_avoids_shuffling_full_rows(spark, plan_of):
    facts_df = as_checked(
        spark.range(300).selectExpr("IF(id < 100, 7, id - 102) AS key")
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        checked_df = check_foreign_key(
            facts_df, spark.range(20_000), {"key": "id"}, "orphan"
        )
        assert "hashpartitioning" not in plan_of(checked_df)
        assert sorted(row.key for row in checked_df.collect() if row.failed_rules) == [
            -2,
            -1,
        ]


def test_collection_validates_each_table_once(spark, messy_dir, plan_of, staged):
    JOBS["validate_custom_collection"](spark, messy_dir)
    [shared_keys_df] = staged["shared-keys"]
    assert len(staged["checked-member"]) == count_scans(plan_of(shared_keys_df)) == 2
    assert all("checked-member" in path for path in shared_keys_df.inputFiles())


def test_high_cardinality_shared_key_avoids_shuffling_or_copying_full_rows(
    spark, tmp_path, plan_of, staged, monkeypatch
):
    def capture_plans_and_publish(spark, tables, *args, **kwargs):
        plans.extend(map(plan_of, tables.values()))
        return publish(spark, tables, *args, **kwargs)

    plans, start_ids = [], {"left": 0, "right": 1}
    monkeypatch.setattr(collection, "publish", capture_plans_and_publish)
    for name, start_id in start_ids.items():
        spark.range(start_id, start_id + 20_000).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    contracts = tuple(Contract(name, (Field("id", UINT32),)) for name in start_ids)
    with settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        violations_df = collection.validate_custom_collection(
            spark, str(tmp_path), collection=collection.Collection(contracts, "id")
        )
    assert sorted(row[:2] for row in violations_df.collect()) == [
        ("left", 0),
        ("right", 20_000),
    ]
    assert len(plans) == 2 and not any("hashpartitioning" in plan for plan in plans)
    assert set(staged) == {"checked-member", "shared-keys", "unknown-keys"}
