"""Test the physical plans and temporary storage that keep jobs fast and safe on a cluster."""

import re
from types import SimpleNamespace

import pytest

from lastfive.operators import edges
from lastfive.operators.partitions import splittable
from lastfive.operators.passes import IterationStore
from lastfive.plans.catalog import jobs
from lastfive.workspace import new_folder, scratch_tables, shared_folder, store


@pytest.fixture
def plan_of(spark, odd_dir, set_conf, capsys):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(name):
        jobs()[name](spark, odd_dir).explain()
        return capsys.readouterr().out

    return explain


def test_leaderboard_uses_one_scan_two_shuffles_and_no_global_sort(plan_of):
    plan = plan_of("top_overall_scores")
    assert plan.count("FileScan") == 1 and "GreaterThanOrEqual(period,4)" in plan
    assert plan.count("Exchange") == 2 and "TakeOrderedAndProject" in plan
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["game_flow_summary", "possessions", "scoring_runs"])
def test_per_game_jobs_shuffle_each_table_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == plan.count("FileScan")
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"), [("lineup_stints", 4), ("player_game_scores", 1)]
)
def test_per_game_jobs_have_expected_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange") == shuffles


def test_edge_join_shuffles_only_nodes_and_salts_hot_key(spark, monkeypatch, capsys):
    monkeypatch.setattr(edges, "MAX_EDGES_PER_SALT", 10)
    raw_edges = spark.range(100).selectExpr(
        "if(id < 90, 0, id) AS node", "id AS target"
    )
    nodes = store(raw_edges.groupBy("node").agg(edges.salt_count()))
    salted_edges = edges.checkpoint_edges(
        store(edges.salt_edges(raw_edges, "node", nodes)), "node"
    )
    joined = edges.join_nodes(salted_edges, nodes, "node")
    joined.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    rows = joined.collect()
    assert len(rows) == 100 and len({row.node_salt for row in rows}) == 9


def test_scratch_tables_are_deleted_on_context_exit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lastfive.workspace.shared_folder", lambda _: str(tmp_path))
    with scratch_tables(spark) as store_scratch:
        result = store(store_scratch(spark.range(3)))
    assert result.count() == 3 and len(list(tmp_path.iterdir())) == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of("season_leaderboards"))


@pytest.mark.parametrize(
    ("prepare", "is_split"), [(splittable, True), (lambda df: df, False)]
)
def test_splittable_enables_skew_join_with_aggregate(
    spark, set_conf, capsys, prepare, is_split
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 10_000)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", 10_000)
    df = spark.range(50_000).selectExpr("id", "if(id % 20 = 0, id, 0) AS key")
    joined = df.join(prepare(df.groupBy("key").count()), "key")
    assert len(joined.collect()) == 50_000
    joined.explain()
    assert ("skew=true" in capsys.readouterr().out) == is_split


def test_iteration_store_deletes_only_its_own_stale_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lastfive.workspace.shared_folder", lambda _: str(tmp_path))
    (tmp_path / "pass-of-another-run").mkdir()
    iteration_store = IterationStore()
    df = spark.range(1)
    for _ in range(5):
        df = iteration_store.store(df.selectExpr("id + 1 AS id"))
    assert df.first().id == 5
    assert (
        len(list(tmp_path.iterdir())) == 4
        and (tmp_path / "pass-of-another-run").exists()
    )


def test_cluster_requires_checkpoint_dir():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=yarn_context, conf={}))
    session = SimpleNamespace(
        sparkContext=yarn_context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert new_folder(session, "scores").startswith("hdfs:///work/scores-")
