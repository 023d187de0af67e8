from types import SimpleNamespace

import pytest

from rankflow import Sources, runtime
from rankflow.operators import joins
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df


def session(master, **settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", **{runtime.CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert runtime.scratch_path(cluster_session, "step").startswith(
        "hdfs:///shared/step_"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(session(master))


def test_local_sessions_reuse_same_shared_dir():
    assert runtime.get_shared_dir(session("local[2]")) == runtime.get_shared_dir(
        session("local")
    )


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


@pytest.mark.parametrize(
    "limit, join", [(1000, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    lookup_df = joins.checkpoint_and_broadcast_if_small(
        make_df(spark, "id bigint, text string", [(1, "x" * 600)])
    )
    joined_df = spark.range(3).join(lookup_df, "id")
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert_same_rows(joined_df, [(1, "x" * 600)])


def test_sources_replace_rejects_unknown_table(spark, tmp_path):
    with pytest.raises(ValueError, match="no such source table: actions"):
        Sources.from_folder(spark, str(tmp_path)).replace(actions=spark.range(1))
