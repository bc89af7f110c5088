"""Test checkpoint directory setup, concurrent actions and the CLI."""

import json
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallycart import cli, runtime


def unconfigured_session(master, conf):
    """Return a SparkSession stub whose context has no checkpoint directory set."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    df = runtime.materialize(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - before
    assert df.count() == 10


def test_checkpoint_dir_can_be_configured_after_startup():
    session = unconfigured_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        runtime.ensure_shared_dir(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.ensure_shared_dir(unconfigured_session(master, {}))


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    context = spark.sparkContext
    get_team = partial(context.getLocalProperty, "team")
    context.setLocalProperty("team", "growth")
    try:
        results = runtime.map_concurrently(
            spark, lambda n: (spark.range(n).count(), get_team()), [3, 1]
        )
    finally:
        context.setLocalProperty("team", None)
    assert list(results.items()) == [(3, (3, "growth")), (1, (1, "growth"))]


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.map_concurrently(
            spark, lambda n: spark.range(1).count() / n, range(-1, 30), at_once=2
        )


def test_cli_runs_job_with_options(spark, worked_dir, tmp_path, capsys):
    cli.main(
        [
            "rfm_metrics",
            worked_dir,
            "--snapshot",
            "2018-02-01",
            "--save-to",
            str(tmp_path),
            "--save-as",
            "json",
        ]
    )
    lines = [
        line
        for path in tmp_path.glob("rfm_metrics.json/*.json")
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line)["recency_days"] for line in lines] == [22]
    assert "recency_days" in capsys.readouterr().out
