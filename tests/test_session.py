"""Tests for the session's shared directory and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from forgone import cli, session
from forgone.sources.store import Store


def test_checkpoints_and_default_outputs_use_configured_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    checkpointed_df = session.checkpoint(spark.range(3))
    assert set(Path(shared_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert Store(spark).root.startswith(shared_dir)
    assert Store(spark).root != Store(spark).root


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_inherit_job_description(spark):
    context = spark.sparkContext
    description_key = "spark.job.description"
    context.setJobDescription("nightly")
    try:
        descriptions = session.run_concurrently(
            spark, lambda: context.getLocalProperty(description_key)
        )
    finally:
        context.setJobDescription(None)
    assert descriptions == ["nightly"]


@pytest.mark.usefixtures("spark")
def test_cli_exposes_query_parameters_as_options(odd_dir, capsys):
    cli.main(["top_groups_nominal", odd_dir, "--count", "2", "--first-year", "2020"])
    table_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert [line.split("|")[1].strip() for line in table_lines] == ["rank_no", "1", "2"]


def test_cli_saves_full_result_regardless_of_show_limit(spark, odd_dir, tmp_path):
    cli.main(
        [
            "top_groups_nominal",
            odd_dir,
            "--show",
            "1",
            "--save-to",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_cli_job_requires_output_dir(spark, odd_dir, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["stage_totals", odd_dir])
    cli.main(["stage_totals", odd_dir, "--out-dir", str(tmp_path)])
    assert "quarantine" in Store(spark, tmp_path).latest()


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_commands()) < set(capsys.readouterr().out.split())
