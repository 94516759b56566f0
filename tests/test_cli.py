import shlex
from pathlib import Path

import pytest

from reelpick import cli
from reelpick.jobs import JOBS
from reelpick.operators.als import AlsParams
from reelpick.plans.models import load_params
from reelpick.sources import tables
from tests import brute_force
from tests.comparing import assert_same_rows, read_rows


@pytest.fixture
def run(spark):
    return lambda command: cli.run(
        spark, cli.build_parser().parse_args(shlex.split(command))
    )


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for command in ([], *([job.__name__.replace("_", "-")] for job in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage: reelpick" in capsys.readouterr().out


def test_every_job_is_documented():
    docs = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert [
        job.__name__
        for job in JOBS
        if f"`{job.__name__.replace('_', '-')}`" not in docs
    ] == []


def test_option_types_and_defaults_match_job_signature():
    parser = cli.build_parser()
    options = parser.parse_args(
        shlex.split("tune-model --store a --out b --ranks 8 16 --conf x=y=z")
    )
    assert (options.ranks, options.regs, options.conf) == (
        [8, 16],
        (0.01, 0.001),
        [("x", "y=z")],
    )
    options = parser.parse_args(
        shlex.split("publish-movie-neighbors --model a --out b --length 5")
    )
    assert (options.length, options.above) == (5, 0.6)


def test_batch_job_accepts_paths_and_parameters(run, odd_dir, out, capsys):
    run(
        f"trace-convergence --store {odd_dir} --out {out.root} --rank 3 --iterations 1 --reg 0.5"
    )
    assert load_params(out) == AlsParams(rank=3, iterations=1, reg=0.5)
    assert "rmse" in capsys.readouterr().out


def test_streaming_job_reads_from_topic(run, odd_dir, out):
    run(
        f"parse-rating-topic --messages {odd_dir}/rating_messages.parquet --out {out.root} --drain"
    )
    assert_same_rows(
        out.read(tables.RATING_EVENTS),
        brute_force.parse_events(read_rows(odd_dir, "rating_messages")),
    )


def test_run_sql_executes_ad_hoc_query(run, odd_dir, capsys):
    run(
        f"run-sql --store {odd_dir} --text 'SELECT max(year_month(ts)) FROM ratings JOIN movies USING (mid)'"
    )
    assert "203801" in capsys.readouterr().out


def test_table_export_import_round_trip(run, odd_dir, out, tmp_path, capsys):
    connector_args = (
        f"--table user_tags --connector json --options path={tmp_path}/tags"
    )
    run(f"export-table --store {odd_dir} {connector_args}")
    for _ in range(2):
        run(f"import-table --out {out.root} {connector_args}")
    assert_same_rows(out.read(tables.USER_TAGS), read_rows(odd_dir, "user_tags"))
    run(f"list-obsolete-folders --store {out.root}")
    assert capsys.readouterr().out.startswith(f"{out.root}/user_tags/0000000001-")
