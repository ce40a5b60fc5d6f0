"""Test the command-line interface."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

import quotemill
from quotemill import cli
from quotemill.catalog import STREAMING_JOBS, JOBS
from tests.support import assert_rows


def parse(*argv):
    return cli.build_parser().parse_args(argv)


def test_every_job_has_a_help_page(capsys):
    parser = cli.build_parser()
    for name in JOBS | STREAMING_JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_options_are_parsed_as_their_parameter_types():
    assert parse(
        "weekly_price_forecast", "data", "--origin", "2024-01-08"
    ).origin == date(2024, 1, 8)
    args = parse(
        "top_priced_quotes", "files", "--k", "2", "--provinces", "a", "b", "--strict"
    )
    assert (args.k, args.provinces, args.strict) == (2, ["a", "b"], True)


def test_save_option_writes_result_as_parquet(spark, awkward_dir, tmp_path):
    cli.run(
        spark,
        parse(
            "dearest_products_per_province",
            awkward_dir,
            "--n",
            "1",
            "--save",
            str(tmp_path / "out"),
        ),
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("place").distinct(), [(1,)]
    )


def test_package_runs_as_main_module(quote_file):
    command = [
        sys.executable,
        "-m",
        "quotemill",
        "product_listing_share",
        quote_file,
        "--print-all",
    ]
    result = subprocess.run(
        command,
        cwd=Path(quotemill.__file__).parent.parent,
        capture_output=True,
        timeout=300,
    )
    assert (result.returncode, result.stdout.decode()) == (0, "7\t1\t0.14285715\n")
