"""Tests for the command-line interface."""

import json
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.builders import rows, make_sale
from tillmart import cli


@pytest.mark.parametrize(
    ("command", "name", "value"),
    [
        ("dormant_customers --as-of 2025-01-31", "as_of", date(2025, 1, 31)),
        ("dormant_customers", "idle_days", 90),
        ("daily_sales_load --no-reload-done", "reload_done", False),
        ("daily_sales_load --in-flight fail", "in_flight", "fail"),
        ("daily_sales_load --lease-hours 1.5", "lease_hours", 1.5),
        ("frequent_product_sets --min-support 1/50", "min_support", Fraction(1, 50)),
        ("incentive_restatement --rate 0.02", "rate", Decimal("0.02")),
        (
            "publish_mart_snapshots --run-times 2025-01-01",
            "run_times",
            [datetime(2025, 1, 1)],
        ),
        (
            "finalize_run --run-time 2025-01-01T06:30",
            "run_time",
            datetime(2025, 1, 1, 6, 30),
        ),
    ],
)
def test_parses_options_using_job_parameter_types(command, name, value):
    options = cli.build_parser().parse_args(
        [*command.split(), "--tables-dir", "tables"]
    )
    assert getattr(options, name) == value


def test_prints_result_preview(spark, tables, capsys):
    assert (
        cli.main(
            ["line_total_check", "--tables-dir", tables([make_sale("9.99")])], spark
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "difference: decimal(30,2)" in stdout and "mismatch" in stdout


def test_known_error_returns_nonzero_exit_code(spark, tables, caplog):
    assert cli.main(["landing_manifest", "--tables-dir", tables()], spark) == 1
    assert "NoInputFilesError" in caplog.text
