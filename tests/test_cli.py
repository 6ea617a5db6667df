"""Test the command-line interface."""

from datetime import datetime, timedelta

import pytest

from realmscope.cli import build_parser, discover_jobs, run


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_parses_options_by_parameter_type():
    command = "hung_query_report data --as-of 2026-03-20T12:00 --age-limit 90m"
    args = build_parser().parse_args(command.split())
    assert args.as_of == datetime(2026, 3, 20, 12)
    assert args.age_limit == timedelta(minutes=90)
    assert not build_parser().parse_args("kvno_repair data --no-rescan".split()).rescan


def test_converts_timezone_aware_timestamp_to_utc():
    command = "stuck_requests data --as-of 2026-03-20T08:00+08:00"
    assert build_parser().parse_args(command.split()).as_of == datetime(2026, 3, 20)


def test_rejects_invalid_option_value():
    with pytest.raises(SystemExit):
        build_parser().parse_args("hung_query_report data --age-limit soon".split())


def test_prints_report_or_writes_it_to_out_dir(spark, sample_dir, out_dir, capsys):
    parser = build_parser()
    run(spark, parser.parse_args(["inventory_audit", sample_dir]))
    assert "mode_allowed" in capsys.readouterr().out
    run(spark, parser.parse_args(["inventory_audit", sample_dir, "--out-dir", out_dir]))
    assert spark.read.parquet(f"{out_dir}/result").count() == 8
