from datetime import date
from functools import update_wrapper
from unittest.mock import Mock

import pytest

from tests.support.rows import (
    MONDAY,
    TUESDAY,
    booking,
    collect_rows,
    patient,
    write_tables,
)
from wardbook import ReportingPeriod, cli
from wardbook.catalog import JOBS
from wardbook.streaming.runner import TriggerConfig


def test_saves_report_for_requested_period(spark, folders, output_dir):
    options = ["--today", "2024-09-15", "--start", "2024-11-01", "--save", output_dir]
    cli.main(["monthly_volume_by_clinic", folders["small"], *options])
    months = set(collect_rows(spark.read.parquet(output_dir), "month_start"))
    assert months == {None, date(2024, 11, 1), date(2024, 12, 1)}


def test_repairs_only_specified_booking_ids(spark, input_dir, output_dir):
    write_tables(
        input_dir, patients=[patient(1, TUESDAY)], appointments=[booking(1), booking(2)]
    )
    options = ["--ids", "2", "--first-after-days", "0", "--save", output_dir]
    cli.main(["repair_signed_off_bookings", input_dir, *options])
    new_dates = dict(
        collect_rows(spark.read.parquet(output_dir), "appointment_id", "new_date")
    )
    assert new_dates == {1: MONDAY, 2: TUESDAY}


def test_prints_result_by_default(spark, folders, capsys):
    cli.main(["preview_table", folders["small"], "--table", "statuses", "--rows", "1"])
    stdout = capsys.readouterr().out
    assert "Scheduled" in stdout and "Confirmed" not in stdout


@pytest.mark.parametrize(
    ("name", "options", "expected"),
    [
        (
            "stream_outcomes_by_clinic",
            "--output-dir out --files-per-batch 3 --today 2024-02-29",
            {
                "output_dir": "out",
                "pace": TriggerConfig(files_per_batch=3),
                "period": ReportingPeriod.year_of(date(2024, 2, 29)),
            },
        ),
        (
            "rebuild_conflict_free_schedule",
            "--no-allow-other-doctor",
            {"output_dir": None, "allow_other_doctor": False},
        ),
        ("fix_prebirth_dates", "--patient-id 7", {"output_dir": None, "patient_id": 7}),
        (
            "remove_repeated_entries",
            "--stand-in-ids 1 2",
            {"output_dir": None, "stand_in_ids": [1, 2]},
        ),
        (
            "forecast_daily_volume",
            "--first-day 2025-01-06",
            {"first_day": date(2025, 1, 6), "days": 28},
        ),
    ],
)
def test_passes_options_to_job_as_typed_arguments(
    spark, monkeypatch, name, options, expected
):
    mock_job = update_wrapper(Mock(), JOBS[name])
    monkeypatch.setattr(cli, "JOBS", {name: mock_job})
    cli.main([name, "raw", "cleaned", *options.split()])
    mock_job.assert_called_once_with(spark, ["raw", "cleaned"], **expected)


@pytest.mark.parametrize(
    ("options", "message"),
    [([], "No table appointments"), (["--start", "2026-01-01"], "after its end")],
)
def test_reports_user_error_without_traceback(
    spark, input_dir, capsys, options, message
):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["busiest_doctors", input_dir, *options])
    assert message in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
