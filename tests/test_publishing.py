from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.comparison import assert_matches_definition
from tests.support.failures import list_data_files, stopped_at_commit
from tests.support.rows import collect_rows
from tests.support.sessions import NO_COALESCE_CONF, create_isolated_session
from wardbook import ReportingPeriod, Warehouse
from wardbook.plans.publishing import publish_reports, run_end_to_end
from wardbook.sources import publication

REPAIRED_CHECKS = (
    "inactive_diagnoses",
    "appointments_before_birth",
    "weekend_appointments",
)


def test_reports_are_written_sorted_and_replaced_atomically(spark, folders, output_dir):
    source_dir = folders["awkward"]
    spark = create_isolated_session(spark, NO_COALESCE_CONF)
    row_counts = dict(
        collect_rows(publish_reports(spark, source_dir, output_dir=output_dir))
    )
    published_warehouse = Warehouse(spark, output_dir)
    for name, row_count in row_counts.items():
        files = sorted(list_data_files(Path(output_dir, name)))
        report = pa.concat_tables(pq.read_table(file) for file in files)
        assert report.num_rows == row_count
        assert_matches_definition(report, name, source_dir)

    def count_parquet_rows():
        return {
            name: spark.read.parquet(f"{output_dir}/{name}").count()
            for name in row_counts
        }

    assert count_parquet_rows() == row_counts
    past_period = ReportingPeriod.year_of(date(1960, 6, 1))
    with stopped_at_commit(output_dir, 1):
        publish_reports(spark, source_dir, output_dir=output_dir, period=past_period)
    assert (
        Warehouse(spark, output_dir).tables == published_warehouse.tables
        and count_parquet_rows() == row_counts
    )
    row_counts = dict(
        collect_rows(
            publish_reports(
                spark, source_dir, output_dir=output_dir, period=past_period
            )
        )
    )
    assert count_parquet_rows() == row_counts and row_counts["diagnosis_share"] == 0
    assert (
        pq.read_table(Path(output_dir, "patient_ages")).num_rows
        == row_counts["patient_ages"]
    )


def test_interrupted_release_can_be_completed(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    for num_rows in (1, 2):
        with warehouse.transaction() as txn:
            publication.stage(txn, dict.fromkeys("ab", spark.range(num_rows)))
        if num_rows == 2:
            Path(output_dir, "a").rename(Path(output_dir, "_moved aside"))
        publication.release(warehouse)
        publication.release(Warehouse(spark, output_dir))
        assert [pq.read_table(Path(output_dir, name)).num_rows for name in "ab"] == [
            num_rows,
            num_rows,
        ]


def test_interrupted_run_resumes_from_first_incomplete_step(spark, folders, output_dir):
    source_dir = folders["awkward"]

    def open_stage(name):
        return Warehouse(spark, f"{output_dir}/{name}")

    with stopped_at_commit(output_dir, 8):
        run_end_to_end(spark, source_dir, output_dir=output_dir)
    assert (
        set(open_stage("checks").tables) == {"before_cleaning"}
        and not open_stage("reports").tables
    )
    loaded_files = list_data_files(open_stage("loaded").root)
    cases_snapshot = open_stage("cleaned").tables["cases"]

    result_df = run_end_to_end(spark, source_dir, output_dir=output_dir)
    assert_matches_definition(result_df.toArrow(), "run_end_to_end", source_dir)
    assert list_data_files(open_stage("loaded").root) == loaded_files
    assert open_stage("cleaned").tables["cases"] == cases_snapshot
    assert collect_rows(open_stage("cleaned").read("repair_audit"), "step_no") == [
        1,
        2,
        3,
        4,
    ]
    assert open_stage("reports").read("report_index").count() == 14
    violations_before = dict(collect_rows(open_stage("checks").read("before_cleaning")))
    violations_after = dict(collect_rows(open_stage("checks").read("after_cleaning")))
    assert all(
        violations_before[name] > violations_after[name] == 0
        for name in REPAIRED_CHECKS
    )
