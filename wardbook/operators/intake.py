"""Validate incoming batches of bookings and patients before they are loaded.

Lines are keyed by `batch_id` and `line_no`. These functions expect input deduplicated on that key.
"""

from collections.abc import Iterator
from itertools import groupby
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from wardbook.functions.dates import is_weekend, parse_date
from wardbook.functions.logic import any_null, first_true_condition_name
from wardbook.functions.text import normalize_text
from wardbook.functions.times import is_after_hours, parse_time
from wardbook.operators.components import connected_components
from wardbook.operators.constraints import (
    is_outside_domain,
    is_too_long,
    standardize,
    with_parent_exists_flags,
)
from wardbook.operators.relational import (
    join_skewed_to_aggregate,
    shared_keys,
    union_all,
)
from wardbook.sources.schema import (
    APPOINTMENT_BATCHES,
    APPOINTMENTS,
    PATIENT_BATCHES,
    PATIENTS,
)
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import ClinicTables

LINE_KEY = ["batch_id", "line_no"]
CLAIMS_PER_TASK = 250_000


def parse_booking_lines(lines: DataFrame) -> DataFrame:
    """Parse date and time strings. Malformed values become null."""
    return lines.withColumns(
        {
            "appointment_date": parse_date(col("appointment_date")),
            "appointment_time": parse_time(col("appointment_time")),
        }
    )


def parse_patient_lines(lines: DataFrame) -> DataFrame:
    """Parse birth date strings and standardize gender values."""
    parsed_lines = lines.withColumn("date_of_birth", parse_date(col("date_of_birth")))
    return standardize(parsed_lines, PATIENTS)


def validate_booking_lines(
    lines: DataFrame, tables: ClinicTables, business_rules: bool = False
) -> DataFrame:
    """Add each line's first failed check as `fault`, or null if valid. Raw values are unchanged.

    With `business_rules`, bookings before birth, after hours or on a weekend also fail.
    """
    day, time = col("_day"), col("_time")
    fault_conditions = {
        "missing_value": any_null(APPOINTMENT_BATCHES.columns),
        "bad_date": day.isNull(),
        "bad_time": time.isNull(),
        "unknown_patient": isnull("known_patient_id"),
        "unknown_doctor": isnull("known_doctor_id"),
        "unknown_status": isnull("known_status_id"),
    }
    if business_rules:
        fault_conditions["before_birth"] = day < col("date_of_birth")
        fault_conditions["after_hours"] = is_after_hours(time)
        fault_conditions["weekend"] = is_weekend(day)
    return (
        with_parent_exists_flags(lines, APPOINTMENTS, tables, "date_of_birth")
        .withColumn("_day", parse_date(col("appointment_date")))
        .withColumn("_time", parse_time(col("appointment_time")))
        .select(
            *lines.columns, first_true_condition_name(fault_conditions).alias("fault")
        )
    )


def judge_patient_lines(
    lines: DataFrame, patients: DataFrame, bids_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Add each line's first failed check as `fault`, or null if valid. Raw values are unchanged.

    Batches are evaluated in id order. An email fails if it belongs to an existing patient, is
    duplicated within its batch, or appears in an earlier accepted batch. Rejected batches do not
    reserve their emails.
    """
    keyed_lines = lines.withColumn("_email", normalize_text("email"))
    validated_lines = materialize(_with_intra_batch_faults(keyed_lines, patients))
    valid_lines, _ = split_batches(validated_lines)
    claims = valid_lines.select("batch_id", "_email")
    rejected_claims = _find_rejected_email_claims(claims, bids_per_task)
    fault = coalesce("fault", when(col("_lost"), "email_in_earlier_batch"))
    return validated_lines.join(
        rejected_claims.withColumn("_lost", lit(True)), ["batch_id", "_email"], "left"
    ).select(*lines.columns, fault.alias("fault"))


def split_batches(validated_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines of fully valid batches, and those of rejected batches with a `reason`."""
    rejected_batches = (
        validated_lines.dropna(subset="fault").select("batch_id").distinct()
    )
    reason = coalesce("fault", lit("other_line_in_batch"))
    return (
        join_skewed_to_aggregate(
            validated_lines, rejected_batches, ["batch_id"], "anti"
        ).drop("fault"),
        join_skewed_to_aggregate(
            validated_lines, rejected_batches, ["batch_id"], "semi"
        )
        .withColumn("reason", reason)
        .drop("fault"),
    )


def _with_intra_batch_faults(lines: DataFrame, patients: DataFrame) -> DataFrame:
    """Add `fault` for the checks that do not depend on the outcome of other batches."""
    existing_emails = patients.select(normalize_text("email").alias("_email"))
    registered_emails = shared_keys(lines, existing_emails, ["_email"]).withColumn(
        "_registered", lit(True)
    )
    email_counts = lines.groupBy("batch_id", "_email").agg(count("*").alias("_uses"))
    email_stats = join_skewed_to_aggregate(
        email_counts, registered_emails, ["_email"], "left"
    )
    fault_conditions = {
        "missing_value": any_null(PATIENT_BATCHES.columns),
        "bad_date": parse_date(col("date_of_birth")).isNull(),
        "bad_gender": is_outside_domain(PATIENTS),
        "too_long": is_too_long(PATIENTS),
        "email_registered": col("_registered"),
        "email_repeated_in_batch": col("_uses") > 1,
    }
    return join_skewed_to_aggregate(
        lines, email_stats, ["batch_id", "_email"], "left"
    ).select(*lines.columns, first_true_condition_name(fault_conditions).alias("fault"))


def _find_rejected_email_claims(bids: DataFrame, bids_per_task: int) -> DataFrame:
    """Return the (`batch_id`, `_email`) claims in `bids` whose email goes to an earlier batch.

    A batch is accepted unless an earlier accepted batch has one of its emails, so outcomes form
    dependency chains. Each iteration accepts the batches it can, rejects those that conflict with
    them and continues with the rest.
    """
    rejected_dfs = [bids.limit(0)]
    while pending_count := (
        bids := materialize(_filter_contested_claims(bids))
    ).count():
        accepted_batches = materialize(
            _certain_winners(bids, ceil(pending_count / bids_per_task))
        )
        bids = bids.select("batch_id", "_email")
        accepted_claims = bids.join(accepted_batches, "batch_id", "semi").toDF(
            "holder", "_email"
        )
        bids = bids.join(accepted_batches, "batch_id", "anti")
        rejected_claims = bids.join(accepted_claims, "_email").where(
            col("holder") < col("batch_id")
        )
        rejected_dfs.append(materialize(rejected_claims.drop("holder")))
        bids = join_skewed_to_aggregate(
            bids, rejected_dfs[-1].select("batch_id").distinct(), ["batch_id"], "anti"
        )
    return union_all(rejected_dfs)


def _filter_contested_claims(bids: DataFrame) -> DataFrame:
    """Keep claims on emails found in several batches, adding the earliest as `first_bidder`."""
    contested_emails = (
        bids.groupBy("_email")
        .agg(F.min("batch_id").alias("first_bidder"), count("*").alias("bidders"))
        .where(col("bidders") > 1)
    )
    return join_skewed_to_aggregate(
        bids, contested_emails.drop("bidders"), ["_email"], "inner"
    )


def _certain_winners(bids: DataFrame, tasks: int) -> DataFrame:
    """Return the batches accepted regardless of any undecided batch, always including the earliest.

    Claims are range-partitioned by connected component of conflicting batches, then by batch id.
    Each task scans its partition in order and resolves every dependency chain that starts there,
    so only components too large for one task need further iterations. A batch split across
    partitions is accepted if each task finds its share of the emails available. The scan function
    is nested so that it is pickled by value and executors do not need this package installed.
    """

    def count_available_emails(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # An email is unresolved if claimed in an earlier partition or by an undecided batch here.
        reserved, unresolved, seen, counts = set(), set(), set(), []
        rows = (
            row
            for record_batch in record_batches
            for row in zip(*record_batch.to_pydict().values())
        )
        for (batch_id, claim_count), batch_rows in groupby(rows, lambda row: row[:2]):
            first_batch_by_email = dict(row[2:] for row in batch_rows)
            emails = set(first_batch_by_email)
            unresolved |= {
                email
                for email in emails - seen
                if first_batch_by_email[email] < batch_id
            }
            seen |= emails
            if emails.isdisjoint(reserved):
                available_count = len(emails - unresolved)
                (reserved if available_count == claim_count else unresolved).update(
                    emails
                )
                counts.append(
                    {
                        "batch_id": batch_id,
                        "wanted": claim_count,
                        "free": available_count,
                    }
                )
        if counts:
            yield pa.RecordBatch.from_pylist(counts)

    claim_counts = bids.groupBy("batch_id").agg(count("*").alias("wanted"))
    if tasks > 1:
        conflict_edges = (
            bids.select("batch_id", "first_bidder").distinct().toDF("node", "neighbour")
        )
        claim_counts = claim_counts.join(
            connected_components(conflict_edges).toDF("batch_id", "group"), "batch_id"
        )
    sort_keys = [name for name in ("group", "batch_id") if name in claim_counts.columns]
    return (
        bids.join(materialize(claim_counts), "batch_id")
        .repartitionByRange(tasks, *sort_keys, "_email")
        .sortWithinPartitions(*sort_keys)
        .select("batch_id", "wanted", "_email", "first_bidder")
        .mapInArrow(count_available_emails, "batch_id long, wanted long, free long")
        .groupBy("batch_id", "wanted")
        .agg(F.sum("free").alias("free"))
        .where(col("free") == col("wanted"))
        .select("batch_id")
    )
