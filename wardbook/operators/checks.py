"""Find rows that violate the clinic's business rules. Checks accept unvalidated input."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from wardbook.functions.dates import is_weekend
from wardbook.functions.labels import COMPLETED, INACTIVE_STATUSES
from wardbook.functions.logic import true_condition_names, any_of
from wardbook.functions.times import (
    CLOSING_TIME,
    OPENING_TIME,
    SLOT_SECONDS,
    is_after_hours,
)
from wardbook.operators.bookings import (
    born_after_first_booking,
    is_before_birth,
    filter_by_status,
    with_birth_date,
    with_doctor,
    with_has_case,
    with_status_name,
)
from wardbook.operators.relational import join_skewed_to_aggregate, union_all
from wardbook.operators.slots import (
    PERSON_SLOT_KEY,
    DOCTOR_SLOT_KEY,
    PATIENT_SLOT_KEY,
    PERSON_ID_COLUMNS,
    PERSON_DAY_KEY,
    SLOT_KEY,
    explode_person_slots,
    find_slot_conflicts,
)
from wardbook.operators.sparse_joins import join_sparse, with_bloom_match
from wardbook.operators.task_sizes import apply_by_key
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import ClinicTables


def null_appointment_dates(appointments: DataFrame) -> DataFrame:
    """Return bookings with a null date."""
    return appointments.where(isnull("appointment_date"))


def invalid_birth_dates(patients: DataFrame, today: date) -> DataFrame:
    """Return patients whose birth date is null or later than `today`."""
    birth_date = col("date_of_birth")
    return patients.where(birth_date.isNull() | (birth_date > today))


def cases_on_inactive_bookings(tables: ClinicTables) -> DataFrame:
    """Return cases on canceled or missed bookings, including those without a diagnosis code."""
    inactive_bookings = filter_by_status(
        tables.appointments, tables.statuses, *INACTIVE_STATUSES
    )
    return join_sparse(
        tables.cases, inactive_bookings, ["appointment_id"], "inner"
    ).select("case_id", "appointment_id", "status_name", "diagnosis_code")


def inactive_diagnoses(tables: ClinicTables) -> DataFrame:
    """Return diagnosis codes recorded on canceled or missed bookings, one row per case."""
    return (
        cases_on_inactive_bookings(tables)
        .dropna(subset="diagnosis_code")
        .drop("case_id")
    )


def doctor_double_bookings(appointments: DataFrame) -> DataFrame:
    """Return bookings of any status that share a doctor and slot with another booking."""
    return (
        join_skewed_to_aggregate(
            appointments,
            find_slot_conflicts(appointments, DOCTOR_SLOT_KEY),
            DOCTOR_SLOT_KEY,
            "semi",
        )
        .select(*appointments.columns)
        .orderBy(*DOCTOR_SLOT_KEY, "appointment_id")
    )


def count_doctor_double_bookings(appointments: DataFrame) -> int:
    """Count the rows of `doctor_double_bookings` without joining back to the bookings."""
    total = zeroifnull(F.sum("booking_count"))
    return find_slot_conflicts(appointments, DOCTOR_SLOT_KEY).agg(total).first()[0]


def patient_double_bookings(appointments: DataFrame) -> DataFrame:
    """Return slots in which a patient has multiple bookings. Nulls compare as equal."""
    return (
        appointments.groupBy(*PATIENT_SLOT_KEY)
        .agg(count("*").alias("duplicate_count"))
        .where(col("duplicate_count") > 1)
        .orderBy(*PATIENT_SLOT_KEY)
    )


def completed_without_diagnosis(tables: ClinicTables) -> DataFrame:
    """Return completed bookings with no matching case."""
    return (
        filter_by_status(tables.appointments, tables.statuses, COMPLETED)
        .join(
            tables.cases.select("appointment_id").distinct(), "appointment_id", "anti"
        )
        .select("appointment_id", "patient_id", "doctor_id", *SLOT_KEY)
        .orderBy(*SLOT_KEY, "appointment_id")
    )


def bookings_before_birth(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Return full booking rows dated before the patient's birth, with `date_of_birth`, unsorted."""
    candidate_patients = born_after_first_booking(patients, appointments)
    return join_sparse(appointments, candidate_patients, ["patient_id"], "inner").where(
        is_before_birth()
    )


def appointments_before_birth(
    appointments: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return bookings dated before the patient's birth. The birth date itself is valid."""
    return (
        bookings_before_birth(appointments, patients)
        .select("appointment_id", "patient_id", "date_of_birth", "appointment_date")
        .orderBy("appointment_date", "appointment_id")
    )


def after_hours_appointments(
    appointments: DataFrame, opens: int = OPENING_TIME, closes: int = CLOSING_TIME
) -> DataFrame:
    """Return bookings that start before `opens` or after `closes` (seconds since midnight)."""
    return appointments.where(is_after_hours(col("appointment_time"), opens, closes))


def weekend_appointments(appointments: DataFrame) -> DataFrame:
    """Return bookings on a Saturday or Sunday."""
    return appointments.where(is_weekend("appointment_date"))


def all_findings(tables: ClinicTables, today: date) -> dict[str, DataFrame]:
    """Run the nine routine checks and return their unsorted findings, keyed by check name.

    Slot keys and IDs are compared first, so full rows are shuffled only for candidate violations.
    Each check then filters its findings from the small set of flagged bookings.
    """
    slots = _find_duplicate_slots(tables.appointments)
    mismatches = _find_status_case_mismatches(tables)
    candidate_keys = materialize(
        slots.unionByName(mismatches, allowMissingColumns=True)
    )
    duplicate_slots = candidate_keys.select(*slots.columns)
    status_mismatches = candidate_keys.select(*mismatches.columns).dropna()
    doctor_slots, patient_slots = (
        duplicate_slots.where(col("kind") == kind)
        .drop("kind")
        .withColumnRenamed("person_id", id_column)
        for kind, id_column in PERSON_ID_COLUMNS.items()
    )
    status = col("status_name")
    booking_columns = tables.appointments.columns
    rules = {
        "null_appointment_dates": (isnull("appointment_date"), booking_columns),
        "inactive_diagnoses": (
            status.isin(*INACTIVE_STATUSES) & col("has_case"),
            ["appointment_id", "status_name"],
        ),
        "doctor_double_bookings": (isnotnull("duplicate_count"), booking_columns),
        "completed_without_diagnosis": (
            (status == COMPLETED) & ~col("has_case"),
            ["appointment_id", "patient_id", *DOCTOR_SLOT_KEY],
        ),
        "appointments_before_birth": (
            is_before_birth(),
            ["appointment_id", "patient_id", "date_of_birth", "appointment_date"],
        ),
        "after_hours_appointments": (
            is_after_hours(col("appointment_time")),
            booking_columns,
        ),
        "weekend_appointments": (is_weekend("appointment_date"), booking_columns),
    }
    is_flagged = any_of(rule for rule, _ in rules.values())
    flagged = materialize(
        _find_candidate_violations(tables, doctor_slots, status_mismatches).where(
            is_flagged
        )
    )
    findings = {
        name: flagged.where(rule).select(*columns)
        for name, (rule, columns) in rules.items()
    }
    codes = tables.cases.select("appointment_id", "diagnosis_code").dropna()
    inactive_cases = join_sparse(
        codes, findings["inactive_diagnoses"], ["appointment_id"], "inner"
    )
    return findings | {
        "inactive_diagnoses": inactive_cases.select(
            "appointment_id", "status_name", "diagnosis_code"
        ),
        "patient_double_bookings": patient_slots,
        "invalid_birth_dates": invalid_birth_dates(tables.patients, today),
    }


def overlapping_appointments(
    appointments: DataFrame, duration: int = SLOT_SECONDS
) -> DataFrame:
    """Return bookings that overlap others for the same doctor or patient, with a count for each.

    Every booking is assumed to last `duration` seconds. Bookings are counted per start time and
    the counts are summed over a sliding window, which avoids a pairwise self-join.
    """
    overlap_window = (
        Window.partitionBy(*PERSON_DAY_KEY)
        .orderBy(col("appointment_time").cast("long"))
        .rangeBetween(1 - duration, duration - 1)
    )

    def count_overlaps(person_slots: DataFrame) -> DataFrame:
        slot_counts = person_slots.groupBy(*PERSON_SLOT_KEY).count()
        return slot_counts.select(
            *PERSON_SLOT_KEY, (F.sum("count").over(overlap_window) - 1).alias("others")
        )

    overlap_counts = apply_by_key(
        count_overlaps, PERSON_DAY_KEY, explode_person_slots(appointments)
    )
    overlapping_slots = materialize(overlap_counts.where(col("others") > 0))
    overlap_aggs = [
        F.sum(when(col("kind") == kind, col("others")).otherwise(0)).alias(
            f"{kind}_overlaps"
        )
        for kind in PERSON_ID_COLUMNS
    ]
    return (
        join_sparse(
            explode_person_slots(appointments, "appointment_id"),
            overlapping_slots,
            PERSON_SLOT_KEY,
            "inner",
        )
        .groupBy("appointment_id", *SLOT_KEY)
        .agg(*overlap_aggs)
    )


def questionable_prescriptions(tables: ClinicTables) -> DataFrame:
    """Check prescriptions against their bookings, returning one row per prescription and `problem`.

    The problems are `inactive_booking`, `issued_before_visit` and `no_diagnosis`. The last applies
    to any booking that has no case and is not inactive, including those with an unknown status.
    A prescription with no matching booking is a constraint violation and is not reported here.
    """
    appointment_ids = tables.prescriptions.select("appointment_id").distinct()
    bookings = with_status_name(tables.appointments, tables.statuses, "left")
    bookings = with_has_case(
        bookings.join(appointment_ids, "appointment_id"), tables.cases
    )
    is_inactive = coalesce(col("status_name").isin(*INACTIVE_STATUSES), lit(False))
    problems = {
        "inactive_booking": is_inactive,
        "issued_before_visit": col("issue_date") < col("appointment_date"),
        "no_diagnosis": ~is_inactive & ~col("has_case"),
    }
    return join_skewed_to_aggregate(
        tables.prescriptions, bookings, ["appointment_id"], "inner"
    ).select(
        "prescription_id",
        "appointment_id",
        "issue_date",
        "appointment_date",
        explode(true_condition_names(problems)).alias("problem"),
    )


def clinic_quality_scorecard(tables: ClinicTables) -> DataFrame:
    """Count, per clinic, the bookings that violate each rule and those that violate any rule."""
    bookings = with_status_name(tables.appointments, tables.statuses, "left")
    bookings = with_birth_date(bookings, tables.patients, "left")
    for kind, id_column in PERSON_ID_COLUMNS.items():
        conflicts = find_slot_conflicts(tables.appointments, [id_column, *SLOT_KEY])
        conflict_flags = conflicts.select(
            id_column, *SLOT_KEY, lit(True).alias(f"{kind}_clash")
        )
        bookings = join_skewed_to_aggregate(
            bookings, conflict_flags, [id_column, *SLOT_KEY], "left"
        )
    bookings = with_has_case(bookings, tables.cases)

    status = col("status_name")
    problems = {
        "null_date": isnull("appointment_date"),
        "weekend": is_weekend("appointment_date"),
        "after_hours": is_after_hours(col("appointment_time")),
        "before_birth": is_before_birth(),
        "doctor_clash": col("doctor_clash"),
        "patient_clash": col("patient_clash"),
        "inactive_with_case": status.isin(*INACTIVE_STATUSES) & col("has_case"),
        "completed_without_case": (status == COMPLETED) & ~col("has_case"),
    }
    metrics = {
        "total_appointments": lit(True),
        **problems,
        "any_problem": any_of(problems.values()),
    }
    per_doctor = bookings.groupBy("doctor_id").agg(
        *[count_if(condition).alias(name) for name, condition in metrics.items()]
    )
    per_clinic = (
        with_doctor(per_doctor, tables.staff, "clinic_id", how="inner")
        .groupBy("clinic_id")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    clinics = tables.clinics.select("clinic_id", "clinic_name")
    return clinics.join(per_clinic, "clinic_id", "left").fillna(0, list(metrics))


def _find_duplicate_slots(appointments: DataFrame) -> DataFrame:
    """Return doctor and patient slots booked more than once. Nulls compare as equal."""

    def count_bookings(person_slots: DataFrame) -> DataFrame:
        return person_slots.groupBy(*person_slots.columns).agg(
            count("*").alias("duplicate_count")
        )

    def find_duplicates(kind: str) -> DataFrame:
        person_slots = appointments.select(
            col(PERSON_ID_COLUMNS[kind]).alias("person_id"), *SLOT_KEY
        )
        duplicates = apply_by_key(
            count_bookings, person_slots.columns, person_slots
        ).where(col("duplicate_count") > 1)
        return duplicates.select(lit(kind).alias("kind"), "*")

    return union_all(map(find_duplicates, PERSON_ID_COLUMNS))


def _find_status_case_mismatches(tables: ClinicTables) -> DataFrame:
    """Return ID and `has_case` for completed bookings without a case and inactive ones with one."""
    bookings = filter_by_status(
        tables.appointments, tables.statuses, COMPLETED, *INACTIVE_STATUSES
    )
    bookings = bookings.select(
        "appointment_id", (col("status_name") == COMPLETED).alias("visited")
    )
    return (
        with_has_case(bookings, tables.cases)
        .where(col("visited") != col("has_case"))
        .select("appointment_id", "has_case")
        .distinct()
    )


def _find_candidate_violations(
    tables: ClinicTables, doctor_slots: DataFrame, status_mismatches: DataFrame
) -> DataFrame:
    """Return a superset of the bookings that violate a routine rule, with the rules' inputs."""
    candidate_patients = born_after_first_booking(tables.patients, tables.appointments)
    with_flags = with_bloom_match(
        tables.appointments, doctor_slots, DOCTOR_SLOT_KEY, "_crowded"
    )
    with_flags = with_bloom_match(
        with_flags, status_mismatches, ["appointment_id"], "_at_odds"
    )
    is_key_match = col("_crowded") | col("_at_odds")
    booking_columns = tables.appointments.columns
    key_candidates = (
        with_flags.where(is_key_match)
        .select(*booking_columns)
        .join(doctor_slots, DOCTOR_SLOT_KEY, "left")
        .join(status_mismatches, "appointment_id", "left")
    )
    day = col("appointment_date")
    time = col("appointment_time")
    timing_candidates = (
        with_bloom_match(
            with_flags.where(~is_key_match),
            candidate_patients,
            ["patient_id"],
            "_young",
        )
        .where(col("_young") | day.isNull() | is_weekend(day) | is_after_hours(time))
        .select(*booking_columns)
    )
    bookings = key_candidates.unionByName(timing_candidates, allowMissingColumns=True)
    bookings = with_birth_date(bookings, tables.patients, "left")
    expected_has_case = isnotnull("appointment_id") & (col("status_name") == COMPLETED)
    has_case = coalesce("has_case", expected_has_case)
    return with_status_name(bookings, tables.statuses, "left").withColumn(
        "has_case", has_case
    )
