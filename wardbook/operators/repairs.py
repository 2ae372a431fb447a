"""The four standard repairs and their dry runs. A repair returns the whole new table.

The `mark_*` functions are the repairs with one more boolean column, `affected`, which tells the
rows that they assign or mean to delete. The audit trail counts that column as it is written.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from wardbook.functions.dates import is_weekend
from wardbook.functions.labels import COMPLETED, INACTIVE_STATUSES
from wardbook.operators.bookings import (
    is_before_birth,
    filter_by_status,
    with_birth_date,
)
from wardbook.operators.checks import bookings_before_birth
from wardbook.operators.numbering import number_rows
from wardbook.operators.relational import join_skewed_to_aggregate
from wardbook.operators.slots import SLOT_KEY, find_blocked_proposals
from wardbook.operators.sparse_joins import join_sparse
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import ClinicTables

AFFECTED_COLUMN = "affected"

# A patient's bookings from before birth move to 30 days after it, and then every 14 days.
FIRST_VISIT_AFTER_DAYS = 30
VISIT_SPACING_DAYS = 14
# Saturday moves to Monday, and Sunday to Tuesday.
WEEKEND_SHIFT_DAYS = 2


def mark_inactive_diagnoses(tables: ClinicTables) -> DataFrame:
    """All cases, of which those on a canceled or missed booking are affected."""
    inactive = filter_by_status(
        tables.appointments, tables.statuses, *INACTIVE_STATUSES
    )
    return tables.cases.join(
        inactive.select("appointment_id", "status_name"), "appointment_id", "left"
    ).select(*tables.cases.columns, isnotnull("status_name").alias(AFFECTED_COLUMN))


def delete_inactive_diagnoses(tables: ClinicTables) -> DataFrame:
    """The cases without those on a canceled or missed booking. The bookings themselves stay."""
    return (
        mark_inactive_diagnoses(tables)
        .where(~col(AFFECTED_COLUMN))
        .drop(AFFECTED_COLUMN)
    )


def mark_rescheduled(appointments: DataFrame, requests: DataFrame) -> DataFrame:
    """All bookings after `reschedule_time`, of which those with a request are affected."""
    pair = ["doctor_id", "patient_id"]
    latest = (
        requests.dropna(subset=[*pair, "new_time"])
        .groupBy(*pair)
        .agg(max_by("new_time", "request_id").alias("_new_time"))
    )
    requested = join_sparse(appointments, latest, pair, "left")
    return _overwrite_column(
        requested, appointments.columns, "appointment_time", col("_new_time")
    )


def reschedule_time(appointments: DataFrame, requests: DataFrame) -> DataFrame:
    """Give all bookings of a doctor and patient the time of that pair's latest request.

    A request names no date. A person chose its time, so it is applied even if that time is taken.
    """
    return mark_rescheduled(appointments, requests).drop(AFFECTED_COLUMN)


def plan_prebirth_dates(
    appointments: DataFrame,
    patients: DataFrame,
    first_after_days: int = FIRST_VISIT_AFTER_DAYS,
    spacing_days: int = VISIT_SPACING_DAYS,
) -> DataFrame:
    """Propose a `new_appointment_date` for each booking dated before its patient's birth.

    `rn` numbers a patient's such bookings by date, so that they keep their order. To plan for
    some bookings only, pass the result of `chosen_bookings`.
    """
    unborn = bookings_before_birth(appointments, patients).select(
        "appointment_id", "patient_id", "date_of_birth", *SLOT_KEY
    )
    numbered = number_rows(
        unborn, "rn", ["appointment_date", "appointment_id"], ["patient_id"]
    )
    number = col("rn").cast("int")
    new_date = date_add("date_of_birth", first_after_days + spacing_days * (number - 1))
    return numbered.withColumns({"rn": number, "new_appointment_date": new_date})


def mark_planned_dates(appointments: DataFrame, plan: DataFrame) -> DataFrame:
    """All bookings, of which those in a `plan_prebirth_dates` result are moved and affected."""
    # Written down, a small plan is known to be small, which spares the bookings a shuffle.
    new_dates = materialize(plan.select("appointment_id", "new_appointment_date"))
    planned = join_sparse(appointments, new_dates, ["appointment_id"], "left")
    return _overwrite_column(
        planned, appointments.columns, "appointment_date", col("new_appointment_date")
    )


def fix_prebirth_dates(
    appointments: DataFrame, patients: DataFrame, plan: DataFrame | None = None
) -> DataFrame:
    """Move bookings from before birth to the dates of a reviewed `plan`, or the standard ones.

    A new date may fall on a weekend or into a clash, so weekends are shifted after this repair.
    """
    if plan is None:
        plan = plan_prebirth_dates(appointments, patients)
    return mark_planned_dates(appointments, plan).drop(AFFECTED_COLUMN)


def chosen_bookings(
    appointments: DataFrame,
    patient_id: int | None = None,
    ids: Collection[int] | DataFrame | None = None,
) -> DataFrame:
    """The bookings that a person picked for review or repair, by patient, by id or by both.

    A long list of ids is given as a table with the column `appointment_id`.
    """
    if patient_id is not None:
        appointments = appointments.where(col("patient_id") == patient_id)
    if isinstance(ids, DataFrame):
        return appointments.join(
            ids.select("appointment_id").distinct(), "appointment_id", "semi"
        )
    if ids is not None:
        return appointments.where(col("appointment_id").isin(list(ids)))
    return appointments


def select_routine_repair_ids(tables: ClinicTables, today: date) -> DataFrame:
    """The ids of all completed visits of patients who are born and have a booking before birth."""
    born = tables.patients.where(col("date_of_birth") <= today)
    affected = with_birth_date(tables.appointments, born).where(is_before_birth())
    completed = filter_by_status(tables.appointments, tables.statuses, COMPLETED)
    patients = affected.select("patient_id").distinct()
    return join_skewed_to_aggregate(completed, patients, ["patient_id"], "semi").select(
        "appointment_id"
    )


def reconcile_repair_selection(
    stored: DataFrame, chosen_now: DataFrame, patients: DataFrame
) -> DataFrame:
    """Each booking that was chosen for repair or lay before birth, as it was and as it is now.

    Its `outcome` is `repaired` if both hold, `not_needed` if it was only chosen, and otherwise
    `not_signed_off`.
    """
    now = chosen_now.select("appointment_id", struct("appointment_date").alias("now"))
    chosen = isnotnull("now")
    unborn = coalesce(is_before_birth(), lit(False))
    outcome = (
        when(~chosen, "not_signed_off").when(unborn, "repaired").otherwise("not_needed")
    )
    return (
        with_birth_date(stored, patients, "left")
        .join(now, "appointment_id", "left")
        .where(chosen | unborn)
        .select(
            *("appointment_id", "patient_id", "date_of_birth", "appointment_time"),
            col("appointment_date").alias("old_date"),
            coalesce("now.appointment_date", "appointment_date").alias("new_date"),
            outcome.alias("outcome"),
        )
    )


def build_booking_review(
    appointments: DataFrame, patients: DataFrame, only_before_birth: bool = False
) -> DataFrame:
    """Bookings beside their patient's birth date, in date order, for a check by eye."""
    shown = with_birth_date(appointments, patients)
    if only_before_birth:
        shown = shown.where(is_before_birth())
    return shown.select(
        "appointment_id", "patient_id", "date_of_birth", *SLOT_KEY
    ).orderBy("appointment_date", "appointment_id")


def build_plan_review(plan: DataFrame) -> DataFrame:
    """Each booking of a `plan_prebirth_dates` result twice: in the `phase` before and after."""
    booking = ["appointment_id", "patient_id", "date_of_birth"]
    phases = {"appointment_date": "before", "new_appointment_date": "after"}
    return (
        plan.withColumnsRenamed(phases)
        .unpivot(
            [*booking, "appointment_time"],
            list(phases.values()),
            "phase",
            "appointment_date",
        )
        .select("phase", *booking, *SLOT_KEY)
        .orderBy("appointment_date", "appointment_id")
    )


def mark_weekend_shift(appointments: DataFrame) -> DataFrame:
    """All bookings after `shift_weekend_appointments`, of which the moved ones are affected."""
    day = col("appointment_date")
    new_date = when(is_weekend(day), date_add(day, WEEKEND_SHIFT_DAYS))
    return _overwrite_column(
        appointments, appointments.columns, "appointment_date", new_date
    )


def shift_weekend_appointments(appointments: DataFrame) -> DataFrame:
    """Move weekend bookings two days later at the same time, even into a taken slot."""
    return mark_weekend_shift(appointments).drop(AFFECTED_COLUMN)


def weekend_shift_conflicts(appointments: DataFrame) -> DataFrame:
    """The ids of the weekend bookings whose doctor or patient is not free two days later."""
    shifted = mark_weekend_shift(appointments).where(AFFECTED_COLUMN)
    return find_blocked_proposals(
        shifted, filter_shift_target_days(appointments), ["appointment_id"]
    )


def filter_shift_target_days(appointments: DataFrame) -> DataFrame:
    """The bookings on the days to which weekends are shifted, Mondays and Tuesdays."""
    return appointments.where(
        is_weekend(date_sub("appointment_date", WEEKEND_SHIFT_DAYS))
    )


def _overwrite_column(
    rows: DataFrame, columns: list[str], target: str, new_value: Column
) -> DataFrame:
    """Keep `columns`, overwriting `target` where there is a new value."""
    kept = [
        coalesce(new_value, name).alias(name) if name == target else name
        for name in columns
        if name != AFFECTED_COLUMN
    ]
    return rows.select(*kept, new_value.isNotNull().alias(AFFECTED_COLUMN))
