"""Rebuild the schedule so that no booking violates a calendar rule or conflicts with another."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_diff,
    isnull,
    lit,
    struct,
    when,
)

from wardbook.functions.dates import working_day_to_date, working_day_number
from wardbook.functions.labels import COMPLETED, INACTIVE_STATUSES
from wardbook.functions.times import clamp_to_opening_hours
from wardbook.operators import remedies
from wardbook.operators.bookings import (
    is_before_birth,
    with_birth_date,
    with_status_name,
)
from wardbook.operators.relational import join_skewed_to_aggregate, union_all
from wardbook.operators.slots import (
    PERSON_SLOT_KEY,
    PERSON_ID_COLUMNS,
    SLOT_KEY,
    explode_person_slots,
    find_slot_conflicts,
    select_top_priority_proposals,
)
from wardbook.sources.schema import APPOINTMENTS
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import ClinicTables

_ORIGINAL_COLUMN_ALIASES = {
    "doctor_id": "old_doctor_id",
    "appointment_date": "old_date",
    "appointment_time": "old_time",
}


def rebuild_schedule(
    tables: ClinicTables,
    allow_other_doctor: bool = True,
    task_rows: int = remedies.ROWS_PER_TASK,
) -> DataFrame:
    """Assign bookings conflict-free slots on working days, in opening hours and not before birth.

    Each booking gets the least disruptive `remedy` for which the final schedule has capacity:

    - `kept`: unchanged. In a conflict, completed visits take priority over pending ones, and
      pending over canceled ones. Ties go to the lowest id.
    - `nearest_valid`: the first working day that is not before birth, at the closest open time.
    - `same_day`: the nearest 15-minute slot that day in which doctor and patient are both free.
    - `colleague`: the same day with another doctor of the same clinic and specialization. Without
      this, an overbooked doctor's bookings would be pushed years ahead.
    - `later_day`: the first later working day with a free slot.
    - `unplaced`: no free slot before the end of the year 9999; the booking is left unchanged.

    The original values are returned as `old_doctor_id`, `old_date` and `old_time`. Each task
    assigns at most about `task_rows` bookings.
    """
    slot_requests = materialize(_nearest_valid_slots(tables))
    unassigned = _find_displaced_bookings(slot_requests)
    schedule = materialize(slot_requests.join(unassigned, "appointment_id", "anti"))
    schedule = schedule.withColumn("remedy", lit("nearest_valid"))
    ordered_remedies = {
        "same_day": remedies.on_same_day,
        "colleague": (
            partial(remedies.with_colleague, tables.staff)
            if allow_other_doctor
            else None
        ),
        "later_day": remedies.on_later_day,
    }
    for name, remedy in ordered_remedies.items():
        if remedy and not unassigned.isEmpty():
            assigned = remedy(unassigned, schedule, task_rows)
            schedule = schedule.unionByName(assigned.withColumn("remedy", lit(name)))
            unassigned = materialize(
                unassigned.join(assigned, "appointment_id", "anti")
            )
    return _compare_with_original(schedule, tables.appointments)


def summarize_schedule_changes(schedule: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the booking count and the mean and maximum days moved per remedy and status.

    This shows, for example, how many completed visits were reassigned to another doctor.
    """
    days_moved = date_diff("appointment_date", "old_date")
    return (
        with_status_name(schedule, statuses, "left")
        .groupBy("remedy", "status_name")
        .agg(
            count("*").alias("booking_count"),
            avg(days_moved).alias("mean_days_moved"),
            F.max(days_moved).alias("most_days_moved"),
        )
    )


def _nearest_valid_slots(tables: ClinicTables) -> DataFrame:
    """Move each booking to the nearest slot the calendar rules allow. Lower `priority` wins."""
    day = col("appointment_date")
    time = col("appointment_time")
    status = col("status_name")
    earliest_day = when(is_before_birth(), col("date_of_birth")).otherwise(day)
    valid_day = working_day_to_date(working_day_number(earliest_day))
    valid_time = clamp_to_opening_hours(time)
    status_rank = (
        when(status == COMPLETED, 0)
        .when(status.isin(*INACTIVE_STATUSES), 2)
        .otherwise(1)
    )
    is_unchanged = valid_day.eqNullSafe(day) & valid_time.eqNullSafe(time)
    bookings = with_status_name(tables.appointments, tables.statuses, "left")
    return (
        with_birth_date(bookings, tables.patients, "left")
        .withColumns(
            {
                "priority": when(is_unchanged, status_rank).otherwise(status_rank + 3),
                "appointment_date": valid_day,
                "appointment_time": valid_time,
            }
        )
        .select(*remedies.SLOT_REQUEST_COLUMNS)
    )


def _find_displaced_bookings(slot_requests: DataFrame) -> DataFrame:
    """Return the bookings that lose a slot conflict. Most have no conflict and skip ranking."""
    person_slots = explode_person_slots(slot_requests, "appointment_id")
    conflicts = join_skewed_to_aggregate(
        person_slots,
        find_slot_conflicts(person_slots, PERSON_SLOT_KEY),
        PERSON_SLOT_KEY,
        "semi",
    )
    candidates = materialize(slot_requests.join(conflicts, "appointment_id", "semi"))
    displaced_dfs = [candidates.limit(0)]
    # A booking outranked only by one that lost another conflict may keep its slot, so re-rank it.
    while not candidates.isEmpty():
        accepted = materialize(select_top_priority_proposals(candidates, ["priority"]))
        candidates = candidates.join(accepted, "appointment_id", "anti")
        for kind, id_column in PERSON_ID_COLUMNS.items():
            occupied_slots = accepted.select(
                id_column, *SLOT_KEY, lit(True).alias(kind)
            )
            candidates = candidates.join(occupied_slots, [id_column, *SLOT_KEY], "left")
        flagged = materialize(
            candidates.select(
                *remedies.SLOT_REQUEST_COLUMNS,
                coalesce(*PERSON_ID_COLUMNS).alias("beaten")
            )
        )
        displaced_dfs.append(flagged.where("beaten").drop("beaten"))
        candidates = flagged.where(isnull("beaten")).drop("beaten")
    return union_all(displaced_dfs)


def _compare_with_original(schedule: DataFrame, appointments: DataFrame) -> DataFrame:
    rebuilt = (
        appointments.withColumnsRenamed(_ORIGINAL_COLUMN_ALIASES)
        .join(
            schedule.select("appointment_id", *_ORIGINAL_COLUMN_ALIASES, "remedy"),
            "appointment_id",
            "left",
        )
        .withColumns(
            {new: coalesce(new, old) for new, old in _ORIGINAL_COLUMN_ALIASES.items()}
        )
    )
    applied_remedy = col("remedy")
    is_unchanged = struct(*_ORIGINAL_COLUMN_ALIASES) == struct(
        *_ORIGINAL_COLUMN_ALIASES.values()
    )
    remedy = (
        when(applied_remedy.isNull(), "unplaced")
        .when(is_unchanged, "kept")
        .otherwise(applied_remedy)
    )
    return rebuilt.select(
        *APPOINTMENTS.columns,
        *_ORIGINAL_COLUMN_ALIASES.values(),
        remedy.alias("remedy")
    )
