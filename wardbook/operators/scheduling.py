"""Query doctors' daily schedules and reschedule bookings into free slots."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    date_add,
    explode,
    lit,
    sort_array,
)

from wardbook.functions.dates import is_weekend, working_day_to_date, working_day_number
from wardbook.functions.times import free_slot_times, booked_slots_bitmask
from wardbook.operators.checks import after_hours_appointments, weekend_appointments
from wardbook.operators.relational import join_skewed_to_aggregate, union_all
from wardbook.operators.repairs import WEEKEND_SHIFT_DAYS, filter_shift_target_days
from wardbook.operators.slots import (
    DOCTOR_DAY_KEY,
    DOCTOR_SLOT_KEY,
    PATIENT_SLOT_KEY,
    find_blocked_proposals,
    find_slot_conflicts,
    select_top_priority_proposals,
    rank_and_limit_per_day,
    assign_free_times,
)
from wardbook.sources.scratch import materialize

MAX_CANDIDATE_WORKING_DAYS = 10


def doctor_day_schedule(
    appointments: DataFrame, doctor_id: int, day: date
) -> DataFrame:
    """Return the bookings for the given doctor and day."""
    return appointments.where(
        (col("doctor_id") == doctor_id) & (col("appointment_date") == day)
    )


def double_booked_day_schedules(appointments: DataFrame) -> DataFrame:
    """Return all bookings for each (doctor, day) that has a double booking."""
    conflict_days = (
        find_slot_conflicts(appointments, DOCTOR_SLOT_KEY)
        .select(*DOCTOR_DAY_KEY)
        .distinct()
    )
    return join_skewed_to_aggregate(
        appointments, conflict_days, DOCTOR_DAY_KEY, "semi"
    ).select(*appointments.columns)


def double_booked_day_free_slots(appointments: DataFrame) -> DataFrame:
    """Return one row per `free_time` for each (doctor, day) that has a double booking."""
    return (
        appointments.dropna(subset=DOCTOR_SLOT_KEY)
        .groupBy(*DOCTOR_SLOT_KEY)
        .count()
        .groupBy(*DOCTOR_DAY_KEY)
        .agg(
            booked_slots_bitmask(col("appointment_time")).alias("taken"),
            F.max("count").alias("most"),
        )
        .where(col("most") > 1)
        .select(
            *DOCTOR_DAY_KEY, explode(free_slot_times(col("taken"))).alias("free_time")
        )
    )


def plan_double_booking_moves(appointments: DataFrame) -> DataFrame:
    """Assign a free same-day `new_time` to all but the first booking in each doctor conflict."""
    conflicting = join_skewed_to_aggregate(
        appointments,
        find_slot_conflicts(appointments, DOCTOR_SLOT_KEY),
        DOCTOR_SLOT_KEY,
        "inner",
    )
    to_move = conflicting.where(col("appointment_id") != col("first_appointment_id"))
    return _plan_same_day_moves(to_move, appointments)


def plan_after_hours_moves(appointments: DataFrame) -> DataFrame:
    """Assign a free same-day `new_time` to each booking outside opening hours."""
    return _plan_same_day_moves(after_hours_appointments(appointments), appointments)


def plan_weekend_moves(
    appointments: DataFrame, days_to_try: int = MAX_CANDIDATE_WORKING_DAYS
) -> DataFrame:
    """Assign each weekend booking a `new_date` on which its doctor and patient are both free.

    Round 1 tries the date two days later, and each further round tries the next working day for
    the bookings still unassigned. When candidates conflict, the lowest id wins. `round_no` is the
    round that succeeded; both it and `new_date` are null if no free slot was found.

    Most bookings are assigned in round 1, so later candidates are generated only for the rest.
    These are checked against the weekday bookings in one pass, and after that only against each
    other. The loop exits early once every booking that has a candidate is assigned.
    """
    weekend_bookings = weekend_appointments(appointments)
    first_candidates = materialize(
        _generate_candidate_slots(
            weekend_bookings, filter_shift_target_days(appointments), [1]
        )
    )
    first_assignments = materialize(select_top_priority_proposals(first_candidates))

    later_round_numbers = range(2, days_to_try + 1)
    unassigned = weekend_bookings.join(first_assignments, "appointment_id", "anti")
    weekday_bookings = appointments.where(~is_weekend("appointment_date"))
    existing_bookings = weekday_bookings.unionByName(
        first_assignments, allowMissingColumns=True
    )
    later_candidates = materialize(
        _generate_candidate_slots(unassigned, existing_bookings, later_round_numbers)
    )
    later_assignments = [first_assignments.limit(0)]
    rounds, pending_count = later_candidates.agg(
        sort_array(collect_set("round_no")), count_distinct("appointment_id")
    ).first()
    for round_no in rounds:
        candidates = later_candidates.where(col("round_no") == round_no)
        later_assignments.append(
            materialize(
                select_top_priority_proposals(
                    _filter_remaining_candidates(
                        candidates, union_all(later_assignments)
                    )
                )
            )
        )
        if not (pending_count := pending_count - later_assignments[-1].count()):
            break

    assignments = union_all([first_assignments, *later_assignments]).select(
        "appointment_id", col("appointment_date").alias("new_date"), "round_no"
    )
    original_dates = weekend_bookings.select(
        "appointment_id", col("appointment_date").alias("old_date")
    )
    return original_dates.join(assignments, "appointment_id", "left")


def apply_moves(appointments: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply the `new_date` or `new_time` in `moves`, leaving unassigned bookings unchanged."""
    column_mapping = {"new_date": "appointment_date", "new_time": "appointment_time"}
    update_columns = [column for column in column_mapping if column in moves.columns]
    return (
        appointments.join(
            moves.select("appointment_id", *update_columns), "appointment_id", "left"
        )
        .withColumns(
            {
                column_mapping[column]: coalesce(column, column_mapping[column])
                for column in update_columns
            }
        )
        .select(*appointments.columns)
    )


def _plan_same_day_moves(to_move: DataFrame, appointments: DataFrame) -> DataFrame:
    """Assign bookings to their doctor's free times. `new_time` is null if none is left."""
    to_move = to_move.select("appointment_id", *DOCTOR_SLOT_KEY)
    booked_masks = appointments.groupBy(*DOCTOR_DAY_KEY).agg(
        booked_slots_bitmask(col("appointment_time")).alias("taken")
    )
    ranked = (
        rank_and_limit_per_day(to_move, DOCTOR_DAY_KEY)
        .join(booked_masks, DOCTOR_DAY_KEY)
        .withColumn("free_times", free_slot_times(col("taken")))
    )
    assignments = assign_free_times(ranked, DOCTOR_DAY_KEY).select(
        "appointment_id", "new_time"
    )
    return to_move.withColumnRenamed("appointment_time", "old_time").join(
        assignments, "appointment_id", "left"
    )


def _generate_candidate_slots(
    weekend_bookings: DataFrame,
    existing_bookings: DataFrame,
    round_numbers: Iterable[int],
) -> DataFrame:
    """Generate one candidate per booking and round, dropping conflicts with existing bookings."""
    first_day = working_day_number(date_add("appointment_date", WEEKEND_SHIFT_DAYS))
    candidates = (
        weekend_bookings.select("appointment_id", "patient_id", *DOCTOR_SLOT_KEY)
        .withColumn("round_no", explode(lit(list(round_numbers)).cast("array<int>")))
        .withColumn(
            "appointment_date", working_day_to_date(first_day + col("round_no") - 1)
        )
    )
    join_keys = ["appointment_id", "round_no"]
    return candidates.join(
        find_blocked_proposals(candidates, existing_bookings, join_keys),
        join_keys,
        "anti",
    )


def _filter_remaining_candidates(
    candidates: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Drop candidates whose booking is already assigned or that conflict with an assignment."""
    for join_keys in (["appointment_id"], DOCTOR_SLOT_KEY, PATIENT_SLOT_KEY):
        candidates = candidates.join(assignments.select(*join_keys), join_keys, "anti")
    return candidates
