"""What the standard repairs would do: row by row, to double bookings and to monthly counts.

Each booking carries its stored values through the repairs, so no before and after table have to
be joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    equal_null,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from wardbook.functions.dates import month_start
from wardbook.operators.bookings import active, is_in_date_range, with_clinic
from wardbook.operators.checks import cases_on_inactive_bookings
from wardbook.operators.repairs import (
    fix_prebirth_dates,
    reschedule_time,
    shift_weekend_appointments,
)
from wardbook.operators.slots import (
    PERSON_SLOT_KEY,
    PERSON_ID_COLUMNS,
    SLOT_KEY,
    explode_person_slots,
)
from wardbook.operators.task_sizes import apply_by_key
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import ClinicTables


def build_changelog(tables: ClinicTables) -> DataFrame:
    """Return one entry per repair step and row it deletes or actually changes, with the reason."""
    deletions = cases_on_inactive_bookings(tables).select(
        lit(1).alias("step_no"),
        lit("inactive_booking").alias("reason"),
        lit("cases").alias("table_name"),
        col("case_id").alias("row_id"),
    )
    original_slot = ("stored_date", "stored_time")
    rescheduled_slot = ("stored_date", "appointment_time")
    birth_corrected_slot = ("born_date", "appointment_time")
    final_slot = ("appointment_date", "appointment_time")
    steps = array(
        _changelog_entry(2, "time_request", original_slot, rescheduled_slot),
        _changelog_entry(3, "before_birth", rescheduled_slot, birth_corrected_slot),
        _changelog_entry(4, "weekend", birth_corrected_slot, final_slot),
    )
    updates = (
        _with_all_repairs(tables)
        .select(
            lit("appointments").alias("table_name"),
            col("appointment_id").alias("row_id"),
            inline(steps),
        )
        .where(
            ~equal_null("old_date", "new_date") | ~equal_null("old_time", "new_time")
        )
    )
    return deletions.unionByName(updates, allowMissingColumns=True)


def find_induced_conflicts(tables: ClinicTables) -> DataFrame:
    """Return slots that are double-booked after the repairs and have more bookings than before."""
    is_unchanged = equal_null("stored_date", "appointment_date") & equal_null(
        "stored_time", "appointment_time"
    )
    final_slot = _slot_occupancy(
        "appointment_date", "appointment_time", is_unchanged, lit(True)
    )
    vacated_slot = _slot_occupancy(
        "stored_date", "stored_time", ~is_unchanged, lit(False)
    )
    required_columns = [
        *PERSON_ID_COLUMNS.values(),
        *SLOT_KEY,
        "stored_date",
        "stored_time",
    ]
    occupancy = (
        materialize(_with_all_repairs(tables).select(*required_columns))
        .select("doctor_id", "patient_id", inline(array(final_slot, vacated_slot)))
        .where(col("before") | col("after"))
    )

    def count_bookings(person_slots: DataFrame) -> DataFrame:
        return person_slots.groupBy(*PERSON_SLOT_KEY).agg(
            count_if("before").alias("bookings_before"),
            count_if("after").alias("bookings_after"),
        )

    slot_counts = apply_by_key(
        count_bookings,
        PERSON_SLOT_KEY,
        explode_person_slots(occupancy, "before", "after"),
    )
    return slot_counts.where(
        col("bookings_after") > greatest("bookings_before", lit(1))
    )


def impact_by_month(tables: ClinicTables) -> DataFrame:
    """Count active bookings and moves per clinic and month, before and after the date repairs."""
    bookings = active(
        _with_date_repairs(tables).where(is_in_date_range()), tables.statuses
    )
    month_transitions = (
        with_clinic(bookings, tables)
        .groupBy(
            "clinic_name",
            month_start("stored_date").alias("before"),
            month_start("appointment_date").alias("after"),
        )
        .count()
        .withColumn("moved", col("before") != col("after"))
        .unpivot(
            ["clinic_name", "moved", "count"],
            ["before", "after"],
            "side",
            "month_start",
        )
    )
    is_before = col("side") == "before"
    is_moved = col("moved")
    metric_conditions = {
        "count_before": is_before,
        "moved_out": is_before & is_moved,
        "moved_in": ~is_before & is_moved,
        "count_after": ~is_before,
    }
    return month_transitions.groupBy("clinic_name", "month_start").agg(
        *[
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in metric_conditions.items()
        ]
    )


def _with_date_repairs(tables: ClinicTables) -> DataFrame:
    """Apply the date repairs, keeping the original `stored_date` and intermediate `born_date`."""
    original = tables.appointments.withColumn("stored_date", col("appointment_date"))
    birth_corrected = fix_prebirth_dates(original, tables.patients)
    return shift_weekend_appointments(
        birth_corrected.withColumn("born_date", col("appointment_date"))
    )


def _with_all_repairs(tables: ClinicTables) -> DataFrame:
    """Apply the date and time repairs, which are independent, also keeping `stored_time`."""
    bookings = _with_date_repairs(tables).withColumn(
        "stored_time", col("appointment_time")
    )
    return reschedule_time(bookings, tables.reschedule_requests)


def _changelog_entry(
    step_no: int, reason: str, old_slot: tuple[str, str], new_slot: tuple[str, str]
) -> Column:
    field_names = ("old_date", "old_time", "new_date", "new_time")
    fields = [
        col(column).alias(name)
        for column, name in zip((*old_slot, *new_slot), field_names)
    ]
    return struct(lit(step_no).alias("step_no"), lit(reason).alias("reason"), *fields)


def _slot_occupancy(
    date_column: str, time_column: str, occupied_before: Column, occupied_after: Column
) -> Column:
    return struct(
        col(date_column).alias("appointment_date"),
        col(time_column).alias("appointment_time"),
        occupied_before.alias("before"),
        occupied_after.alias("after"),
    )
