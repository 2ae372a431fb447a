"""Find alternative slots for bookings whose requested slot is unavailable.

Each remedy takes the `waiting` bookings and the `schedule` of assigned ones, and returns those it
assigns. It iterates until an exact check shows that none of the remaining bookings can be assigned.

Each pass partitions the bookings into tasks of about `task_rows`, along with the calendars they
need, and splits long queues into shards. A task assigns its bookings sequentially (see `seating`).
If two tasks assign the same person's slot, priority decides and the other booking is retried.
"""

from collections.abc import Callable
from datetime import date
from itertools import count
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wardbook.functions.dates import working_day_to_date, working_day_number
from wardbook.functions.times import booked_slots_bitmask
from wardbook.operators import seating
from wardbook.operators.relational import join_skewed_to_aggregate
from wardbook.operators.slots import (
    DOCTOR_SLOT_KEY,
    PERSON_ID_COLUMNS,
    PERSON_KEY,
    explode_person_slots,
    select_top_priority_proposals,
)
from wardbook.sources.scratch import materialize

# A booking with its requested doctor and slot. Lower priority values take precedence.
SLOT_REQUEST_COLUMNS = ["appointment_id", "patient_id", *DOCTOR_SLOT_KEY, "priority"]
ROWS_PER_TASK = 10_000

_TEAM_KEYS = ["clinic_id", "specialization"]
_POOL_DAY_KEYS = ["pool", "day"]


def on_same_day(
    waiting: DataFrame, schedule: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Assign bookings to the nearest 15-minute slot in which their doctor and patient are free."""
    # Each doctor forms a separate pool, as does each booking without a doctor.
    pool_key = xxhash64(isnull("doctor_id"), coalesce("doctor_id", "appointment_id"))
    waiting = waiting.withColumn("pool", pool_key)
    return _allocate_pool_slots(
        waiting, waiting.select("pool", "doctor_id").distinct(), schedule, task_rows
    )


def with_colleague(
    staff: DataFrame,
    waiting: DataFrame,
    schedule: DataFrame,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Assign bookings to any free doctor of the same clinic and specialization on the same day."""
    teams = staff.dropna(subset=_TEAM_KEYS).select(
        xxhash64(*_TEAM_KEYS).alias("pool"), col("staff_id").alias("doctor_id")
    )
    return _allocate_pool_slots(
        waiting.join(teams, "doctor_id"), teams, schedule, task_rows
    )


def on_later_day(
    waiting: DataFrame, schedule: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Assign bookings to the first later working day on which their doctor and patient are free.

    A booking that loses a conflict frees a slot that other bookings may already have skipped.
    Further passes therefore move assigned bookings earlier, until none has an earlier free day.
    """
    max_day_exclusive = working_day_number(lit(date.max)) + 1
    slot_requests = waiting.withColumns(
        {"day": _working_day_index(), "limit": max_day_exclusive}
    )
    base_calendars = materialize(
        _build_calendars(schedule, explode_person_slots(waiting).select(*PERSON_KEY))
    )
    assigned = waiting.limit(0)
    pending = slot_requests
    calendars = base_calendars
    total_count = pending_count = slot_requests.count()
    for attempt in count():
        partitioned = assign_queues_to_tasks(
            pending, calendars, ceil(pending_count / task_rows), task_rows, attempt
        )
        new_assignments = _resolve_slot_conflicts(
            _apply_with_calendars(seating.seat_on_later_days, partitioned, calendars)
        )
        assigned = materialize(
            assigned.join(new_assignments, "appointment_id", "anti").unionByName(
                new_assignments
            )
        )
        if total_count <= task_rows:
            # A single task processed every booking, so there were no cross-task conflicts.
            return assigned
        calendars = _add_to_calendars(base_calendars, assigned)
        assigned_days = assigned.select(
            "appointment_id", _working_day_index().alias("placed_on")
        )
        bounded_requests = slot_requests.join(
            assigned_days, "appointment_id", "left"
        ).withColumns(
            {
                "limit": coalesce("placed_on", "limit"),
                "task": _hash_bucket(ceil(total_count / task_rows)),
            }
        )
        bounded_requests = materialize(bounded_requests.drop("placed_on"))
        check_availability = seating.with_room_before_limit
        movable_ids = _apply_with_calendars(
            check_availability, bounded_requests, calendars, "appointment_id long"
        )
        pending = materialize(
            bounded_requests.join(movable_ids, "appointment_id", "semi")
        )
        if not (pending_count := pending.count()):
            return assigned


def assign_queues_to_tasks(
    bookings: DataFrame, calendars: DataFrame, tasks: int, task_rows: int, seed: int
) -> DataFrame:
    """Add each booking's `task`, its shard index (`piece`) and its queue's shard count (`pieces`).

    A booking is queued under its doctor or its patient, whichever has the higher load.
    """
    loads = (
        explode_person_slots(bookings)
        .select(*PERSON_KEY, lit(1).alias("load"), lit(1).alias("waiting"))
        .unionByName(
            calendars.select(*PERSON_KEY, bit_count("taken").alias("load")), True
        )
        .groupBy(*PERSON_KEY)
        .agg(
            F.sum("load").alias("load"),
            F.ceil(F.sum("waiting") / task_rows).alias("pieces"),
        )
    )
    loads = materialize(loads.dropna(subset="pieces"))
    for kind, id_column in PERSON_ID_COLUMNS.items():
        queues = loads.where(col("kind") == kind).select(
            col("person_id").alias(id_column),
            struct("load", *PERSON_KEY, "pieces").alias(kind),
        )
        bookings = bookings.join(queues, id_column, "left")
    queue = greatest(*PERSON_ID_COLUMNS)
    shard = _hash_bucket(queue["pieces"], seed=seed)
    task_id = pmod(F.hash(queue) + shard, lit(max(tasks, 1)))
    partitioned = bookings.withColumns(
        {"pieces": queue["pieces"], "piece": shard, "task": task_id}
    )
    return materialize(partitioned.drop(*PERSON_ID_COLUMNS))


def _allocate_pool_slots(
    waiting: DataFrame, pools: DataFrame, schedule: DataFrame, task_rows: int
) -> DataFrame:
    """Allocate the free 15-minute slots of the doctors in each booking's `pool`, per day."""
    assigned = waiting.select(*SLOT_REQUEST_COLUMNS).limit(0)
    waiting = waiting.withColumn("day", _working_day_index())
    calendars = _build_calendars_for_days("patient", waiting, schedule)
    waiting = materialize(
        _with_occupied_slots(waiting, "patient", calendars, "patient_taken")
    )
    doctor_days = _expand_pool_doctor_days(waiting, pools)
    calendars = calendars.unionByName(
        _build_calendars_for_days("doctor", doctor_days, schedule)
    )
    for attempt in count():
        availability = materialize(
            _with_occupied_slots(doctor_days, "doctor", calendars, "taken")
        )
        waiting = materialize(
            _filter_shared_availability(waiting, "patient_taken", availability, "taken")
        )
        availability = _filter_shared_availability(
            availability, "taken", waiting, "patient_taken"
        )
        pool_days = waiting.select(*_POOL_DAY_KEYS).unionByName(
            availability.select(*_POOL_DAY_KEYS)
        )
        loads = materialize(
            pool_days.groupBy(*_POOL_DAY_KEYS).agg(F.count("*").alias("load"))
        )
        day_loads = loads.groupBy("day").agg(F.sum("load").alias("load"))
        if not (max_day_load := day_loads.agg(F.max("load")).first()[0]):
            return assigned

        def assign_tasks(df: DataFrame, key: str) -> DataFrame:
            shard = _hash_bucket(F.ceil(col("load") / task_rows), key, attempt)
            bucket = pmod(F.hash("pool") + shard, lit(ceil(max_day_load / task_rows)))
            return df.join(loads, _POOL_DAY_KEYS).withColumn(
                "task", xxhash64("day", bucket)
            )

        bookings = assign_tasks(waiting, "appointment_id")
        doctors = assign_tasks(availability, "doctor_id")
        new_assignments = _resolve_slot_conflicts(
            _apply_per_task(seating.seat_in_pools, bookings, doctors)
        )
        assigned = assigned.unionByName(new_assignments)
        if max_day_load <= task_rows:
            # Each day fit in a single task, so no further pass is needed.
            return assigned
        doctor_days = availability.drop("taken")
        calendars = _add_to_calendars(calendars, new_assignments)
        waiting = waiting.join(new_assignments, "appointment_id", "anti").drop(
            "patient_taken"
        )
        waiting = _with_occupied_slots(waiting, "patient", calendars, "patient_taken")


def _expand_pool_doctor_days(waiting: DataFrame, pools: DataFrame) -> DataFrame:
    """Return one row per pool doctor and day requested by a patient who still has a free slot.

    There are few days and many doctors, so the days are repartitioned before the join fans out.
    """
    eligible = waiting.where(col("patient_taken") != seating.FULL_DAY_MASK)
    pool_days = eligible.select(*_POOL_DAY_KEYS).distinct()
    num_partitions = waiting.sparkSession.sparkContext.defaultParallelism
    return materialize(pool_days.repartition(num_partitions, "day").join(pools, "pool"))


def _filter_shared_availability(
    df: DataFrame, mask_column: str, other_df: DataFrame, other_mask_column: str
) -> DataFrame:
    """Keep rows that share a free slot with any row of `other_df` for the same pool and day."""
    common_masks = other_df.groupBy(*_POOL_DAY_KEYS).agg(
        bit_and(other_mask_column).alias("always")
    )
    joined = join_skewed_to_aggregate(df, common_masks, _POOL_DAY_KEYS, "inner")
    return joined.where(
        col(mask_column).bitwiseOR(col("always")) != seating.FULL_DAY_MASK
    ).drop("always")


def _apply_with_calendars(
    func: Callable, bookings: DataFrame, calendars: DataFrame, schema: str | None = None
) -> DataFrame:
    """Apply `func` to each task's bookings and their doctors' and patients' later calendar days."""
    start_days = (
        explode_person_slots(bookings, "task", "day")
        .groupBy("task", *PERSON_KEY)
        .agg(F.min("day").alias("from"))
    )
    task_calendars = join_skewed_to_aggregate(
        calendars, start_days, PERSON_KEY, "inner"
    ).where(col("day") > col("from"))
    return _apply_per_task(func, bookings, task_calendars, schema)


def _apply_per_task(
    func: Callable[[pa.Table, pa.Table], pa.Table],
    bookings: DataFrame,
    calendars: DataFrame,
    schema: StructType | str | None = None,
) -> DataFrame:
    # Re-alias the columns to avoid ambiguous references when one side derives from the other.
    calendars = calendars.select(*(col(name).alias(name) for name in calendars.columns))
    cogrouped = bookings.groupBy("task").cogroup(calendars.groupBy("task"))
    return cogrouped.applyInArrow(
        func, schema or from_arrow_schema(seating.SLOT_ASSIGNMENT_SCHEMA)
    )


def _resolve_slot_conflicts(assignments: DataFrame) -> DataFrame:
    proposals = assignments.withColumn(
        "appointment_date", working_day_to_date(col("day"))
    ).select(*SLOT_REQUEST_COLUMNS)
    return materialize(select_top_priority_proposals(proposals, ["priority"]))


def _build_calendars(
    schedule: DataFrame, filter_keys: DataFrame | None = None
) -> DataFrame:
    """Build the `taken` slot bitmask per person and `day`, limited to `filter_keys` if given."""
    person_slots = explode_person_slots(schedule).withColumn(
        "day", _working_day_index()
    )
    if filter_keys is not None:
        person_slots = join_skewed_to_aggregate(
            person_slots, filter_keys.distinct(), filter_keys.columns, "semi"
        )
    occupied_mask = booked_slots_bitmask(col("appointment_time")).alias("taken")
    return person_slots.groupBy(*PERSON_KEY, "day").agg(occupied_mask)


def _add_to_calendars(calendars: DataFrame, bookings: DataFrame) -> DataFrame:
    """Merge the slots occupied by `bookings` into the calendars."""
    grouped = calendars.unionByName(_build_calendars(bookings)).groupBy(
        *PERSON_KEY, "day"
    )
    return materialize(grouped.agg(bit_or("taken").alias("taken")))


def _build_calendars_for_days(
    kind: str, df: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Build doctor or patient calendars for the (person, `day`) pairs in `df`."""
    join_keys = [PERSON_ID_COLUMNS[kind], "day"]
    person_days = df.select(*join_keys).distinct()
    bookings = join_skewed_to_aggregate(
        schedule.withColumn("day", _working_day_index()), person_days, join_keys, "semi"
    )
    return materialize(_build_calendars(bookings).where(col("kind") == kind))


def _with_occupied_slots(
    df: DataFrame, kind: str, calendars: DataFrame, column: str
) -> DataFrame:
    occupied_masks = calendars.where(col("kind") == kind).select(
        col("person_id").alias(PERSON_ID_COLUMNS[kind]),
        "day",
        col("taken").alias(column),
    )
    return df.join(occupied_masks, [PERSON_ID_COLUMNS[kind], "day"], "left").fillna(
        0, column
    )


def _working_day_index() -> Column:
    return working_day_number("appointment_date")


def _hash_bucket(
    num_buckets: Column | int, key: str = "appointment_id", seed: int = 0
) -> Column:
    return pmod(xxhash64(lit(seed), key), lit(num_buckets))
