"""Apply repairs using write-audit-publish: stage the output, validate it, then commit."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wardbook.concurrency import run_concurrently
from wardbook.operators import checks, repairs
from wardbook.operators.bookings import with_month_start
from wardbook.operators.repairs import AFFECTED_COLUMN
from wardbook.plans.steps import Run, build_summary_table
from wardbook.sources.tables import ClinicTables
from wardbook.sources.warehouse import Transaction

AUDIT_SCHEMA = (
    "step_no int, step string, rows_affected long, violations_before long, "
    "violations_after long, blocking_conflicts long, accepted boolean"
)


@dataclass(frozen=True)
class Repair:
    """A repair to a single table and the checks that validate it."""

    name: str
    table: str
    reads: tuple[str, ...]
    # Returns the full repaired table, with rows to update or delete flagged as affected.
    mark: Callable[[ClinicTables], DataFrame]
    count_violations: Callable[[ClinicTables], int]
    # Counts the input rows that would conflict with each other after the repair.
    count_conflicts: Callable[[ClinicTables], int] = lambda _: 0
    deletes: bool = False
    # An exhaustive repair must affect exactly the violating rows and leave no violations.
    exhaustive: bool = True

    @property
    def writes(self) -> tuple[str, ...]:
        """The names of the output tables. Deleted rows are archived in a separate table."""
        return (self.table, f"deleted_{self.table}") if self.deletes else (self.table,)


def build_prebirth_repair(
    filter_appointments: Callable[
        [DataFrame], DataFrame
    ] = lambda appointments: appointments,
    first_visit_after_days: int = repairs.FIRST_VISIT_AFTER_DAYS,
    spacing_days: int = repairs.VISIT_SPACING_DAYS,
) -> Repair:
    """Build a repair for bookings dated before birth, scoped by `filter_appointments`."""

    def mark_repaired_dates(tables: ClinicTables) -> DataFrame:
        selected = filter_appointments(tables.appointments)
        plan = repairs.plan_prebirth_dates(
            selected, tables.patients, first_visit_after_days, spacing_days
        )
        return repairs.mark_planned_dates(tables.appointments, plan)

    def count_violations(tables: ClinicTables) -> int:
        selected = filter_appointments(tables.appointments)
        return checks.appointments_before_birth(selected, tables.patients).count()

    return Repair(
        "fix_prebirth_dates",
        "appointments",
        ("appointments", "patients"),
        mark_repaired_dates,
        count_violations,
    )


DELETE_INACTIVE_DIAGNOSES = Repair(
    "delete_inactive_diagnoses",
    table="cases",
    reads=("cases", "appointments", "statuses"),
    mark=repairs.mark_inactive_diagnoses,
    count_violations=lambda t: checks.cases_on_inactive_bookings(t).count(),
    deletes=True,
)
RESCHEDULE_TIME = Repair(
    "reschedule_time",
    table="appointments",
    reads=("appointments", "reschedule_requests"),
    mark=lambda t: repairs.mark_rescheduled(t.appointments, t.reschedule_requests),
    count_violations=lambda t: checks.count_doctor_double_bookings(t.appointments),
    exhaustive=False,
)
FIX_PREBIRTH_DATES = build_prebirth_repair()
SHIFT_WEEKEND_APPOINTMENTS = Repair(
    "shift_weekend_appointments",
    table="appointments",
    reads=("appointments",),
    mark=lambda t: repairs.mark_weekend_shift(t.appointments),
    count_violations=lambda t: checks.weekend_appointments(t.appointments).count(),
    count_conflicts=lambda t: repairs.weekend_shift_conflicts(t.appointments).count(),
)

# Order matters: fixing a pre-birth date may move the booking onto a weekend.
STANDARD_REPAIRS = (
    DELETE_INACTIVE_DIAGNOSES,
    RESCHEDULE_TIME,
    FIX_PREBIRTH_DATES,
    SHIFT_WEEKEND_APPOINTMENTS,
)


def apply_repairs(
    tables: ClinicTables, run: Run, steps: Sequence[Repair], cautious: bool = False
) -> ClinicTables:
    """Apply each repair to the output of the last accepted one and return the final tables.

    Each step commits its table and its `repair_audit` row atomically, so a restart never applies
    or logs it twice. Repaired bookings are written with `month_start`.

    If `cautious` is set, a step that has conflicts or fails validation is rejected and the run
    continues with the next. Otherwise, double bookings caused by a repair are tolerated, and an
    exhaustive repair raises an error if it leaves a violation or modifies any other row.
    """
    audit: list[dict[str, Any]] = []
    for repair in steps:
        audit.append(
            run.once(
                repair.name,
                partial(_attempt_repair, repair, tables, run, audit, cautious),
            )
        )
        if audit[-1]["accepted"]:
            tables = tables.replace(**{repair.table: run.warehouse.read(repair.table)})
    return tables


def _attempt_repair(
    repair: Repair,
    tables: ClinicTables,
    run: Run,
    audit: list[dict[str, Any]],
    cautious: bool,
    draft: Transaction,
) -> dict[str, Any]:
    (rows_affected, violations_after), conflict_count, violations_before = (
        run_concurrently(
            draft.spark,
            [
                lambda: _write_and_verify(repair, tables, draft),
                lambda: repair.count_conflicts(tables),
                lambda: repair.count_violations(tables),
            ],
        )
    )
    verified = (
        (violations_after, rows_affected) == (0, violations_before)
        if repair.exhaustive
        else violations_after <= violations_before
    )
    if repair.exhaustive and not verified and not cautious:
        raise RuntimeError(
            f"{repair.name} changed {rows_affected} rows for {violations_before} violations, "
            f"left {violations_after} violations and was not committed"
        )
    accepted = not cautious or (verified and not conflict_count)
    if not accepted:
        for table_name in repair.writes:
            draft.copy(table_name, run.warehouse, table_name)
    audit_entry = {
        "step_no": len(audit) + 1,
        "step": repair.name,
        "rows_affected": rows_affected,
        "violations_before": violations_before,
        "violations_after": violations_after,
        "blocking_conflicts": conflict_count,
        "accepted": accepted,
    }
    draft.replace(
        "repair_audit",
        build_summary_table(draft.spark, [*audit, audit_entry], AUDIT_SCHEMA),
    )
    return audit_entry


def _write_and_verify(
    repair: Repair, tables: ClinicTables, draft: Transaction
) -> list[int]:
    """Stage the repaired table, then count affected rows and violations in the written data."""
    marked = repair.mark(tables)
    if repair.table == "appointments":
        marked = with_month_start(marked)
    if repair.deletes:
        target_table, deleted_table = repair.writes
        with_reason = marked.withColumn(
            "reason", when(col(AFFECTED_COLUMN), repair.name)
        )
        draft.split(
            target_table, deleted_table, with_reason.drop(AFFECTED_COLUMN), "reason"
        )
        affected = draft.read(deleted_table)
    else:
        written = draft.replace(
            repair.table, marked, shown=marked.drop(AFFECTED_COLUMN).columns
        )
        affected = written.where(AFFECTED_COLUMN)
    staged_tables = tables.replace(**{repair.table: draft.read(repair.table)})
    return run_concurrently(
        draft.spark, [affected.count, lambda: repair.count_violations(staged_tables)]
    )
