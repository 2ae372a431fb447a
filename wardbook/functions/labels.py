"""Status and gender constants used by the rules and reports."""

from pyspark.sql import Column

# Canonical status labels. A booking is active unless its status is in INACTIVE_STATUSES.
COMPLETED = "Completed"
CANCELED = "Canceled"
NO_SHOW = "No-Show"
INACTIVE_STATUSES = (CANCELED, NO_SHOW)
PENDING_STATUSES = ("Checked In", "Confirmed", "Scheduled", "Rescheduled")

# Maps alternative spellings to their canonical status label.
STATUS_ALIASES = {"Cancelled": "Canceled", "Checked_In": "Checked In"}

# Allowed gender values for a registration.
GENDERS = ("Male", "Female", "Other")


def outcome_buckets(status: Column) -> dict[str, Column]:
    """Return the condition for each outcome count column. A status may match no bucket."""
    return {
        "canceled_count": status == CANCELED,
        "no_show_count": status == NO_SHOW,
        "completed_count": status == COMPLETED,
        "pending_count": status.isin(*PENDING_STATUSES),
    }
