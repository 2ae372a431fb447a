"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardbook.plans import (
    change_feed,
    cleaning,
    dashboards,
    deduplication,
    diagnosis_reports,
    integrity,
    loading,
    patient_reports,
    predictions,
    publishing,
    scheduling,
    validation,
    volume_reports,
)
from wardbook.streaming import bookings, changes

_JOB_MODULES = (
    loading,
    integrity,
    validation,
    cleaning,
    scheduling,
    deduplication,
    volume_reports,
    patient_reports,
    diagnosis_reports,
    publishing,
    change_feed,
    dashboards,
    predictions,
    bookings,
    changes,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}
