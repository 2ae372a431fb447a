"""Load, validate, repair and analyse the appointment data of a clinic network with PySpark."""

from wardbook.period import DEFAULT_PERIOD, ReportingPeriod
from wardbook.session import build_session
from wardbook.sources.scratch import scratch_scope
from wardbook.sources.tables import ClinicTables, open_tables
from wardbook.sources.warehouse import Warehouse

__all__ = [
    "DEFAULT_PERIOD",
    "ClinicTables",
    "ReportingPeriod",
    "Warehouse",
    "build_session",
    "open_tables",
    "scratch_scope",
]
