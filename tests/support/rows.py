"""Row and table factories with defaults, so tests set only relevant fields. All data is synthetic."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook import ClinicTables
from wardbook.sources.schema import TABLE_SPECS

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
WEDNESDAY = date(2025, 3, 5)
SATURDAY = date(2025, 3, 1)
SUNDAY = date(2025, 3, 2)

LABELS = (
    "Scheduled",
    "Confirmed",
    "Checked_In",
    "Completed",
    "Cancelled",
    "No-Show",
    "Rescheduled",
    "Waitlisted",
)
SCHEDULED = 1
CHECKED_IN = 3
COMPLETED = 4
CANCELED = 5
NO_SHOW = 6
WAITLISTED = 8
STATUSES = [
    {"status_id": key, "status_name": label} for key, label in enumerate(LABELS, 1)
]


def at(hours: int, minutes: int = 0, seconds: int = 0) -> int:
    return hours * 3600 + minutes * 60 + seconds


def clinic(key: int, name: str = "North", **values) -> dict:
    return {
        "clinic_id": key,
        "clinic_name": name,
        "street_address": "1 Main Street",
        "city": "Town",
        "zip_code": "00001",
        "phone_number": f"555-{key}",
    } | values


def doctor(key: int, clinic_id: int | None = 1, **values) -> dict:
    return {
        "staff_id": key,
        "first_name": "Doctor",
        "last_name": f"Number {key}",
        "specialization": "General",
        "phone_number": f"555-{key}",
        "email": f"doctor{key}@clinic.example",
        "clinic_id": clinic_id,
    } | values


def patient(key: int, born: date | None = date(1980, 1, 1), **values) -> dict:
    return {
        "patient_id": key,
        "first_name": "Patient",
        "last_name": f"Number {key}",
        "date_of_birth": born,
        "gender": "Other",
        "contact_number": f"555-{key}",
        "email": f"patient{key}@home.example",
    } | values


def booking(
    key, day=MONDAY, time=at(9), *, doctor=1, patient=1, status=COMPLETED
) -> dict:
    return {
        "appointment_id": key,
        "patient_id": patient,
        "doctor_id": doctor,
        "appointment_date": day,
        "appointment_time": time,
        "status_id": status,
    }


def make_diagnosis_code(code: str, description: str | None = "A condition") -> dict:
    return {"diagnosis_code": code, "diagnosis_description": description}


def make_case(key: int, appointment_id: int | None, code: str | None = "A") -> dict:
    return {"case_id": key, "diagnosis_code": code, "appointment_id": appointment_id}


def make_request(key: int, time: int | None, *, doctor=1, patient=1) -> dict:
    return {
        "request_id": key,
        "doctor_id": doctor,
        "patient_id": patient,
        "new_time": time,
    }


def make_booking_line(
    batch_id: int, line_no: int, day="2025-03-03", time="09:00", **kwargs
) -> dict:
    return {"batch_id": batch_id, "line_no": line_no} | booking(
        None, day, time, **kwargs
    )


def make_patient_line(
    batch_id: int, line_no: int, email: str | None, born="1980-01-01", **values
) -> dict:
    return {"batch_id": batch_id, "line_no": line_no} | patient(
        0, born, email=email, **values
    )


def make_change_event(
    key: int, minute: int, after_image: dict, change_type: str = "update"
) -> dict:
    event_time = datetime(2025, 11, 1, 8, minute)
    timestamps = {"changed_at": event_time, "received_at": event_time}
    return {"change_id": key, "change_type": change_type} | timestamps | after_image


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SPECS[name].schema))


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SPECS[name].schema)


def with_default_tables(rows: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Fill in missing tables with defaults.

    The defaults are one clinic, doctor, patient and diagnosis code, plus all statuses. Every other
    table is empty.
    """
    defaults = {
        "clinics": [clinic(1)],
        "staff": [doctor(1)],
        "patients": [patient(1)],
        "statuses": STATUSES,
        "diagnosis_types": [make_diagnosis_code("A")],
    }
    return {name: [] for name in TABLE_SPECS} | defaults | rows


def make_clinic_tables(spark: SparkSession, **rows: list[dict]) -> ClinicTables:
    rows_by_table = with_default_tables(rows)
    return ClinicTables(lambda name: make_dataframe(spark, name, rows_by_table[name]))


def append_parquet_file(folder: str | Path, name: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a table's directory."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"part-{part_number:03d}.parquet")


def write_tables(folder: str | Path, **rows: list[dict]) -> str:
    for name, table_rows in with_default_tables(rows).items():
        append_parquet_file(folder, name, table_rows)
    return str(folder)


def read_table_rows(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def collect_dicts(rows: DataFrame) -> list[dict]:
    return [row.asDict() for row in rows.collect()]


def collect_rows(rows: DataFrame, *columns: str) -> list:
    """Collect the rows in order as tuples, or as scalars if there is only one column."""
    selected_df = rows.select(*columns) if columns else rows
    return [tuple(row) if len(row) > 1 else row[0] for row in selected_df.collect()]


def collect_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Like `collect_rows`, but return a Counter for order-independent comparison."""
    return Counter(collect_rows(rows, *columns))
