"""Column types and constraints for every table.

Parquet does not enforce constraints, so they are declared here and validated by Spark jobs.

    clinics 1-* staff 1-* appointments 1-* cases *-1 diagnosis_types
             patients 1-* appointments *-1 statuses
                          appointments 1-* prescriptions
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from wardbook.functions.labels import GENDERS

ID_TYPE = LongType()
DATE_TYPE = DateType()
SECONDS_OF_DAY_TYPE = IntegerType()
RAW_STRING_TYPE = StringType()


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Every column is required, and the first is the primary key."""

    name: str
    columns: Mapping[str, DataType]
    unique: str | None = None
    references: Mapping[str, "TableSpec"] = field(default_factory=dict)
    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    first_key: int = 1

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.columns))

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each VARCHAR column, in code points."""
        return {
            name: data_type.length
            for name, data_type in self.columns.items()
            if isinstance(data_type, VarcharType)
        }

    @property
    def schema(self) -> StructType:
        """The read schema. It allows nulls and overlong strings so that checks can detect them."""
        return StructType(
            [
                StructField(name, StringType() if name in self.widths else data_type)
                for name, data_type in self.columns.items()
            ]
        )


CLINICS = TableSpec(
    "clinics",
    {
        "clinic_id": ID_TYPE,
        "clinic_name": VarcharType(100),
        "street_address": VarcharType(255),
        "city": VarcharType(50),
        "zip_code": VarcharType(10),
        "phone_number": VarcharType(20),
    },
    unique="phone_number",
)

STAFF = TableSpec(
    "staff",
    {
        "staff_id": ID_TYPE,
        "first_name": VarcharType(50),
        "last_name": VarcharType(50),
        "specialization": VarcharType(100),
        "phone_number": VarcharType(20),
        "email": VarcharType(255),
        "clinic_id": ID_TYPE,
    },
    unique="email",
    references={"clinic_id": CLINICS},
    first_key=100,
)

PATIENTS = TableSpec(
    "patients",
    {
        "patient_id": ID_TYPE,
        "first_name": VarcharType(100),
        "last_name": VarcharType(100),
        "date_of_birth": DATE_TYPE,
        "gender": VarcharType(10),
        "contact_number": VarcharType(20),
        "email": VarcharType(255),
    },
    unique="email",
    domains={"gender": GENDERS},
    first_key=1000,
)

STATUSES = TableSpec(
    "statuses",
    {"status_id": ID_TYPE, "status_name": VarcharType(50)},
    unique="status_name",
)

APPOINTMENTS = TableSpec(
    "appointments",
    {
        "appointment_id": ID_TYPE,
        "patient_id": ID_TYPE,
        "doctor_id": ID_TYPE,
        "appointment_date": DATE_TYPE,
        "appointment_time": SECONDS_OF_DAY_TYPE,
        "status_id": ID_TYPE,
    },
    references={"patient_id": PATIENTS, "doctor_id": STAFF, "status_id": STATUSES},
    first_key=10000,
)

DIAGNOSIS_TYPES = TableSpec(
    "diagnosis_types",
    {"diagnosis_code": VarcharType(25), "diagnosis_description": VarcharType(2000)},
)

CASES = TableSpec(
    "cases",
    {"case_id": ID_TYPE, "diagnosis_code": VarcharType(25), "appointment_id": ID_TYPE},
    references={"diagnosis_code": DIAGNOSIS_TYPES, "appointment_id": APPOINTMENTS},
)

PRESCRIPTIONS = TableSpec(
    "prescriptions",
    {
        "prescription_id": ID_TYPE,
        "appointment_id": ID_TYPE,
        "issue_date": DATE_TYPE,
        "expiration_date": DATE_TYPE,
        "medication_name": VarcharType(500),
        "medication_dosage": VarcharType(300),
    },
    references={"appointment_id": APPOINTMENTS},
    first_key=100,
)

RESCHEDULE_REQUESTS = TableSpec(
    "reschedule_requests",
    {
        "request_id": ID_TYPE,
        "doctor_id": ID_TYPE,
        "patient_id": ID_TYPE,
        "new_time": SECONDS_OF_DAY_TYPE,
    },
)

APPOINTMENT_BATCHES = TableSpec(
    "appointment_batches",
    {
        "batch_id": ID_TYPE,
        "line_no": IntegerType(),
        "patient_id": ID_TYPE,
        "doctor_id": ID_TYPE,
        "appointment_date": RAW_STRING_TYPE,
        "appointment_time": RAW_STRING_TYPE,
        "status_id": ID_TYPE,
    },
)

PATIENT_BATCHES = TableSpec(
    "patient_batches",
    {
        "batch_id": ID_TYPE,
        "line_no": IntegerType(),
        "first_name": RAW_STRING_TYPE,
        "last_name": RAW_STRING_TYPE,
        "date_of_birth": RAW_STRING_TYPE,
        "gender": RAW_STRING_TYPE,
        "contact_number": RAW_STRING_TYPE,
        "email": RAW_STRING_TYPE,
    },
)

APPOINTMENT_CHANGES = TableSpec(
    "appointment_changes",
    {
        "change_id": ID_TYPE,
        "change_type": StringType(),
        **APPOINTMENTS.columns,
        "changed_at": TimestampNTZType(),
        "received_at": TimestampNTZType(),
    },
)

# Tables that are loaded and reported on, in foreign key dependency order (parents first).
CORE_TABLES = (CLINICS, STAFF, PATIENTS, STATUSES, APPOINTMENTS, DIAGNOSIS_TYPES, CASES)
# Tables whose constraints are validated.
CONSTRAINED_TABLES = (*CORE_TABLES, PRESCRIPTIONS)
# Input feeds not yet applied to the database. Rows may be delivered more than once.
FEED_TABLES = (
    RESCHEDULE_REQUESTS,
    APPOINTMENT_BATCHES,
    PATIENT_BATCHES,
    APPOINTMENT_CHANGES,
)

TABLE_SPECS = {spec.name: spec for spec in (*CONSTRAINED_TABLES, *FEED_TABLES)}
