"""Declared schemas of the raw source tables and the rules that constrain them.

The catalog is data, not code: operators in ``goldsmith.operators`` take
column names and know nothing about the domains; the plans read their
configuration from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The column types the declared schemas use.
_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema_of(ddl: str) -> StructType:
    """A ``name type, ...`` column list as a StructType, without a session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name]))
    return StructType(fields)


@dataclass(frozen=True)
class TableDef:
    name: str
    domain: str
    ddl: str  # declared schema, in column order
    time_columns: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return schema_of(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


#: Lists beside the raw tables that some reports look things up in. They carry no
#: quality rules and are not part of the layers.
LISTS: dict[str, TableDef] = {
    t.name: t
    for t in [
        TableDef("professors", "university", "professor_id bigint, first_name string, last_name string, hired_at string", ("hired_at",)),
        TableDef("opportunity_contacts", "crm", "opportunity_id bigint, contact_id bigint"),
        TableDef("semesters", "university", "semester_id bigint, code string, year bigint, half bigint, start_date string, end_date string",
                 ("start_date", "end_date")),
        TableDef("leads", "crm", "lead_id bigint, first_name string, last_name string, email string, source string, status string, "
                 "score bigint, created_at string", ("created_at",)),
    ]
}

TABLES: dict[str, TableDef] = {
    t.name: t
    for t in [
        TableDef(
            "students", "university",
            "student_id bigint, first_name string, last_name string, email string, "
            "birth_date string, enrolled_at string, country string",
            ("birth_date", "enrolled_at"),
        ),
        TableDef(
            "courses", "university",
            "course_id bigint, code string, name string, credits bigint, department string, "
            "professor_id bigint",
        ),
        TableDef(
            "enrollments", "university",
            "enrollment_id bigint, student_id bigint, course_id bigint, semester_id bigint, "
            "enrolled_at string, status string",
            ("enrolled_at",),
        ),
        TableDef(
            "grades", "university",
            "grade_id bigint, enrollment_id bigint, score double, weight double, graded_at string",
            ("graded_at",),
        ),
        TableDef(
            "customers", "billing",
            "customer_id bigint, external_ref bigint, first_name string, last_name string, "
            "email string, country string, created_at string, segment string",
            ("created_at",),
        ),
        TableDef(
            "products", "billing",
            "product_id bigint, sku string, name string, category string, monthly_price double, "
            "active boolean",
        ),
        TableDef(
            "subscriptions", "billing",
            "subscription_id bigint, customer_id bigint, product_id bigint, status string, "
            "start_date string, end_date string",
            ("start_date", "end_date"),
        ),
        TableDef(
            "invoices", "billing",
            "invoice_id bigint, customer_id bigint, issued_at string, due_at string, status string, "
            "currency string, total double",
            ("issued_at", "due_at"),
        ),
        TableDef(
            "invoice_items", "billing",
            "invoice_item_id bigint, invoice_id bigint, product_id bigint, quantity bigint, "
            "unit_price double, line_total double",
        ),
        TableDef(
            "payments", "billing",
            "payment_id bigint, invoice_id bigint, amount double, paid_at string",
            ("paid_at",),
        ),
        TableDef(
            "opportunities", "crm",
            "opportunity_id bigint, account_id bigint, name string, stage string, amount double, "
            "created_at string, close_date string",
            ("created_at", "close_date"),
        ),
        TableDef(
            "activities", "crm",
            "activity_id bigint, contact_id bigint, opportunity_id bigint, type string, "
            "occurred_at string",
            ("occurred_at",),
        ),
    ]
}

RAW_TABLES: tuple[str, ...] = tuple(TABLES)

# Leads are not delivered as a raw table; callers supply them as a DataFrame.
LEADS = TableDef(
    "leads", "crm",
    "lead_id bigint, first_name string, last_name string, email string, source string, "
    "status string, score bigint, created_at timestamp_ntz",
)


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str
    allow_nulls: bool = False


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("enrollments", "student_id", "students", "student_id"),
    ForeignKey("enrollments", "course_id", "courses", "course_id"),
    ForeignKey("grades", "enrollment_id", "enrollments", "enrollment_id"),
    ForeignKey("invoices", "customer_id", "customers", "customer_id"),
    ForeignKey("subscriptions", "customer_id", "customers", "customer_id"),
    ForeignKey("invoice_items", "invoice_id", "invoices", "invoice_id"),
    ForeignKey("payments", "invoice_id", "invoices", "invoice_id"),
    ForeignKey("invoice_items", "product_id", "products", "product_id"),
    ForeignKey("subscriptions", "product_id", "products", "product_id"),
    ForeignKey("activities", "opportunity_id", "opportunities", "opportunity_id", allow_nulls=True),
)


@dataclass(frozen=True)
class DateOrder:
    table: str
    start_column: str
    end_column: str
    repair_flag: str | None = None  # Silver flag set when the end is nulled


DATE_ORDERS: tuple[DateOrder, ...] = (
    DateOrder("invoices", "issued_at", "due_at"),
    DateOrder("subscriptions", "start_date", "end_date", "end_date_quality_valid"),
    DateOrder("opportunities", "created_at", "close_date", "close_date_quality_valid"),
)

REPAIRS: dict[str, DateOrder] = {d.table: d for d in DATE_ORDERS if d.repair_flag}


@dataclass(frozen=True)
class NumericRange:
    table: str
    column: str
    minimum: float | None = None
    maximum: float | None = None


NUMERIC_RANGES: tuple[NumericRange, ...] = (
    NumericRange("invoice_items", "unit_price", 0.0),
    NumericRange("invoice_items", "line_total", 0.0),
    NumericRange("invoices", "total", 0.0),
    NumericRange("payments", "amount", 0.0),
    NumericRange("products", "monthly_price", 0.0),
    NumericRange("opportunities", "amount", 0.0),
    NumericRange("invoice_items", "quantity", 1.0),
    NumericRange("courses", "credits", 1.0),
    NumericRange("grades", "score", 0.0, 100.0),
    NumericRange("grades", "weight", 0.0, 1.0),
)

# Columns whose extents are profiled: every range-checked column.
EXTENT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("courses", "credits"),
    ("grades", "score"),
    ("grades", "weight"),
    ("products", "monthly_price"),
    ("invoices", "total"),
    ("invoice_items", "quantity"),
    ("invoice_items", "unit_price"),
    ("invoice_items", "line_total"),
    ("payments", "amount"),
    ("opportunities", "amount"),
)


@dataclass(frozen=True)
class AllowedValues:
    table: str
    column: str
    values: tuple[str, ...] = field(default_factory=tuple)


# Business vocabularies, as the source system defines them.
INVOICE_STATUSES = ("paid", "pending", "overdue")
CURRENCIES = ("ARS", "BRL", "CLP", "COP", "EUR", "MXN", "PEN", "USD")
SUBSCRIPTION_STATUSES = ("active", "cancelled", "paused")
OPPORTUNITY_STAGES = ("prospect", "qualification", "proposal", "negotiation", "won", "lost")
ENROLLMENT_STATUSES = ("active", "completed", "dropped", "failed")
LEAD_STATUSES = ("new", "contacted", "qualified", "converted", "lost")
ACTIVITY_TYPES = ("call", "demo", "email", "meeting", "note")

ALLOWED_VALUES: tuple[AllowedValues, ...] = (
    AllowedValues("invoices", "status", INVOICE_STATUSES),
    AllowedValues("invoices", "currency", CURRENCIES),
    AllowedValues("subscriptions", "status", SUBSCRIPTION_STATUSES),
    AllowedValues("opportunities", "stage", OPPORTUNITY_STAGES),
    AllowedValues("enrollments", "status", ENROLLMENT_STATUSES),
)

# Categorical columns whose value frequencies are profiled.
CATEGORICAL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("enrollments", "status"),
    ("subscriptions", "status"),
    ("invoices", "status"),
    ("invoices", "currency"),
    ("opportunities", "stage"),
    ("activities", "type"),
)

LINE_TOTAL_TOLERANCE = 0.01
WEIGHT_TOLERANCE = 0.01
MONEY_TOLERANCE = 0.01

# Time columns checked for parsing, in report order.
PARSED_TIME_COLUMNS: tuple[tuple[str, str], ...] = tuple(
    (t.name, c) for t in TABLES.values() for c in t.time_columns
)
