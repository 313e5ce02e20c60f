"""Explicit schemas for every table. The warehouse never uses schema inference."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Field:
    """A column of a delivered file. ``max_length`` is the maximum string length, in code points."""

    name: str
    data_type: DataType = TEXT
    max_length: int | None = None


@dataclass(frozen=True)
class Dataset:
    """The definition of a source file type and the raw table it is loaded into."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return schema(**{field.name: field.data_type for field in self.fields})


CUSTOMERS = Dataset(
    "customers",
    (
        Field("customer_id", max_length=50),
        Field("customer_unique_id", max_length=50),
        Field("customer_zip_code_prefix", INTEGER),
        Field("customer_city", max_length=100),
        Field("customer_state", max_length=10),
    ),
    key="customer_id",
)

ORDERS = Dataset(
    "orders",
    (
        Field("order_id", max_length=50),
        Field("customer_id", max_length=50),
        Field("order_status", max_length=30),
        Field("order_purchase_timestamp", max_length=30),
        Field("order_approved_at", max_length=30),
        Field("order_delivered_carrier_date", max_length=30),
        Field("order_delivered_customer_date", max_length=30),
        Field("order_estimated_delivery_date", max_length=30),
    ),
    key="order_id",
)

PAYMENTS = Dataset(
    "payments",
    (
        Field("order_id", max_length=50),
        Field("payment_sequential", INTEGER),
        Field("payment_type", max_length=30),
        Field("payment_installments", INTEGER),
        Field("payment_value", AMOUNT),
    ),
)

# Listed in load order.
DATASETS = (CUSTOMERS, ORDERS, PAYMENTS)

# Timestamp columns of the raw orders, stored as strings.
ORDER_TIMESTAMP_COLUMNS = ORDERS.columns[3:]

# Identifies a unique customer, who may have multiple accounts (``customer_id``).
PERSON_KEY = "customer_unique_id"

# The only status that counts toward revenue. Matching is case- and whitespace-sensitive.
DELIVERED = "delivered"

RAW_SCHEMAS = {dataset.name: dataset.schema for dataset in DATASETS}

STAGING_SCHEMAS = {
    "customers": schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "orders": schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
    ),
    "payments": schema(order_id=TEXT, payment_type=TEXT, payment_value=AMOUNT),
}

MART_SCHEMAS = {
    "daily_revenue": schema(order_date=DATE, daily_revenue=TOTAL),
    "customer_retention": schema(
        cohort_month=DATE,
        customer_unique_id=TEXT,
        days_since_prev_order=INTEGER,
        order_id=TEXT,
        order_seq_num=LONG,
        prev_purchase_date=DATE,
        purchase_date=DATE,
    ),
}

ARCHIVED_FILES_SCHEMA = schema(
    file_id=LONG, delivery_date=DATE, dataset=TEXT, header=TEXT
)
ARCHIVED_RECORDS_SCHEMA = schema(record_id=LONG, file_id=LONG, record_text=TEXT)


def change_feed_schema(dataset: Dataset) -> StructType:
    """Return the change feed schema: the update ID and timestamps, followed by all columns of the dataset."""
    return StructType(
        schema(update_id=LONG, changed_at=TIME, received_at=TIME).fields
        + dataset.schema.fields
    )
