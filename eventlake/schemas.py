"""Schemas for the three event types, their warehouse tables, and other tables that jobs read."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ERROR_ROUTE = "error"
INGESTION_TIME = "ingestion_timestamp"

# Allowed values for the enum fields (case-sensitive).
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered")
INVENTORY_REASONS = ("restock", "sale", "return", "damage")
ACTIVITY_TYPES = ("login", "logout", "view_product", "add_to_cart", "remove_from_cart")
PLATFORMS = ("web", "mobile", "tablet")

# Candidate event time fields, in order of precedence.
TIME_FIELDS = ("timestamp", "order_date", "event_time")

# Broker retention period for messages and dead letters.
RETENTION_DAYS = 7

_STRING = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type)


def lenient_field(name: str, data_type: DataType) -> StructField:
    """Return a field whose nonconforming values become null instead of rejecting the event."""
    return StructField(name, data_type, metadata={"lenient": True})


def is_lenient(field: StructField) -> bool:
    return field.metadata.get("lenient", False)


def nested_fields(data_type: DataType) -> list[StructField]:
    """Return the fields of a struct or array of structs, or an empty list for other types."""
    if isinstance(data_type, ArrayType):
        data_type = data_type.elementType
    return data_type.fields if isinstance(data_type, StructType) else []


def required_field_names(data_type: DataType) -> list[str]:
    return [field.name for field in nested_fields(data_type) if not field.nullable]


@dataclass(frozen=True)
class EventKind:
    """Definition of an ``event_type`` and the warehouse table that stores it."""

    route: str
    table: str
    export: str
    schema: StructType
    id_field: str
    detail_field: str
    time_field: str
    day_column: str
    cluster_by: tuple[str, ...]

    @property
    def identity(self) -> list[str]:
        """The fields that make up the event's deduplication key."""
        return [self.id_field, self.detail_field, self.time_field]

    @property
    def content(self) -> list[str]:
        """All column names except the ingestion timestamp."""
        return [name for name in self.schema.names if name != INGESTION_TIME]


_ITEM = StructType(
    [
        _required("product_id", _STRING),
        _required("product_name", _STRING),
        _required("quantity", _LONG),
        _required("price", _DOUBLE),
    ]
)
_ADDRESS = StructType(
    [
        _required("street", _STRING),
        _required("city", _STRING),
        _required("country", _STRING),
    ]
)
_SESSION = StructType(
    [_optional("session_id", _STRING), _optional("platform", _STRING)]
)

ORDERS = EventKind(
    route="order",
    table="orders",
    export="order_events",
    schema=StructType(
        [
            _required("event_type", _STRING),
            _required("order_id", _STRING),
            _required("customer_id", _STRING),
            _required("order_date", _TIME),
            _required("status", _STRING),
            _required("total_amount", _DOUBLE),
            _required("items", ArrayType(_ITEM)),
            _required("shipping_address", _ADDRESS),
            lenient_field(INGESTION_TIME, _TIME),
        ]
    ),
    id_field="order_id",
    detail_field="status",
    time_field="order_date",
    day_column="order_day",
    cluster_by=("customer_id", "status"),
)

INVENTORY = EventKind(
    route="inventory",
    table="inventory_logs",
    export="inventory_logs",
    schema=StructType(
        [
            _required("event_type", _STRING),
            _required("inventory_id", _STRING),
            _required("product_id", _STRING),
            _required("warehouse_id", _STRING),
            _required("quantity_change", _LONG),
            _required("reason", _STRING),
            _required("timestamp", _TIME),
            lenient_field(INGESTION_TIME, _TIME),
        ]
    ),
    id_field="inventory_id",
    detail_field="reason",
    time_field="timestamp",
    day_column="event_day",
    cluster_by=("warehouse_id", "product_id", "reason"),
)

ACTIVITY = EventKind(
    route="user_activity",
    table="user_activity",
    export="user_activity",
    schema=StructType(
        [
            _required("event_type", _STRING),
            _required("user_id", _STRING),
            _required("activity_type", _STRING),
            _optional("ip_address", _STRING),
            _optional("user_agent", _STRING),
            _required("timestamp", _TIME),
            _optional("metadata", _SESSION),
            lenient_field(INGESTION_TIME, _TIME),
        ]
    ),
    id_field="user_id",
    detail_field="activity_type",
    time_field="timestamp",
    day_column="event_day",
    cluster_by=("user_id", "activity_type"),
)

KINDS = (ORDERS, INVENTORY, ACTIVITY)
ROUTES = tuple(kind.route for kind in KINDS)

# One row per broker delivery. Rows with the same message_id are redeliveries.
MESSAGE_SCHEMA = StructType(
    [
        _optional("message_id", _LONG),
        _optional("publish_time", _TIME),
        _optional("ordering_key", _STRING),
        _optional("producer", _STRING),
        _optional("data", BinaryType()),
    ]
)

# One row per dead-letter queue delivery. Rows with the same letter_id are redeliveries.
DLQ_MESSAGE_SCHEMA = StructType(
    [
        _optional("letter_id", _LONG),
        _optional("error_type", _STRING),
        _optional("error_message", _STRING),
        _optional("raw_data", _STRING),
        _optional("timestamp", _TIME),
        _optional("ack_time", _TIME),
    ]
)

# Processing outcome of a delivered message. origin is the producer service or the archive file.
RECEIPT_SCHEMA = StructType(
    [
        _optional("message_id", _LONG),
        _optional("publish_time", _TIME),
        _optional("origin", _STRING),
        _optional("route", _STRING),
        _optional("bad_field", _STRING),
        _optional("event_time", _TIME),
    ]
)

# A message rejected from the warehouse tables, with its full payload.
REJECT_SCHEMA = StructType(
    [
        _optional("message_id", _LONG),
        _optional("origin", _STRING),
        _optional("table_name", _STRING),
        _optional("bad_field", _STRING),
        _optional("raw_data", _STRING),
        _optional(INGESTION_TIME, _TIME),
    ]
)

# An invalid message published as a dead letter. raw_value holds bytes raw_data can't represent.
DEAD_LETTER_SCHEMA = StructType(
    [
        _optional("error_message", _STRING),
        _optional("error_type", _STRING),
        _optional("raw_data", _STRING),
        _optional("timestamp", _TIME),
        _optional("raw_value", BinaryType()),
        _optional("message_id", _LONG),
        _optional("origin", _STRING),
    ]
)

# Text files packed into a single table, one row per line.
PACKED_LINES_SCHEMA = StructType(
    [
        _optional("file_name", _STRING),
        _optional("line_no", _LONG),
        _optional("line", _STRING),
    ]
)
