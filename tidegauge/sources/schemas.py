"""Table schemas and schema validation. Timestamps are UTC instants."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
TIME = TimestampType()
TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# Maps each declared type to the stored types that can be upcast to it losslessly.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "timestamp": ("timestamp_ntz",),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def columns(**types: DataType) -> StructType:
    """Build a schema from column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def check_schema(
    actual_schema: StructType, expected_schema: StructType, table: str
) -> None:
    """Validate a schema, raising a ``SchemaError`` that lists all missing columns and type mismatches."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif actual_type != expected_type and actual_type not in _COMPATIBLE_TYPES.get(
            expected_type, ()
        ):
            errors.append(
                f"column {field.name} is {actual_type}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


# One row per view or like. There is no user table, so user attributes are denormalized onto each row.
FEED = columns(
    user_id=LONG,
    post_id=LONG,
    action=TEXT,
    time=TIME,
    gender=INT,
    age=INT,
    os=TEXT,
    exp_group=INT,
    source=TEXT,
    country=TEXT,
    city=TEXT,
    loaded_at=TIME,
)

# One row per message. user_id and the user attributes refer to the sender.
MESSAGES = columns(
    user_id=LONG,
    receiver_id=LONG,
    time=TIME,
    gender=INT,
    age=INT,
    os=TEXT,
    loaded_at=TIME,
)

POSTS = columns(post_id=LONG, author_id=LONG, created_at=TIME, body=TEXT)

# One row per line of a tab-separated export of the feed log.
EXPORT_LINES = columns(line_id=LONG, file_name=TEXT, raw_line=TEXT)

# One row per comparison of two experiment arms. Both dates are inclusive.
EXPERIMENTS = columns(
    experiment_id=LONG,
    start_date=DATE,
    end_date=DATE,
    control_group=INT,
    treatment_group=INT,
)

# One row per marketing campaign. The baseline period runs from pre_start to the day before start_date.
CAMPAIGNS = columns(
    campaign_id=LONG, pre_start=DATE, start_date=DATE, end_date=DATE, hashtag=TEXT
)

# One row per campaign and country. Maintained manually, so expect duplicates and inconsistent spellings.
CAMPAIGN_COUNTRIES = columns(campaign_id=LONG, country=TEXT)

# Activity totals per day and dimension value (gender, os or age).
SLICES = columns(
    event_date=DATE,
    dimension=TEXT,
    dimension_value=TEXT,
    views=LONG,
    likes=LONG,
    messages_received=LONG,
    messages_sent=LONG,
    users_received=LONG,
    users_sent=LONG,
)

# One row per metric and 15-minute window whose value fell outside the expected bounds.
ALERTS = columns(
    metric=TEXT,
    ts=TIME,
    value=DOUBLE,
    low=DOUBLE,
    up=DOUBLE,
    change=DOUBLE,
    message=TEXT,
    dashboard_link=TEXT,
    event_date=DATE,
)
