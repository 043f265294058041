"""Explicit schemas and key columns. No reader in this package uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
LONG = LongType()
DOUBLE = DoubleType()
INT = IntegerType()
CLOCK = TimestampNTZType()
FLAG = BooleanType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Every advertiser has its own catalogue, so product IDs are only unique within an advertiser.
PRODUCT_KEY = ("advertiser_id", "product_id")
LIST_KEY = ("date", "advertiser_id")
PRODUCT_DAY_KEY = ("date", "advertiser_id", "product_id")

ADS_FEED = "ads_views"
VIEWS_FEED = "product_views"

ADVERTISER_IDS_SCHEMA = schema_of(advertiser_id=TEXT)

# Schemas of the raw event CSV files, keyed by feed.
EVENT_SCHEMAS = {
    ADS_FEED: schema_of(advertiser_id=TEXT, product_id=TEXT, type=TEXT, date=DATE),
    VIEWS_FEED: schema_of(advertiser_id=TEXT, product_id=TEXT, date=DATE),
}

# Event schemas plus the timestamp (UTC) at which each event landed in storage.
LANDED_EVENT_SCHEMAS = {
    feed: schema_of(schema, landed_at=CLOCK) for feed, schema in EVENT_SCHEMAS.items()
}

DELIVERIES_SCHEMA = schema_of(file_name=TEXT, feed=TEXT, landed_at=CLOCK, body=TEXT)

REQUESTS_SCHEMA = schema_of(
    request_id=LONG, requested_at=CLOCK, endpoint=TEXT, advertiser_id=TEXT, model=TEXT
)

PRODUCT_SCHEMA = schema_of(advertiser_id=TEXT, product_id=TEXT)
PRODUCT_DAY_SCHEMA = schema_of(date=DATE, advertiser_id=TEXT, product_id=TEXT)
CTR_LISTS_SCHEMA = schema_of(
    PRODUCT_DAY_SCHEMA, click=LONG, impression=LONG, ctr=DOUBLE
)
VIEW_LISTS_SCHEMA = schema_of(PRODUCT_DAY_SCHEMA, count=LONG)
