"""Schema definitions for all input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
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
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Tables deduplicated on a natural key (the first column), keeping the first row to arrive.
KEYED_TABLES = ("customers", "sellers", "products", "shop_orders", "reviews")
# Append-only tables with a surrogate ``id`` assigned at load time.
SURROGATE_KEY_TABLES = ("order_items", "ab_events")
STORE_TABLES = KEYED_TABLES + SURROGATE_KEY_TABLES
# Table for lines rejected during a load.
QUARANTINE = "rejected_lines"

SCHEMAS = {
    "customers": columns(customer_id=TEXT, customer_state=TEXT, signup_date=DATE),
    "sellers": columns(seller_id=TEXT, seller_state=TEXT, category_focus=TEXT),
    "products": columns(product_id=TEXT, category=TEXT, price=MONEY, weight_g=INT),
    "shop_orders": columns(
        order_id=TEXT,
        customer_id=TEXT,
        order_date=DATE,
        delivered_date=DATE,
        estimated_delivery=DATE,
        status=TEXT,
    ),
    "reviews": columns(review_id=TEXT, order_id=TEXT, score=INT, review_date=DATE),
    "order_items": columns(
        id=LONG,
        order_id=TEXT,
        product_id=TEXT,
        seller_id=TEXT,
        price=MONEY,
        freight_value=MONEY,
    ),
    "ab_events": columns(
        id=LONG,
        experiment_id=TEXT,
        variant=TEXT,
        customer_id=TEXT,
        event_type=TEXT,
        event_date=DATE,
        converted=INT,
    ),
    "landing_lines": columns(
        line_id=LONG, received_at=TIMESTAMP_NTZ, target=TEXT, line=TEXT
    ),
    QUARANTINE: columns(line_id=LONG, target=TEXT, line=TEXT, reason=TEXT),
    "api_requests": columns(
        request_id=LONG,
        received_at=TIMESTAMP_NTZ,
        endpoint=TEXT,
        customer_id=TEXT,
        experiment_id=TEXT,
        alpha=DOUBLE,
        base_rate=DOUBLE,
        mde=DOUBLE,
        power=DOUBLE,
    ),
    "past_predictions": columns(
        run_id=TEXT, customer_id=TEXT, churn_probability=DOUBLE, actual=INT
    ),
    "model_nodes": columns(
        node_key=TEXT,
        tree=INT,
        node=INT,
        feature=TEXT,
        threshold=DOUBLE,
        yes_node=INT,
        no_node=INT,
        leaf_value=DOUBLE,
        cover=DOUBLE,
    ),
}

# Default values for columns missing from the source. All other columns default to null.
DEFAULTS = {("ab_events", "converted"): 0}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match the schema of ``table``.

    Missing columns are filled with their defaults, except for the first, which is the key and is required.
    """
    schema = SCHEMAS[table]
    source_columns = {name.lower() for name in df.columns}
    if schema.names[0] not in source_columns:
        raise ValueError(f"Rows for {table} need a {schema.names[0]} column.")

    def cast_field(field: StructField):
        value = (
            F.col(field.name)
            if field.name in source_columns
            else F.lit(DEFAULTS.get((table, field.name)))
        )
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, schema))
