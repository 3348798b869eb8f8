"""Declared schemas of the seven raw inputs and of the silver fact.

Inputs are read under these schemas (columns bound by name) rather than
inferred, so a malformed file cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, I, TS = T.StringType(), T.DoubleType(), T.DateType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEALS = _schema(
    ("transaction_id", S), ("customer_id", S), ("property_id", S), ("agent_id", S),
    ("city", S), ("deal_date", DT), ("deal_price", D), ("commission_amount", D),
    ("payment_mode", S), ("deal_status", S),
)
CUSTOMERS = _schema(
    ("customer_id", S), ("age", I), ("home_city", S), ("segment", S),
    ("income_band", S), ("acquisition_channel", S), ("signup_date", DT),
)
PROPERTY_UNITS = _schema(
    ("property_id", S), ("property_type", S), ("city", S), ("size_sqm", D),
    ("list_price", D), ("year_built", I),
)
AGENTS = _schema(
    ("agent_id", S), ("agent_city", S), ("experience_years", D),
    ("base_commission_rate", D), ("agent_rating", D),
)
LISTINGS = _schema(
    ("listing_id", S), ("property_id", S), ("agent_id", S), ("listing_channel", S),
    ("listed_price", D), ("days_on_market", I), ("sold_flag", I),
)
INTERACTIONS = _schema(
    ("interaction_id", S), ("customer_id", S), ("property_id", S), ("interaction_type", S),
    ("interaction_time", TS), ("received_at", TS), ("notes", S),
)
CUSTOMER_MONTHLY_METRICS = _schema(
    ("customer_id", S), ("year_month", S), ("visits", I), ("inquiries", I), ("saved_listings", I),
)

# Input name -> (schema, key column or None).  The name is also the raw file's stem.
INPUTS: dict[str, tuple[T.StructType, str | None]] = {
    "deals": (DEALS, "transaction_id"),
    "customers": (CUSTOMERS, "customer_id"),
    "property_units": (PROPERTY_UNITS, "property_id"),
    "agents": (AGENTS, "agent_id"),
    "listings": (LISTINGS, "listing_id"),
    "interactions": (INTERACTIONS, "interaction_id"),
    "customer_monthly_metrics": (CUSTOMER_MONTHLY_METRICS, None),
}

# Audit columns appended to every bronze row.
AUDIT_COLUMNS = ("ingestion_time", "source_file", "layer")

# Columns of the silver transaction fact, in stored order.
FACT_COLUMNS = (
    "property_id", "agent_id", "customer_id", "transaction_id", "city", "deal_date",
    "deal_price", "commission_amount", "payment_mode", "deal_status", "year_month",
    "price_category", "home_city", "segment", "income_band", "property_type",
    "property_city", "price_per_sqm", "property_age", "property_category", "agent_city",
    "experience_level", "commission_category", "listing_channel", "listed_price",
    "days_on_market", "sold_flag", "city_variation_flag",
)
