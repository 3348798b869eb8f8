"""Small hand-built inputs under the declared schemas; missing columns are NULL."""

from __future__ import annotations

import datetime as dt

from estatelake.schemas import AGENTS, CUSTOMERS, DEALS, LISTINGS, PROPERTY_UNITS

D = dt.date


def frame(spark, schema, rows: list[dict]):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def deal(**kw):
    base = {"transaction_id": "T1", "customer_id": "C1", "property_id": "P1", "agent_id": "A1",
            "city": "Alpha", "deal_date": D(2020, 1, 15), "deal_price": 100.0,
            "commission_amount": 10.0, "payment_mode": "Cash", "deal_status": "Completed"}
    base.update(kw)
    return base


def deals(spark, rows):
    return frame(spark, DEALS, rows)


def customers(spark, rows):
    return frame(spark, CUSTOMERS, rows)


def properties(spark, rows):
    return frame(spark, PROPERTY_UNITS, rows)


def agents(spark, rows):
    return frame(spark, AGENTS, rows)


def listings(spark, rows):
    return frame(spark, LISTINGS, rows)
