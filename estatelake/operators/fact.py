"""The silver transaction fact and the raw rows it leaves out.

``build_fact`` left-joins the clean deals to the four clean dimensions.
Every dimension already holds one row per join key, so each join keeps
the deal count.  The join order is chosen to shuffle little: properties and
listings are both joined on ``property_id``, so the second of the two reuses
the first one's partitioning, and they come last, as they add the most columns.
Join keys exist only for their own join, and columns that follow from the
deal's date and price are derived at the end.  For buyers, properties and listings no broadcast is forced:
adaptive execution turns a join into a broadcast only when the measured
size of a dimension is below its threshold.  Agents are counted: up to ``FEW_AGENTS``
are sent to every task, after the last time that the deals are moved.  Where there are more, each
agent's deals are dealt out to ``AGENT_PARTS`` parts and the agent's row is repeated for each of them,
since some agents handle a large share of all deals.  Hot buyers and properties are split by
adaptive execution if the dimensions are stored tables, as in the silver refresh.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions import bucketize, calendar_parts, mismatch_flag
from estatelake.operators.cleaners import (
    PRICE_BOUNDS,
    PRICE_LABELS,
    UNKNOWN,
    clean_agents,
    clean_customers,
    clean_deals,
    clean_listings,
    clean_property_units,
    deal_rules,
)
from estatelake.operators.rows import first_failed_rule
from estatelake.operators.texts import restore, shorten
from estatelake.schemas import DEALS, FACT_COLUMNS
from estatelake.sources.inputs import RawInputs

# Up to this many agents (some tens of megabytes) are sent to every task instead of moving the deals to them.
FEW_AGENTS = 500_000
# Parts into which the deals of each agent are dealt for the join when there are more.
AGENT_PARTS = 16

DEAL_COLUMNS = (
    "transaction_id", "customer_id", "property_id", "agent_id", "city", "deal_date",
    "deal_price", "commission_amount", "payment_mode", "deal_status", "year_month", "price_category",
)
# Those that go through the joins; the others follow from them.
JOINED_DEAL_COLUMNS = DEAL_COLUMNS[:-2]


def _key_names(key: str) -> list[str]:
    return [f"__has_{key}", f"__key_{key}"]


def spread_key(key: str, spread_by: str | Column) -> dict[str, Column]:
    """Join-key columns for a foreign key that may be NULL.

    The join uses two columns: whether the key is set, and the key itself
    or, when it is NULL, the row's own ``spread_by`` value.  A NULL key
    therefore matches nothing (every dimension row has the flag set), as
    in a plain equi-join, but NULL-key rows hash to many partitions
    instead of all landing in the one partition of the NULL key.
    """
    has, value = _key_names(key)
    spread = F.col(spread_by) if isinstance(spread_by, str) else spread_by
    return {has: F.col(key).isNotNull(), value: F.coalesce(F.col(key), spread.cast("string"))}


def dimension_keys(dim: DataFrame, key: str) -> DataFrame:
    """A dimension with the two join-key columns that match :func:`spread_key`; the key column is dropped."""
    has, value = _key_names(key)
    return dim.select(F.lit(True).alias(has), F.col(key).alias(value),
                      *[c for c in dim.columns if c != key])


def _in_parts(agents: DataFrame) -> DataFrame:
    """Each agent's row once per part.  Grouping by key and part tells Catalyst that they are unique, so it
    still drops the join where no agent column is needed."""
    parts = agents.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(AGENT_PARTS - 1))))
    return dimension_keys(parts.dropDuplicates(["agent_id", "__part"]), "agent_id")


def _join_agents(deals: DataFrame, agents: DataFrame) -> DataFrame:
    """The deals dealt out to parts of their agents, joined there."""
    keys = {**spread_key("agent_id", "transaction_id"), "__part": F.pmod(F.hash("transaction_id"), F.lit(AGENT_PARTS))}
    return deals.withColumns(keys).join(_in_parts(agents), list(keys), "left").drop(*keys)


def build_fact(deals: DataFrame, customers: DataFrame, properties: DataFrame, agents: DataFrame, listings: DataFrame,
               arrange: Callable[[DataFrame], DataFrame] | None = None, few_agents: int = FEW_AGENTS,
               values: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Join cleaned inputs into one 28-column row per clean deal.

    All inputs must already be cleaned (one row per key).  Unmatched
    dimension columns are NULL, except ``income_band`` and ``agent_city``,
    which become ``unknown``.  ``city_variation_flag`` is 0 only when the
    deal city equals the property city.  ``arrange`` may move the rows to
    other tasks; it gets them before the columns that need no further
    move are added.  ``values`` may list all values of some text columns of the fact, which
    are then moved as numbers (see :mod:`estatelake.operators.texts`).
    """
    values = values or {}
    d = deals.select(*JOINED_DEAL_COLUMNS)
    c = customers.select("customer_id", "home_city", "segment", "income_band")
    p = properties.select("property_id", "property_type", F.col("city").alias("property_city"),
                          "price_per_sqm", "property_age", "property_category")
    a = agents.select("agent_id", "agent_city", "experience_level", "commission_category")
    lst = listings.select("property_id", "listing_channel", "listed_price", "days_on_market", "sold_flag")
    texts = {f"__texts_{i}": df.columns for i, df in enumerate((d, c, p, lst))}
    d, c, p, lst = (shorten(df, values, name) for df, name in zip((d, c, p, lst), texts))
    few = agents.count() <= few_agents
    joined = (d.withColumns(spread_key("customer_id", "transaction_id"))
              .join(dimension_keys(c, "customer_id"), _key_names("customer_id"), "left").drop(*_key_names("customer_id")))
    if not few:
        joined = _join_agents(joined, a)
    joined = (joined.withColumns(spread_key("property_id", "transaction_id"))
              .join(dimension_keys(p, "property_id"), _key_names("property_id"), "left")
              .join(dimension_keys(lst, "property_id"), _key_names("property_id"), "left").drop(*_key_names("property_id")))
    if arrange:
        joined = arrange(joined)
    for name, columns in texts.items():
        joined = restore(joined, values, name, columns)
    if few:
        joined = joined.join(F.broadcast(a), "agent_id", "left")
    joined = joined.withColumns({
        "year_month": calendar_parts("deal_date")[0],
        "price_category": bucketize("deal_price", PRICE_BOUNDS, PRICE_LABELS),
        "income_band": F.coalesce(F.col("income_band"), F.lit(UNKNOWN)),
        "agent_city": F.coalesce(F.col("agent_city"), F.lit(UNKNOWN)),
        "city_variation_flag": mismatch_flag("city", "property_city"),
    })
    return joined.select(*FACT_COLUMNS)


def fact_from_raw(raw: RawInputs, as_of: Column | None = None) -> DataFrame:
    """Clean the five raw inputs and build the fact (``as_of`` dates the property age)."""
    return build_fact(
        clean_deals(raw.deals),
        clean_customers(raw.customers),
        clean_property_units(raw.property_units, as_of),
        clean_agents(raw.agents),
        clean_listings(raw.listings),
    )


def dropped_rows(raw_deals: DataFrame, fact: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Raw deal rows whose key is absent from the fact, each as often as it occurs.

    NULL keys never match, so they are always returned.  A rejected copy of
    a key that survived through another row is not returned.
    """
    columns = DEALS.fieldNames()
    # NULL keys are spread by a hash of the whole row: they still match nothing.
    raw = raw_deals.withColumns(spread_key(key, F.xxhash64(*columns)))
    keys = dimension_keys(fact.select(key), key)
    return raw.join(keys, _key_names(key), "left_anti").select(*columns)


def quarantine_rejected_deals(raw_deals: DataFrame) -> DataFrame:
    """Raw deal rows that break a validity rule, with the first rule each breaks.

    Rows that pass every rule but lose the deduplication are not included, so
    quarantined rows plus passing rows equal the raw row count.
    """
    reason = first_failed_rule(deal_rules())
    return (raw_deals.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select(*DEALS.fieldNames(), "reason"))
