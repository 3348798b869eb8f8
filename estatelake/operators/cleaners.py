"""Entity cleaners: validate, deduplicate and standardise each raw input.

Each cleaner is ``clean_x(df) -> DataFrame`` and keeps every input
column.  The order is always: row rules first, then one row per key,
then standardising, then derived columns.  Filtering before the
deduplication means every key with at least one valid row survives, and
the filters sit directly on the scan so Parquet can skip row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions import (
    age_in_years,
    bucketize,
    calendar_parts,
    map_closed,
    map_open,
    normalize_text,
    ratio,
    replace_sentinels,
)
from estatelake.operators.rows import best_row_per_key, dedupe_by_key, dedupe_few_copies, fill_missing, keep_valid

# Placeholder for a missing category after cleaning.
UNKNOWN = "unknown"

# Price bands by exclusive upper bound, used for deal prices and list prices.
PRICE_BOUNDS = (5_000_000, 15_000_000, 30_000_000)
PRICE_LABELS = ("low", "mid", "high", "luxury")

# Experience bands (years) and commission-rate bands of an agent.
EXPERIENCE_BOUNDS, EXPERIENCE_LABELS = (3, 8), ("junior", "mid", "senior")
COMMISSION_BOUNDS, COMMISSION_LABELS = (0.02, 0.05), ("low", "medium", "high")

# Deal status spellings (after trimming and lower-casing) and their label.
DEAL_STATUS_SYNONYMS = {
    "completed": ("completed", "complete"),
    "cancelled": ("cancelled", "canceled"),
}

# Income-band placeholders that mean "not known", after trimming and lower-casing.
INCOME_PLACEHOLDERS = ("", "na", "n/a", "unk", "null")
# Income-band spellings folded into one vocabulary; other values are kept.
INCOME_SYNONYMS = {
    "low": ("lower",),
    "mid": ("middle",),
    "high": ("upper",),
    "upper-mid": ("upper_mid",),
    "lower-mid": ("lower_mid",),
}


def deal_rules() -> list[tuple[str, Column]]:
    """Validity rules of a raw deal, in the order a rejection reports them."""
    price, commission = F.col("deal_price"), F.col("commission_amount")
    return [
        ("missing_transaction_id", F.col("transaction_id").isNotNull()),
        ("missing_deal_date", F.col("deal_date").isNotNull()),
        ("bad_deal_price", price > 0),
        ("bad_commission", (commission > 0) & (commission < price)),
    ]


def _fill_then_normalize(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """NULL becomes 'unknown', then the text is normalised (so a blank value ends up empty)."""
    return df.withColumns({c: normalize_text(F.coalesce(F.col(c), F.lit(UNKNOWN))) for c in columns})


def standardize_deals(df: DataFrame) -> DataFrame:
    """The per-row standardising of clean_deals (no filtering or deduplication)."""
    year_month, year = calendar_parts("deal_date")
    df = fill_missing(df, {"payment_mode": UNKNOWN})
    return df.withColumns({
        "payment_mode": normalize_text("payment_mode"),
        "city": normalize_text("city"),
        "deal_status": map_closed(normalize_text("deal_status"), DEAL_STATUS_SYNONYMS, UNKNOWN),
        "year_month": year_month,
        "deal_year": year,
        "price_category": bucketize("deal_price", PRICE_BOUNDS, PRICE_LABELS),
    })


def clean_deals(df: DataFrame, count_copies: bool = False) -> DataFrame:
    """One valid, standardised row per transaction_id with calendar and price-band columns.

    With ``count_copies`` the repeated ids are looked up at once, so that later only their rows are moved.
    """
    valid = keep_valid(df, [rule for _, rule in deal_rules()])
    single = dedupe_few_copies(valid, "transaction_id") if count_copies else dedupe_by_key(valid, ["transaction_id"])
    return standardize_deals(single)


def clean_customers(df: DataFrame) -> DataFrame:
    """One valid row per customer_id; income-band spellings folded into one vocabulary."""
    valid = keep_valid(df, [F.col("customer_id").isNotNull(), F.col("age") > 0])
    df = _fill_then_normalize(dedupe_by_key(valid, ["customer_id"]),
                              ("segment", "home_city", "acquisition_channel"))
    band = replace_sentinels(normalize_text("income_band"), INCOME_PLACEHOLDERS, UNKNOWN)
    return df.withColumns({
        "income_band": map_open(band, INCOME_SYNONYMS),
        "signup_year": F.year("signup_date"),
    })


def clean_property_units(df: DataFrame, as_of: Column | None = None) -> DataFrame:
    """One valid row per property_id with price per square metre, age and list-price band.

    ``as_of`` is the reference date for the age (default: the run date).
    """
    valid = keep_valid(df, [F.col("property_id").isNotNull(), F.col("size_sqm") > 0, F.col("list_price") > 0])
    df = _fill_then_normalize(dedupe_by_key(valid, ["property_id"]), ("property_type", "city"))
    return df.withColumns({
        "price_per_sqm": ratio("list_price", "size_sqm"),
        "property_age": age_in_years("year_built", as_of),
        "property_category": bucketize("list_price", PRICE_BOUNDS, PRICE_LABELS),
    })


def clean_agents(df: DataFrame) -> DataFrame:
    """One valid row per agent_id with experience level and commission category.

    A NULL experience or rate falls in the top band, as no bound holds for it.
    """
    valid = keep_valid(df, [F.col("agent_id").isNotNull(), F.col("agent_rating").between(0, 5)])
    df = _fill_then_normalize(dedupe_by_key(valid, ["agent_id"]), ("agent_city",))
    return df.withColumns({
        "experience_level": bucketize("experience_years", EXPERIENCE_BOUNDS, EXPERIENCE_LABELS),
        "commission_category": bucketize("base_commission_rate", COMMISSION_BOUNDS, COMMISSION_LABELS),
    })


def listing_rules() -> list[Column]:
    """Validity rules of a raw listing."""
    return [F.col("listing_id").isNotNull(), F.col("property_id").isNotNull(),
            F.col("listed_price") > 0, F.col("days_on_market") >= 0]


def clean_listings(df: DataFrame) -> DataFrame:
    """The highest-priced valid listing of each property, with a standardised channel.

    Ties on price go to the smallest listing_id, then to the row whose other
    columns sort first.  Picked with a keyed ``min`` so the choice merges on
    the map side and does not depend on partitioning.
    """
    valid = keep_valid(df, listing_rules())
    best = best_row_per_key(valid, ["property_id"], [("listed_price", False), ("listing_id", True)])
    return _fill_then_normalize(best, ("listing_channel",))
