"""Column-level building blocks: Column -> Column functions over Spark built-ins.

They stay inside whole-stage code generation: no Python runs per row.
"""

from estatelake.functions.columns import (
    age_in_years,
    bucketize,
    calendar_parts,
    map_closed,
    map_open,
    mismatch_flag,
    normalize_text,
    ratio,
    replace_sentinels,
    round_half_up,
)

__all__ = [
    "age_in_years", "bucketize", "calendar_parts", "map_closed", "map_open",
    "mismatch_flag", "normalize_text", "ratio", "replace_sentinels", "round_half_up",
]
