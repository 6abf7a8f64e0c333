"""Column functions: each takes and returns a ``pyspark.sql.Column``."""

from epipanel.functions.dates import (
    DATE_FLOOR,
    clamp_date,
    compact_date,
    day_number,
    parse_date,
    try_parse_date,
)
from epipanel.functions.numbers import pad_code, per_million, round_cents, to_number
from epipanel.functions.text import (
    COUNTRY_ALIASES,
    MISSING_TOKENS,
    canonical_country,
    canonical_state,
    clean_name,
    null_tokens,
)

__all__ = [
    "COUNTRY_ALIASES",
    "DATE_FLOOR",
    "MISSING_TOKENS",
    "canonical_country",
    "canonical_state",
    "clamp_date",
    "clean_name",
    "compact_date",
    "day_number",
    "null_tokens",
    "pad_code",
    "parse_date",
    "per_million",
    "round_cents",
    "to_number",
    "try_parse_date",
]
