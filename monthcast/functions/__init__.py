"""Column expressions: missing-cell detection, text parsing rules and month arithmetic."""

from monthcast.functions.cells import all_match, any_missing, is_missing, nullify_missing, strip_ws
from monthcast.functions.parse import (
    parse_decimal,
    parse_dotted_integer,
    parse_index_value,
    parse_iso_day,
    parse_named_month,
    parse_period_day,
    is_year,
    row_accepted,
    rule_accepts,
)
from monthcast.functions.dates import epoch_seconds, from_epoch_seconds, month_label, shift_months

__all__ = [
    "all_match",
    "any_missing",
    "is_missing",
    "nullify_missing",
    "strip_ws",
    "parse_decimal",
    "parse_dotted_integer",
    "parse_index_value",
    "parse_iso_day",
    "parse_named_month",
    "parse_period_day",
    "is_year",
    "row_accepted",
    "rule_accepts",
    "epoch_seconds",
    "from_epoch_seconds",
    "month_label",
    "shift_months",
]
