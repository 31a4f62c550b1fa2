"""Reference SQL (DuckDB dialect) that states what some queries return.

The statements live as ``.sql`` files beside the operators they describe and
read the landed tables by name (``rain_feed``, ``bank_feed``, ``price_feed``,
``landing_files``, ``forecast_requests``).  They serve as independent checks of
the Spark plans.
"""

from __future__ import annotations

from importlib import resources

from monthcast.operators.validate import CHECK_BATCH_COMPLETE_SQL
from monthcast.sources.routing import SOURCE_ROUTING_SQL

_FILES = (
    "normalize_named_months",
    "normalize_period_dates",
    "drop_incomplete",
    "prepare_target",
    "expand_requests",
    "invalid_requests",
    "normalize_dotted_integers",
    "check_required_columns",
    "lookback_months",
    "normalize_iso_dates",
)


def statements() -> dict[str, str]:
    """Query name -> reference SQL."""
    out = {"source_routing": SOURCE_ROUTING_SQL, "check_batch_complete": CHECK_BATCH_COMPLETE_SQL}
    for name in _FILES:
        out[name] = resources.files("monthcast.operators").joinpath(f"{name}.sql").read_text()
    return out
