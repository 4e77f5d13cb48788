"""Table schemas, shared constants and input validation."""

from __future__ import annotations

from numbers import Integral

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

EDGES_SCHEMA = "src bigint, dst bigint"
VISITS_SCHEMA = "source bigint, id bigint, distance bigint"
HISTOGRAM_SCHEMA = "distance bigint, pairs bigint"
SEARCH_STATE_SCHEMA = (
    "id bigint, start_id bigint, distance int, status int, neighbors array<bigint>"
)
EDGE_EVENTS_SCHEMA = "event_id bigint, event_time timestamp, logged_at timestamp, op string, src bigint, dst bigint"
PAIR_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp, src bigint, dst bigint, followed boolean"

# Default maximum search depth in hops, inclusive.
MAX_DEPTH = 20
MAX_DENOM = 2147483647

# Values in a saved search state: the sentinel for no distance, and the three status codes.
NO_DISTANCE = 2147483647
VERTEX_RECORD = 0
FRONTIER = 1
EXPANDED = 2


def require_integer_columns(df: DataFrame, *columns: str) -> None:
    """Raise ValueError unless every named column exists and has an integer type."""
    column_types = {field.name.lower(): field.dataType for field in df.schema.fields}
    for column in columns:
        if not isinstance(column_types.get(column), IntegralType):
            raise ValueError(
                f"expected an integer column '{column}' in {df.schema.simpleString()}"
            )


def require_integer(
    name: str, value: object, min_value: int, max_value: int | None = None
) -> None:
    """Raise ValueError unless `value` is an integer within the inclusive bounds."""
    is_integer = isinstance(value, Integral) and not isinstance(value, bool)
    if (
        not is_integer
        or value < min_value
        or (max_value is not None and value > max_value)
    ):
        bounds = (
            f"of at least {min_value}"
            if max_value is None
            else f"from {min_value} to {max_value}"
        )
        raise ValueError(f"{name} must be an integer {bounds}, not {value!r}")


class DerivedDenom(int):
    """A sampling denominator derived from the graph size, and therefore exempt from `MAX_DENOM`."""


def require_denom(denom: object) -> None:
    """Raise ValueError unless `denom` is a valid sampling denominator."""
    require_integer(
        "denom", denom, 1, None if isinstance(denom, DerivedDenom) else MAX_DENOM
    )
