"""Primary key validation."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from keyfold.errors import MissingKeyError
from keyfold.operators.records import get_field_parser, select_pending
from keyfold.spec import StreamSpec


def with_key_error_reason(records: DataFrame, spec: StreamSpec) -> DataFrame:
    """Add a `reason` column explaining why a record has no valid key, or null if it has one.

    The reason is `unreadable` if the payload cannot be parsed, `missing` if a key field is absent or
    JSON null, and `invalid` if a key field cannot be cast to its type.
    """
    parser = get_field_parser(spec, spec.key)
    is_missing = reduce(operator.or_, (parser.text[name].isNull() for name in spec.key))
    reason = (
        when(~parser.is_readable, "unreadable")
        .when(is_missing, "missing")
        .when(~parser.is_keyed, "invalid")
    )
    return parser(records).select(*records.columns, reason.alias("reason"))


def count_missing_keys(raw: DataFrame, spec: StreamSpec) -> DataFrame:
    """Return a single row with the count of `pending_rows` and of `missing_keys` among them."""
    validated = with_key_error_reason(select_pending(raw), spec)
    return validated.selectExpr(
        "count(*) AS pending_rows", "count(reason) AS missing_keys"
    )


def require_keys(raw: DataFrame, spec: StreamSpec) -> None:
    """Raise `MissingKeyError` if any pending record lacks a valid key, as a merge of this raw table would."""
    if missing_count := count_missing_keys(raw, spec).first().missing_keys:
        raise MissingKeyError(spec.name, missing_count)
