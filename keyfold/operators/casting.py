"""Cast string columns, such as those staged from flat files, without raising on invalid values.

Each function replaces the given columns with their typed values and adds `<name>_failed`, which is
true where a non-null input could not be cast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from keyfold.columns import quoted
from keyfold.functions.casts import (
    to_boolean,
    to_decimal,
    to_integer,
    to_number,
    to_timestamp,
)
from keyfold.functions.payloads import compact_json


def _cast_columns(
    df: DataFrame, columns: Sequence[str], cast_fn: Callable[[Column], Column]
) -> DataFrame:
    for name in columns:
        text, value = col(quoted(name)), col("_cast")
        output_columns = {
            name: value,
            f"{name}_failed": text.isNotNull() & value.isNull(),
        }
        df = (
            df.withColumn("_cast", cast_fn(text))
            .withColumns(output_columns)
            .drop("_cast")
        )
    return df


def cast_integers(
    df: DataFrame, columns: Sequence[str], fractions: str = "error"
) -> DataFrame:
    """Cast columns to 64-bit integers. Fractions are invalid with `error` and rounded toward zero with `truncate`."""
    return _cast_columns(df, columns, lambda text: to_integer(text, fractions))


def cast_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to finite doubles."""
    return _cast_columns(df, columns, to_number)


def cast_decimals(
    df: DataFrame, columns: Sequence[str], precision: int = 38, scale: int = 9
) -> DataFrame:
    """Cast columns to exact decimals, rounding half away from zero."""
    return _cast_columns(df, columns, lambda text: to_decimal(text, precision, scale))


def cast_booleans(
    df: DataFrame, columns: Sequence[str], mode: str = "strict"
) -> DataFrame:
    """Cast columns to booleans. Unrecognized values become null in `strict` mode and false in `equals_true` mode."""
    return _cast_columns(df, columns, lambda text: to_boolean(text, mode))


def cast_timestamps(
    df: DataFrame,
    columns: Sequence[str],
    formats: Sequence[str] = (),
    freeform: bool = False,
) -> DataFrame:
    """Cast columns to UTC timestamps, trying ISO 8601, the patterns in `formats`, then free-form parsing if enabled."""
    return _cast_columns(
        df, columns, lambda text: to_timestamp(text, tuple(formats), freeform)
    )


def cast_json(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """To compact JSON. The text has to be exactly one strict JSON value without repeated names."""
    return _cast_columns(df, columns, compact_json)


def cast_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns of any type to strings. This cannot fail, so no `<name>_failed` column is added."""
    return df.withColumns({name: col(quoted(name)).cast("string") for name in columns})
