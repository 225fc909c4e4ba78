"""Sources that are ordinary typed tables: their declaration, and their rows as payloads that lose nothing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from keyfold.columns import quoted
from keyfold.spec import Field, StreamSpec

# The declared type of each kind of column. Any other, such as a decimal, is declared as the string that spells it.
_DECLARED_TYPES = {
    "integer": IntegralType,
    "number": (FloatType, DoubleType),
    "boolean": BooleanType,
    "timestamp": (DateType, TimestampType, TimestampNTZType),
    "json": (ArrayType, MapType, StructType, VariantType),
}


def infer_stream_spec(
    name: str, schema: StructType, key: Sequence[str], cursor: str
) -> StreamSpec:
    """A stream with one field per column, and no delete marker.

    Rows of such a source get random raw ids, so the other columns, in their order, settle ties of the cursor.
    """

    def declared_type(column: StructField) -> str:
        return next(
            (
                to
                for to, kinds in _DECLARED_TYPES.items()
                if isinstance(column.dataType, kinds)
            ),
            "string",
        )

    key = (key,) if isinstance(key, str) else tuple(key)
    fields = [
        Field(column.name, declared_type(column), column.metadata.get("comment"))
        for column in schema
    ]
    others = [column for column in schema.names if column not in (*key, cursor)]
    return StreamSpec(name, fields, key, cursor, delete_marker=None, tie_fields=others)


def to_json_payloads(rows: DataFrame) -> DataFrame:
    """Each row as one strict JSON text in `_data`, with all microseconds and every bit of its floats.

    JSON has no number for NaN and the infinities, and its readers drop the sign of zero, so those are sent as strings.
    """

    def spellings(column: StructField) -> list[Column]:
        value = col(quoted(column.name))
        if isinstance(column.dataType, _DECLARED_TYPES["number"]):
            # Null members are left out, so exactly one of these two is written.
            is_negative_zero = value.cast("string") == "-0.0"
            return [
                when(~is_negative_zero, value.cast("double")),
                when(is_negative_zero, "-0.0"),
            ]
        return [
            value.cast("string") if isinstance(column.dataType, DecimalType) else value
        ]

    times = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    options = {
        "timestampNTZFormat": times,
        "timestampFormat": f"{times}XXX",
        "timeZone": "UTC",
    }
    sent = struct(
        *(
            value.alias(column.name)
            for column in rows.schema
            for value in spellings(column)
        )
    )
    return rows.select(
        to_json(sent, options | {"ignoreNullFields": "true"}).alias("_data")
    )
