"""Store a final table for downstream readers, with JSON columns as variants that can be queried by path.

Spark's variant type represents nearly all JSON exactly. It rounds numbers with an exponent or more than 38
digits, and cannot parse very deeply nested or long text. For those values only, the table also stores the
compact JSON text in the `_exact_json` map, so storage is lossless.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    map_filter,
    nullif,
    struct,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from keyfold.columns import quoted
from keyfold.functions.payloads import (
    as_json_string,
    compact_json,
    members,
    variant_kind,
)
from keyfold.sources.table import Table
from keyfold.spec import StreamSpec

EXACT_JSON = "_exact_json"
_DESCRIPTION = "description"


def store_native(
    typed_df: DataFrame, spec: StreamSpec, table: Table, description: str | None = None
) -> None:
    """Overwrite `table` with typed rows, storing `_meta` and JSON fields as variants, and set its description.

    Text that is not a single strict JSON value is stored as a JSON string. SQL null and JSON null become null.
    """
    json_names = [
        *(field.name for field in spec.fields if field.type == "json"),
        "_meta",
    ]
    json_columns = [col(quoted(name)) for name in json_names]
    compact = array(
        *(coalesce(compact_json(text), as_json_string(text)) for text in json_columns)
    )
    df = typed_df.select(
        *map(quoted, spec.final_schema.names), explode(array(compact)).alias(EXACT_JSON)
    )

    variants, fallback_entries = {}, []
    for index, name in enumerate(json_names):
        text = nullif(col(EXACT_JSON)[index], lit("null"))
        variants[name] = try_parse_json(text)
        fallback_entries += [
            lit(name),
            when(~to_json(variants[name]).eqNullSafe(text), text),
        ]
    exact_json = map_filter(
        create_map(*fallback_entries), lambda _, text: text.isNotNull()
    )
    df = df.withColumns(variants | {EXACT_JSON: exact_json})
    for column in spec.final_schema:
        if column.metadata:
            df = df.withColumn(
                column.name,
                col(quoted(column.name)).alias(column.name, metadata=column.metadata),
            )

    snapshot = table.create(df.schema).snapshot()
    table.publish(
        table.draft(df, df.schema),
        snapshot,
        schema=df.schema,
        notes={_DESCRIPTION: description},
    )


def get_table_description(table: Table) -> str | None:
    """Return the description stored in the table's metadata."""
    return table.snapshot().notes.get(_DESCRIPTION)


def stored_json(name: str) -> Column:
    """Serialize a variant column to compact JSON without losing members or precision."""
    return coalesce(try_element_at(EXACT_JSON, lit(name)), to_json(col(quoted(name))))


def stored_member(name: str, *path: str) -> Column:
    """Return the `kind` and plain `text` of the value at a member path in a variant column, or null if absent."""

    def get_variant_member(parent: Column, member: str) -> Column:
        return try_element_at(
            try_variant_get(parent, "$", "map<string,variant>"), lit(member)
        )

    def get_json_member(parent: Column, member: str) -> Column:
        return try_element_at(
            members(when(parent.kind == "object", parent.text)), lit(member)
        )

    def to_struct(kind: Column, text: Column) -> Column:
        return struct(kind.alias("kind"), text.alias("text"))

    value = reduce(get_variant_member, path, col(quoted(name)))
    exact_member = reduce(
        get_json_member,
        path,
        to_struct(lit("object"), try_element_at(EXACT_JSON, lit(name))),
    )
    variant_member = to_struct(
        variant_kind(value), try_variant_get(value, "$", "string")
    )
    return coalesce(exact_member, when(value.isNotNull(), variant_member))
