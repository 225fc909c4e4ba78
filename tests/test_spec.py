from dataclasses import replace

import pytest

from keyfold import (
    CastRules,
    Catalog,
    CatalogEntry,
    DeclarationError,
    Field,
    StreamSpec,
)
from keyfold.queries.inputs import USERS


@pytest.mark.parametrize(
    "change",
    [
        {"key": ()},
        {"key": ("ID",)},
        {"cursor": "changed_at"},
        {"null_cursor": "middle"},
        {"tie_break": ("_data",)},
        {"fields": (*USERS.fields, Field("Age", "integer"))},
        {"fields": (*USERS.fields, Field("_Raw_Id", "string"))},
    ],
)
def test_rejects_invalid_stream_specs(change):
    with pytest.raises(DeclarationError):
        replace(USERS, **change)


def test_rejects_unknown_types_and_cast_rules():
    with pytest.raises(DeclarationError):
        Field("price", "money")
    with pytest.raises(DeclarationError):
        CastRules(fractions="nearest")


def test_accepts_field_list_and_single_key_name():
    assert StreamSpec("users", list(USERS.fields), "id", "updated_at") == USERS


def test_final_schema_ends_with_the_system_columns():
    assert USERS.final_schema.names == [
        *USERS.names,
        "_meta",
        "_raw_id",
        "_extracted_at",
    ]


def test_catalog_orders_fields_and_reports_validation_errors():
    catalog = Catalog(
        [
            CatalogEntry(2, "good", "version", "integer", is_cursor=True),
            CatalogEntry(1, "good", "code", "string", is_key=True),
            CatalogEntry(3, "bad", "code", "string", is_key=True),
        ]
    )
    assert catalog.spec("good").names == ("code", "version")
    with pytest.raises(DeclarationError, match="exactly one cursor"):
        catalog.spec("bad")
    with pytest.raises(DeclarationError, match="not in the catalog"):
        catalog.spec("Good")
