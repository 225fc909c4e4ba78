"""Turn raw JSON change logs into typed, deduplicated tables with Spark."""

from keyfold.errors import (
    DeclarationError,
    IncompleteRawError,
    MissingKeyError,
    RunStopped,
    WriteConflictError,
)
from keyfold.operators.records import type_records
from keyfold.operators.winners import current_rows
from keyfold.plans.bulk import load_dump, seed_from_dump
from keyfold.plans.connection import sync_catalog
from keyfold.plans.merge import merge_pending, merge_touched_keys, type_and_dedupe
from keyfold.plans.native import store_native
from keyfold.plans.sql import SqlNames
from keyfold.plans.sync import (
    append_payloads,
    append_records,
    full_refresh,
    sync_feed,
    sync_typed_table,
)
from keyfold.session import get_session
from keyfold.sources.catalog import Catalog, CatalogEntry
from keyfold.sources.warehouse import StreamTables, Warehouse
from keyfold.spec import CastRules, Field, StreamSpec
from keyfold.streaming.inbox import StreamRun
from keyfold.streaming.sync import sync_catalog_stream, sync_stream

__all__ = [
    "CastRules",
    "Catalog",
    "CatalogEntry",
    "DeclarationError",
    "Field",
    "IncompleteRawError",
    "MissingKeyError",
    "RunStopped",
    "SqlNames",
    "StreamRun",
    "StreamSpec",
    "StreamTables",
    "Warehouse",
    "WriteConflictError",
    "append_payloads",
    "append_records",
    "current_rows",
    "full_refresh",
    "get_session",
    "load_dump",
    "merge_pending",
    "merge_touched_keys",
    "seed_from_dump",
    "store_native",
    "sync_catalog",
    "sync_catalog_stream",
    "sync_feed",
    "sync_stream",
    "sync_typed_table",
    "type_and_dedupe",
    "type_records",
]
