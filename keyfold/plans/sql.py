"""SQL views over the tables of synced streams."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyfold.functions.payloads import register_payload_field_function
from keyfold.sources.table import Table
from keyfold.sources.warehouse import StreamTables

_log = logging.getLogger(__name__)


class SqlNames:
    """Registers each final table as the view `<stream>` and each raw table as `<stream>_raw`.

    The views are session-scoped, so no metastore is needed. They reflect every write by this process,
    and `sql` also picks up writes by other processes. View names are case-insensitive: on a collision,
    final tables take precedence, then earlier streams, and the other table is not registered.
    `payload_field(_data, 'name')` reads any field of a raw record, declared or not.
    """

    def __init__(self, spark: SparkSession, streams: Sequence[StreamTables]):
        self._spark = spark
        self._named: dict[str, tuple[str, Table]] = {}
        final_views = [(tables.spec.name, tables.final) for tables in streams]
        for name, table in final_views + [
            (f"{tables.spec.name}_raw", tables.raw) for tables in streams
        ]:
            if self._named.setdefault(name.lower(), (name, table))[1] is not table:
                _log.warning(
                    "The SQL name %r is taken; the table at %s gets none",
                    name,
                    table.path,
                )
        register_payload_field_function(spark)
        self.refresh()

    def refresh(self) -> None:
        """Refresh every view to the latest version of its table."""
        for name, table in self._named.values():
            table.show_as(name)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the latest table versions."""
        self.refresh()
        return self._spark.sql(statement)
