"""Read and write raw table dumps: delimited UTF-8 text files, each with a header.

Fields are mapped by position: raw id, payload, extraction time, load time. Commas and double quotes are
common in JSON, so the default delimiter is a tab and the default quote character is a pipe.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    when,
)

from keyfold.columns import RAW_COLUMNS, RAW_SCHEMA, is_pending
from keyfold.functions.dates import iso_timestamp
from keyfold.functions.payloads import is_readable
from keyfold.operators.records import get_field_parser
from keyfold.spec import StreamSpec


@dataclass(frozen=True)
class Dialect:
    """A dump's delimiter and quote character. Quotes inside a quoted field are escaped by doubling."""

    delimiter: str = "\t"
    quote: str = "|"

    def split(self, line: Column) -> Column:
        """Split a line into fields without unquoting them. An unterminated quote extends to the end of the line."""
        delimiter = re.escape(self.delimiter)
        field_pattern = lit(f"{delimiter}((?:{self._quoted_part})?[^{delimiter}]*+)")
        quote_aware_split = regexp_extract_all(
            concat(lit(self.delimiter), line), field_pattern, 1
        )
        return when(line.contains(self.quote), quote_aware_split).otherwise(
            F.split(line, delimiter)
        )

    def unquote(self, field: Column) -> Column:
        """Return a field's unquoted text, or null if it is empty."""
        inner, suffix = (
            regexp_extract(field, rf"(?s)\A{self._quoted_part}(.*)", group)
            for group in (1, 2)
        )
        unquoted = concat(replace(inner, lit(2 * self.quote), lit(self.quote)), suffix)
        is_empty = field.isin("", self.quote, 2 * self.quote)
        return (
            when(is_empty, None)
            .when(field.startswith(self.quote), unquoted)
            .otherwise(field)
        )

    @property
    def _quoted_part(self) -> str:
        quote = re.escape(self.quote)
        return f"{quote}((?:[^{quote}]++|{quote}{quote})*+){quote}?"

    @property
    def csv_options(self) -> dict[str, str | bool]:
        """Spark CSV options that preserve all characters and microsecond timestamp precision."""
        return {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            "lineSep": "\n",
            "header": True,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        }


def export_raw(raw_df: DataFrame, path: str, dialect: Dialect = Dialect()) -> None:
    """Write a raw table to a new directory of dump files. Nulls become empty fields; empty strings are quoted."""
    raw_df.select(*RAW_COLUMNS).write.options(
        **dialect.csv_options, emptyValue=2 * dialect.quote
    ).csv(path)


def read_export(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read the output of `export_raw` losslessly, including line breaks inside payloads.

    Assumes valid quoting and fails on malformed input. Use `read_lines` for externally produced files.
    """
    # By default, a quoted empty string would be read as null, and NUL would act as an escape character.
    options = {"nullValue": "\ufdd0null", "charToEscapeQuoteEscaping": dialect.quote}
    return spark.read.options(**dialect.csv_options, **options).csv(
        path, RAW_SCHEMA, multiLine=True, mode="FAILFAST"
    )


def _with_cells(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse `line_text` into raw columns. Missing fields and invalid timestamps are null; extra fields are ignored."""
    fields = {
        name: dialect.unquote(get("_cells", index))
        for index, name in enumerate(RAW_COLUMNS)
    }
    timestamps = {
        name: iso_timestamp(col(name)) for name in ("_extracted_at", "_loaded_at")
    }
    return (
        lines.withColumn("_cells", dialect.split(col("line_text")))
        .withColumns(fields)
        .withColumns(timestamps)
    )


def _line_error_reason(is_payload_readable: Column) -> Column:
    """Return the reason a line cannot be loaded, or null if it is valid."""
    return (
        when(expr("_raw_id IS NULL"), "no_raw_id")
        .when(~is_payload_readable, "bad_payload")
        .when(expr("_extracted_at IS NULL"), "bad_time")
    )


def read_lines(
    spark: SparkSession, paths: Sequence[str], dialect: Dialect = Dialect()
) -> DataFrame:
    """Parse every line of the given dump files. Materialize the result before calling `find_header_positions`.

    Valid lines have the raw table's columns and a null `reason`. Invalid lines have a `reason` and their
    `line_text`. All lines have a `file_name` and, in a file's first split, an increasing `_position`.

    Files are read as plain text rather than CSV. This keeps large files splittable, prevents a truncated
    line from merging with the next, and preserves a file's first line even if it is blank.
    """
    lines = spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "value AS line_text",
        "_metadata.file_path AS file_name",
        "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS _position",
    )
    return (
        _with_cells(lines, dialect)
        .drop("_cells")
        .withColumn("reason", _line_error_reason(is_readable(col("_data"))))
        .withColumn("line_text", expr("IF(reason IS NULL, NULL, line_text)"))
    )


def find_header_positions(lines: DataFrame) -> DataFrame:
    """Return the `_position` of each file's first line and whether it parses as a valid record (`looks_whole`)."""
    first_line = F.min(struct("_position", isnull("reason").alias("looks_whole")))
    return (
        lines.filter("_position IS NOT NULL")
        .groupBy("file_name")
        .agg(first_line.alias("first"))
        .select("first.*")
    )


def audit_lines(
    lines: DataFrame, spec: StreamSpec, dialect: Dialect = Dialect()
) -> DataFrame:
    """Return per-file validation counts for a table of dump lines (`line_id`, `file_name`, `line_no`, `line_text`).

    Each data line is either valid (`whole_lines`) or has one error reason. Among valid lines, `stamped_lines`
    would not be pending after a direct load, and `keyless_lines` would fail the next merge.

    To avoid sorting each file, all lines are counted and the header is then subtracted from its group.
    """
    parser = get_field_parser(spec, spec.key)
    line_status = when(
        expr("line_text != ''"),
        _line_error_reason(parser.is_readable).otherwise("whole"),
    )
    predicates = {
        "data_lines": "verdict IS NOT NULL",
        "whole_lines": "verdict = 'whole'",
        **{
            reason: f"verdict = '{reason}'"
            for reason in ("no_raw_id", "bad_payload", "bad_time")
        },
        "stamped_lines": "verdict = 'whole' AND is_stamped",
        "keyless_lines": "verdict = 'whole' AND NOT is_keyed",
    }
    status_counts = (
        parser(_with_cells(lines, dialect))
        .withColumns(
            {
                "verdict": line_status,
                "is_stamped": ~is_pending(),
                "is_keyed": parser.is_keyed,
            }
        )
        .groupBy("file_name", "verdict", "is_stamped", "is_keyed")
        .agg(expr("count(*) AS lines"), expr("min(struct(line_no, line_id)) AS first"))
        .withColumn(
            "lines",
            expr("lines - IF(first = min(first) OVER (PARTITION BY file_name), 1, 0)"),
        )
    )
    count_exprs = (
        expr(f"sum(IF({predicate}, lines, 0)) AS {name}")
        for name, predicate in predicates.items()
    )
    return status_counts.groupBy("file_name").agg(*count_exprs)
