"""Generate raw ids. They are non-deterministic, so write them to a table before reusing them."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, format_string, lit, regexp_replace


def random_id() -> Column:
    """Generate a random UUID as a 36-character string."""
    return expr("uuid()")


def sequenced_id(sequence: Column) -> Column:
    """Generate a version 8 UUID that sorts lexicographically by a 64-bit `sequence`.

    Raw ids are the final tiebreaker between record versions, so these ids resolve ties to the record
    the source sent last. The sequence fills the first 64 available bits; the rest are random.
    """
    unsigned_hex = format_string(
        "%016x", sequence.cast("bigint").bitwiseXOR(lit(-(1 << 63)))
    )
    prefixed_uuid = concat(unsigned_hex, random_id())
    return regexp_replace(
        prefixed_uuid, r"\A(.{8})(.{4})(.{3})(.).{21}(.*)", "$1-$2-8$3-8$4$5"
    )
