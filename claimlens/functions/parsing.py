"""Lenient parsing of raw text fields into typed columns.

Raw extracts carry numbers and times as text. Every parser here returns NULL
for text it does not accept instead of failing, independent of the
session's ANSI setting and time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of the text; ``$`` would also match before a final line break.

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An index: optional minus sign and digits.
INDEX_PATTERN = r"^-?[0-9]+\z"

# Accepted service-time layouts, all read as UTC.
_ISO_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
_SPACED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c: Column | str) -> Column:
    """Text to double: trimmed decimal text parses, 'NaN' gives NaN, anything else NULL."""
    text = strip_space(c)
    return (
        F.when(text == F.lit("NaN"), F.lit(float("nan")))
        .when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_index(c: Column | str) -> Column:
    """Text to bigint: an optional minus and digits within 64 bits, else NULL."""
    text = _col(c)
    return F.when(text.rlike(INDEX_PATTERN), text.try_cast("bigint")).otherwise(
        F.lit(None).cast("bigint")
    )


def parse_utc_time(c: Column | str) -> Column:
    """Service-time text to a timestamp read as UTC.

    Accepts 'YYYY-MM-DDTHH:MM:SSZ', 'YYYY-MM-DD HH:MM:SS' and 'YYYY-MM-DD'
    (midnight). Impossible calendar dates and any other text give NULL. The
    text is normalised to one ISO layout with an explicit UTC offset, so the
    session time zone never changes the instant.
    """
    text = _col(c)
    iso = (
        F.when(text.rlike(_ISO_Z), F.substring(text, 1, 19))
        .when(text.rlike(_SPACED), F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8)))
        .when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00")))
    )
    parsed = F.try_to_timestamp(F.concat(iso, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return parsed.cast("timestamp")
