"""Column expressions shared by operators; all are JVM-side built-ins."""

from claimlens.functions.parsing import (
    DECIMAL_PATTERN,
    INDEX_PATTERN,
    parse_decimal,
    parse_index,
    parse_utc_time,
    strip_space,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INDEX_PATTERN",
    "parse_decimal",
    "parse_index",
    "parse_utc_time",
    "strip_space",
]
