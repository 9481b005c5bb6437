"""Column expressions: line cleaning, header tests, zero-filling, splitting and number reading."""

from oddpairs.functions.integers import JAVA_WHITESPACE, LENIENT_TRIM, lenient_int, strict_int
from oddpairs.functions.strict import (
    BAD_INTEGER,
    NO_DELIMITER,
    REASONS,
    TOO_MANY_FIELDS,
    failure_check,
    strict_fields,
    strict_parse,
)
from oddpairs.functions.text import (
    BOM,
    clean_line,
    detect_delimiter,
    fill_empty_fields,
    fill_empty_key,
    fill_empty_value,
    first_field,
    is_data_line,
    is_digit_start,
    split_fields,
)

__all__ = [
    "BAD_INTEGER",
    "BOM",
    "JAVA_WHITESPACE",
    "LENIENT_TRIM",
    "NO_DELIMITER",
    "REASONS",
    "TOO_MANY_FIELDS",
    "clean_line",
    "detect_delimiter",
    "failure_check",
    "fill_empty_fields",
    "fill_empty_key",
    "fill_empty_value",
    "first_field",
    "is_data_line",
    "is_digit_start",
    "lenient_int",
    "split_fields",
    "strict_fields",
    "strict_int",
    "strict_parse",
]
