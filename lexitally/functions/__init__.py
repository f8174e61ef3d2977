"""Column expressions used by the operators."""

from lexitally.functions.text import (
    DEFAULT_LETTERS,
    DELIMITERS,
    LINE_END_PATTERN,
    TOKEN_PATTERN,
    bucket_of,
    check_letters,
    first_char,
    has_initial,
    kept_token_array,
    kept_token_pattern,
    letters_valid,
    line_array,
    simple_lower_initial,
    token_array,
)

__all__ = [
    "DEFAULT_LETTERS",
    "DELIMITERS",
    "LINE_END_PATTERN",
    "TOKEN_PATTERN",
    "bucket_of",
    "check_letters",
    "first_char",
    "has_initial",
    "kept_token_array",
    "kept_token_pattern",
    "letters_valid",
    "line_array",
    "simple_lower_initial",
    "token_array",
]
