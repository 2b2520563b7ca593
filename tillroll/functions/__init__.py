"""Column expressions shared by every job."""

from tillroll.functions.text import (
    WHITESPACE,
    decode_utf8,
    java_double_text,
    split_record,
    strip,
    strip_start,
    to_double,
    to_int,
    to_long,
    unquote,
)

__all__ = [
    "WHITESPACE",
    "decode_utf8",
    "java_double_text",
    "split_record",
    "strip",
    "strip_start",
    "to_double",
    "to_int",
    "to_long",
    "unquote",
]
