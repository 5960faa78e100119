"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python on the hot path."""

from dimloom.functions.numbers import (
    number_text,
    parse_number,
    round_to_decimal,
    truncate_to_int,
)
from dimloom.functions.text import (
    blank_to_null,
    parse_user_id,
    split_part_text,
    strip_space,
    truncate_to_width,
)
from dimloom.functions.time import (
    calendar_parts,
    epoch_ms_to_timestamp,
    format_timestamp,
    parse_timestamp,
    truncate_to_second,
    weekday_number,
)

__all__ = [
    "blank_to_null",
    "calendar_parts",
    "epoch_ms_to_timestamp",
    "format_timestamp",
    "number_text",
    "parse_number",
    "parse_timestamp",
    "parse_user_id",
    "round_to_decimal",
    "split_part_text",
    "strip_space",
    "truncate_to_int",
    "truncate_to_second",
    "truncate_to_width",
    "weekday_number",
]
