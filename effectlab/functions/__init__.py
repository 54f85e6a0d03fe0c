"""Column expressions used by the operators."""

from effectlab.functions.parsing import (
    blank_to_null,
    date_prefix,
    decimal_number,
    format_amount,
    level_text,
    plain_amount,
    round_half_up,
    round_to_week,
    time_of_day_seconds,
    trim_text,
    whole_number,
    year_month,
)

__all__ = [
    "blank_to_null",
    "date_prefix",
    "decimal_number",
    "format_amount",
    "level_text",
    "plain_amount",
    "round_half_up",
    "round_to_week",
    "time_of_day_seconds",
    "trim_text",
    "whole_number",
    "year_month",
]
