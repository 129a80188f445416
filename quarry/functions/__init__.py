"""Column -> Column helpers built only from Spark's native expressions."""

from quarry.functions.numbers import (
    exact_sum,
    is_bad_whole_number,
    per_thousand,
    percent_of,
    ratio,
    truncate_to_long,
    whole_number,
)
from quarry.functions.text import (
    after_first,
    before_first,
    city_label,
    part_from_left,
    part_from_right,
    whitespace_tokens,
    without_words,
    word_terms,
)
from quarry.functions.time import (
    WEEKDAYS,
    duration_seconds,
    parse_order_date,
    utc_wall_clock,
    weekday_name,
    weekday_position,
)

__all__ = [
    "WEEKDAYS", "after_first", "exact_sum", "before_first", "city_label", "duration_seconds",
    "is_bad_whole_number", "parse_order_date", "part_from_left",
    "part_from_right", "per_thousand", "percent_of", "ratio", "truncate_to_long",
    "utc_wall_clock", "weekday_name", "weekday_position", "whitespace_tokens",
    "whole_number", "without_words", "word_terms",
]
