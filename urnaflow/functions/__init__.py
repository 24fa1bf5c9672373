"""Scalar column expressions: parsing, dates and the election vocabulary."""

from urnaflow.functions.parsing import (
    base_name,
    folder_is_valid,
    folder_of,
    folder_part,
    is_blank_line,
    parse_log_time,
    path_decoded,
    seconds_between,
    split_fields,
    strip_carriage_return,
    tab_field_count,
)
from urnaflow.functions.vocabulary import (
    is_attempt,
    is_cast,
    is_vote_message,
    is_wait,
    names_any_context,
    own_context_value,
    phase_of,
)

__all__ = [
    "base_name",
    "folder_is_valid",
    "folder_of",
    "folder_part",
    "is_attempt",
    "is_blank_line",
    "is_cast",
    "is_vote_message",
    "is_wait",
    "names_any_context",
    "own_context_value",
    "parse_log_time",
    "path_decoded",
    "phase_of",
    "seconds_between",
    "split_fields",
    "strip_carriage_return",
    "tab_field_count",
]
