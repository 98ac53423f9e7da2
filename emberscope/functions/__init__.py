"""Column expressions shared by the operators.

Everything here builds a ``Column`` from built-in Spark functions, so the
expressions run inside whole-stage code generation with no Python on the
executors.
"""

from emberscope.functions.text import (code_starts_with_fire, leading_digit, strip_spaces,
                                       scrub_street, violation_tokens)
from emberscope.functions.times import (QUARTER, next_quarter_end, parse_alarm_time, parse_inspection_time, period_end,
                                        period_ends, quarter_end, shifted_period)
from emberscope.functions.rows import with_values
from emberscope.functions.census import block_group_from_label, is_block_group_label, numeric_value, tract_from_label

__all__ = [
    "code_starts_with_fire", "leading_digit", "strip_spaces", "scrub_street", "violation_tokens",
    "parse_alarm_time", "parse_inspection_time", "quarter_end", "next_quarter_end",
    "QUARTER", "period_end", "period_ends", "shifted_period", "block_group_from_label", "tract_from_label",
    "is_block_group_label", "numeric_value", "with_values",
]
