"""Column expressions shared by operators: list tokens, number text, time cuts."""

from phasewise.functions.tokens import list_tokens, contains_all_tokens, first_token, split_tokens
from phasewise.functions.numbers import java_double_string
from phasewise.functions.timecut import period_index_range, overlap_ms, MS_PER_HOUR, MS_PER_DAY

__all__ = [
    "list_tokens", "contains_all_tokens", "first_token", "split_tokens",
    "java_double_string", "period_index_range", "overlap_ms", "MS_PER_HOUR", "MS_PER_DAY",
]
