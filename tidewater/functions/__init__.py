"""Column expressions shared by the jobs: tokenising, strict parsing, exact means,
record formats, event-time columns and key fingerprints."""

from tidewater.functions.fingerprint import fingerprint, java_string_hash, register_fingerprint
from tidewater.functions.numbers import exact_mean, exact_sum, java_text, parse_decimal, parse_int, parse_long
from tidewater.functions.text import contains_any, is_blank, java_split, lower_tokens, nonempty_tokens, strip_white

__all__ = [
    "contains_any", "exact_mean", "exact_sum", "fingerprint", "is_blank", "java_split",
    "java_string_hash", "java_text", "lower_tokens", "nonempty_tokens", "parse_decimal", "parse_int",
    "parse_long", "register_fingerprint", "strip_white",
]
