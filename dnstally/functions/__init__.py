"""Per-row column functions: text fields, addresses, names, times and store keys."""

from dnstally.functions.domains import clean_domain, normalize_domain, validate_domain, with_domain_analysis
from dnstally.functions.keys import composite_key, salted_row_key
from dnstally.functions.network import answer_entries, first_answer_ip, ipv4_number
from dnstally.functions.text import full_match, split_fields, trim_control
from dnstally.functions.times import day_text, five_minute_slot, hour_text, query_instant

__all__ = [
    "answer_entries",
    "clean_domain",
    "composite_key",
    "day_text",
    "first_answer_ip",
    "five_minute_slot",
    "full_match",
    "hour_text",
    "ipv4_number",
    "normalize_domain",
    "query_instant",
    "salted_row_key",
    "split_fields",
    "trim_control",
    "validate_domain",
    "with_domain_analysis",
]
