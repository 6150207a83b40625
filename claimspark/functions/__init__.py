"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from claimspark.functions.amounts import exact_avg, exact_sum, to_amount, is_plain_decimal
from claimspark.functions.keys import hash_key, hash_key_filled
from claimspark.functions.temporal import parse_instant, utc_text, written_date, utc_date
from claimspark.functions.text import first_uuid, is_blank, first_coding

__all__ = [
    "exact_avg",
    "exact_sum",
    "to_amount",
    "is_plain_decimal",
    "hash_key",
    "hash_key_filled",
    "parse_instant",
    "utc_text",
    "utc_date",
    "written_date",
    "first_uuid",
    "is_blank",
    "first_coding",
]
