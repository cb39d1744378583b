"""Column expressions used by every layer; all run inside the JVM (no Python UDFs)."""

from sudsflow.functions.dates import (
    parse_dmy_date,
    parse_dmy_timestamp,
    parse_iso_timestamp,
    strict_dmy_date,
)
from sudsflow.functions.hashing import fingerprint, sha256_hex
from sudsflow.functions.numbers import (
    comma_decimal,
    comma_decimal_rejected,
    grouped_money,
    is_plain_number,
    lenient_money,
    shortest_decimal_text,
)
from sudsflow.functions.text import (
    blank_to_null,
    canonical_text,
    fold_accents,
    is_blank,
    normalize_name,
    search_text,
    strip_whitespace,
    unique_names,
)

__all__ = [
    "blank_to_null",
    "canonical_text",
    "comma_decimal",
    "comma_decimal_rejected",
    "fingerprint",
    "fold_accents",
    "grouped_money",
    "is_blank",
    "is_plain_number",
    "lenient_money",
    "normalize_name",
    "parse_dmy_date",
    "parse_dmy_timestamp",
    "parse_iso_timestamp",
    "search_text",
    "sha256_hex",
    "shortest_decimal_text",
    "strict_dmy_date",
    "strip_whitespace",
    "unique_names",
]
