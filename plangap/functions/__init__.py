"""Column expressions used across the operators; all are native Spark expressions."""

from plangap.functions.flags import flag_or_zero, to_flag, yes_no
from plangap.functions.formatting import format_pct, format_tonnes, load_timestamp, run_date
from plangap.functions.labels import decode_labels
from plangap.functions.names import normalize_name
from plangap.functions.numeric import emitter_tier, pct_change, pct_of, round_half_up, safe_ratio
from plangap.functions.parsing import clean_id, to_integer, to_number, to_year

__all__ = [
    "clean_id",
    "decode_labels",
    "emitter_tier",
    "flag_or_zero",
    "format_pct",
    "format_tonnes",
    "load_timestamp",
    "normalize_name",
    "pct_change",
    "pct_of",
    "round_half_up",
    "run_date",
    "safe_ratio",
    "to_flag",
    "to_integer",
    "to_number",
    "to_year",
    "yes_no",
]
