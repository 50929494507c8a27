"""Column expressions: parsing of landed text, recoding and period arithmetic.

Every function takes and returns a :class:`pyspark.sql.Column` built from
Spark's own functions, so it runs inside whole-stage code generation and never
raises on bad input: text that does not parse becomes NULL.
"""

from gridtrack.functions.text import parse_date, parse_day_time, parse_number, trim_space
from gridtrack.functions.periods import (
    cache_file_name, days_in_month, month_start, to_twh, window_from, window_to, year_end, year_start,
)
from gridtrack.functions.values import first_fields, named_fields

__all__ = [
    "parse_date", "parse_day_time", "parse_number", "trim_space",
    
    "cache_file_name", "days_in_month", "month_start", "to_twh", "window_from", "window_to",
    "year_end", "year_start", "first_fields", "named_fields",
]
