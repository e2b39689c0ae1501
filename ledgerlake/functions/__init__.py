"""Column expressions shared by the layers: text cleaning, money, time."""

from ledgerlake.functions.money import exact_mean, rate_pct, to_cents, total_money
from ledgerlake.functions.text import clean_code, flatten_lines, title_case, trim_spaces
from ledgerlake.functions.time import iso_date, iso_text, iso_timestamp, week_start

__all__ = [
    "clean_code",
    "exact_mean",
    "flatten_lines",
    "iso_date",
    "iso_text",
    "iso_timestamp",
    "rate_pct",
    "title_case",
    "to_cents",
    "total_money",
    "trim_spaces",
    "week_start",
]
