"""Column expressions: names, coverage, rounding, trend labels and display text."""

from regional_metrics.functions.expressions import (
    coverage_pct,
    day_from_epoch,
    epoch_day,
    long_date_text,
    official_name,
    parse_day,
    parse_region_code,
    percent_text,
    round_half_up,
    short_date_text,
    ten_thousands_text,
    trend_label,
    with_separators,
)

__all__ = [
    "coverage_pct", "day_from_epoch", "epoch_day", "long_date_text", "official_name",
    "parse_day", "parse_region_code", "percent_text", "round_half_up", "short_date_text",
    "ten_thousands_text", "trend_label", "with_separators",
]
