"""Column expressions: parsing, exact rounding, alert rules and alert lines."""

from citysense.functions.alerts import (
    DEFAULT_GAS_THRESHOLDS,
    address_label,
    gas_alert_line,
    high_concentration,
    out_of_range,
    range_alert_line,
    sensor_fault,
)
from citysense.functions.parsing import (
    format_number,
    format_timestamp,
    parse_number,
    parse_timestamp,
    truncate_toward_zero,
)
from citysense.functions.rounding import exact_total, rounded_quotient

__all__ = [
    "DEFAULT_GAS_THRESHOLDS",
    "address_label",
    "exact_total",
    "format_number",
    "format_timestamp",
    "gas_alert_line",
    "high_concentration",
    "out_of_range",
    "parse_number",
    "parse_timestamp",
    "range_alert_line",
    "rounded_quotient",
    "sensor_fault",
    "truncate_toward_zero",
]
