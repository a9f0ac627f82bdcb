"""Alert rules and alert-line formats of the live monitors.

All rules follow SQL three-valued logic: a violated bound makes a flag true
even when the other bound is unknown, and a flag is NULL ("cannot tell") when
no comparison is true and an operand is NULL.  They work unchanged on batch
DataFrames and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default gas thresholds in ppm, by exact sensor name, as the gas monitor
# uses them.  Some are zero or negative, so any positive reading trips them;
# callers can pass their own table.
DEFAULT_GAS_THRESHOLDS = {
    "co": -1.0,
    "o3": 0.002,
    "h2s": 0.0,
    "no2": 0.04,
    "so2": 0.09,
    "oxidizing_gases": 0.5,
    "reducing_gases": -0.03,
}

# Texts the gas monitor prints for a sensor fault and a high concentration.
SENSOR_FAULT_TEXT = "ERROR - sensor output out of range"
HIGH_CONCENTRATION_TEXT = "Warning - particle concentration is very high:"
# Text the range monitor prints in place of an out-of-range value.
RANGE_WARNING_TEXT = "warning"
# Unit the gas monitor prints after every value.
GAS_UNIT_TEXT = "ppm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def out_of_range(value="value_hrf", low="hrf_minval", high="hrf_maxval", lower_slack: float = 0.0) -> Column:
    """`value < low - lower_slack OR value > high`; bounds inclusive, no slack above."""
    v, lo, hi = _col(value), _col(low), _col(high)
    below = v < (lo - F.lit(lower_slack)) if lower_slack else v < lo
    return below | (v > hi)


def sensor_fault(value="value_hrf", low="hrf_minval", high="hrf_maxval") -> Column:
    """The gas monitor's fault rule: more than 1.0 below the minimum, or above the maximum."""
    return out_of_range(value, low, high, lower_slack=1.0)


def high_concentration(value="value_hrf", threshold="threshold") -> Column:
    """Strictly above the gas threshold, compared as DOUBLE."""
    return _col(value) > _col(threshold)


def address_words(address: Column | str) -> Column:
    """The address split at runs of white space, leading and trailing white space ignored.

    Splitting matches each run once, so this is linear in the address
    length; only the first and last pieces can be empty, and those go.
    """
    return F.array_remove(F.split(_col(address), r"\s+"), "")


def address_label(address: Column | str, words: int) -> Column:
    """The first `words` words of an address, concatenated with no separator.

    `'Elm St & 5th Ave'` gives `'Elm'` for one word and `'ElmSt&'` for three.
    NULL stays NULL; an address of only white space gives an empty label.
    """
    return F.array_join(F.slice(address_words(address), 1, words), "")


def _part(c: Column) -> Column:
    """A line part; empty text is treated like NULL and skipped."""
    return F.nullif(c, F.lit(""))


def range_alert_line(event_key="event_key", address="address", parameter="parameter",
                     flag="out_of_range", value_text="value_text") -> Column:
    """Range monitor line: time, one-word place, parameter, then `warning` or the value."""
    tail = F.when(_col(flag), F.lit(RANGE_WARNING_TEXT)).otherwise(_col(value_text))
    return F.concat_ws(" ", _part(_col(event_key)), _part(address_label(address, 1)),
                       _part(_col(parameter)), _part(tail))


def gas_alert_line(event_key="event_key", address="address", parameter="parameter",
                   fault="sensor_fault", high="high_concentration", value_text="value_text") -> Column:
    """Gas monitor line: time, three-word place, parameter, alert texts, value and `ppm`."""
    return F.concat_ws(
        " ",
        _part(_col(event_key)),
        _part(address_label(address, 3)),
        _part(_col(parameter)),
        F.when(_col(fault), F.lit(SENSOR_FAULT_TEXT)),
        F.when(_col(high), F.lit(HIGH_CONCENTRATION_TEXT)),
        _part(_col(value_text)),
        F.lit(GAS_UNIT_TEXT),
    )
