"""Column expressions shared by the reports: durations, rounding, calendar."""

from scanflow.functions.durations import minutes_between, seconds_between, to_start, scan, to_end

__all__ = [
    "minutes_between", "seconds_between", "to_start", "scan", "to_end",
    
    
]
