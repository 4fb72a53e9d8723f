"""Column expressions: window bounds, event time and report text."""

from .columns import event_ms, event_time, floor_div, report_line, window_start

__all__ = ["event_ms", "event_time", "floor_div", "report_line", "window_start"]
