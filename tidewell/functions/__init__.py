"""Column expressions: strict JSON, time and text rules."""

from . import json, text, time

__all__ = ["json", "text", "time"]
