"""Load, clean and analyse cab trip records with Apache Spark."""

from farelane.settings import CleaningRules, DateSpan, Period

__all__ = ["CleaningRules", "DateSpan", "Period"]
