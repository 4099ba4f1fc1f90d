"""Data quality audits and repairs for source records."""
