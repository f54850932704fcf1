"""Spark pipeline that turns CSV property-sale filings into validated sales and market statistics."""

__version__ = "0.1.0"
