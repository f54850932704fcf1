"""Property-level analyses: resales, suspicious filings, locations and comparables."""
