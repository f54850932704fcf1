"""Market analyses on the silver layer: indexes, price distributions, assessments and rankings."""
