"""Data quality reports on dropped, late, missing and inconsistent source data."""
