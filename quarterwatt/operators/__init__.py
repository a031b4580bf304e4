"""Domain-agnostic DataFrame operators for keyed time series."""
