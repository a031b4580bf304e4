"""Writers for sorted CSV exports and Parquet tables with crash-safe updates."""
