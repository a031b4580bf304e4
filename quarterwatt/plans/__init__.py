"""The four telemetry series and the 15-minute charging dataset built from them."""
