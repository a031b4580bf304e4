"""Models learned from the telemetry: forecasts, charge rates, segments and anomaly scores."""
