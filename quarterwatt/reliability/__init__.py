"""Charger health reports: outages, faults, current state and message traffic."""
