"""Reports on charging demand: energy, flexibility, habits and users' targets."""
