"""Rankings, distributions and dashboard tables."""
