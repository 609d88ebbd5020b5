"""Data quality metrics for real or synthetic study tables: correlations, constraint compliance and privacy."""
