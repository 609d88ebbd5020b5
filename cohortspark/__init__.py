"""Build analysis-ready cohorts, models and quality scores from hospital records with Spark."""

__version__ = "0.3.0"
