"""Training, tuning and scoring prediction models."""
