"""End-to-end jobs that read from and write to storage."""
