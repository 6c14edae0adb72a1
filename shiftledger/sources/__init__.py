"""Read the plant tables and persist results to shared storage."""
