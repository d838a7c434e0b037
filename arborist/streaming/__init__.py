"""Streaming jobs: running class counts, request scoring and hourly request volume."""
