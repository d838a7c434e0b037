"""End-to-end jobs: each is a function of (spark, folder of input tables)."""
