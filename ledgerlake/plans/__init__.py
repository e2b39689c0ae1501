"""End-to-end jobs: layer builds with safe publishing, daily runs and backfills."""
