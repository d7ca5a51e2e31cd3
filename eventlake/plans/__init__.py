"""Composed, checked jobs: daily and range runs, scheduled runs, backfill, late data, compaction."""
