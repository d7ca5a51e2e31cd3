"""DataFrame-to-DataFrame steps: ingest, metrics, checks, quality reports, runs, history."""
