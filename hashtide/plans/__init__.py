"""End-to-end jobs: ingest, count, backfill."""
