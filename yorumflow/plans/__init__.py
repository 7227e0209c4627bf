"""Whole jobs: ingestion runs, store analytics and history rebuilds."""
