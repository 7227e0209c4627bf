"""Review-ingestion operators: per-source projections, plans, cutoff rules and joins."""
