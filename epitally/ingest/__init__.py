"""Feed ingestion into a store: full loads, staged backfills, weekly rollups and the load ledger."""
