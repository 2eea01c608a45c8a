"""Multi-step jobs with storage: keyed table store, ingestion, rebuilds and report snapshots."""
