"""Continuous jobs: readings ingestion, live run statistics, incremental lot
upserts and request serving, all restartable from their checkpoints."""
