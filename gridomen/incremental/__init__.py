"""Incremental tables that ingest new logs and register entries without reprocessing old ones."""
