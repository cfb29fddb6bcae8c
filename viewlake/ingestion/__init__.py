"""Ingestion of API responses into bronze: change detection, pagination, cursors and state."""
