"""Ingestion of node responses into the landing zone as typed records."""
