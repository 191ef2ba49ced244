"""Ingestion, decoding and cleaning of the raw feeds."""
