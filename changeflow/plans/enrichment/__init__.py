"""Batch and streaming enrichment of recharges with user data."""
