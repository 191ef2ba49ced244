"""Shared operator utilities: skew-resistant joins, hash buckets, connected components and array helpers."""
