"""CDC pipeline health and data quality monitoring."""
