"""The recharge table and its aggregates."""
