"""Provider table replication and replica validation."""
