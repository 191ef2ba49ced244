"""Output sinks: file and Kafka message feeds, keyed tables and insert-only date-partitioned tables."""
