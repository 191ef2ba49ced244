"""Change data sources: CDC logs in files or Kafka topics, snapshots, and live databases."""
