"""End-to-end jobs from sources to sinks. Jobs are table-agnostic and take all locations as arguments."""
