"""Parquet directories on shared storage: scratch space and tables with atomic commits."""

from changeflow.storage.scratch import materialize, scratch_path, scratch_scope
from changeflow.storage.versioned import VersionedTable

__all__ = ["VersionedTable", "materialize", "scratch_path", "scratch_scope"]
