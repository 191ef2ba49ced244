"""Change-data-capture jobs for PySpark: decode, enrich, replicate and audit change logs."""

from changeflow.spec import Constraints, Link, TableSpec

__all__ = ["Constraints", "Link", "TableSpec"]
