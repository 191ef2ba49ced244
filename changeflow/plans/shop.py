"""The shop's source table definitions and the locations of their snapshots and logs in a data directory."""

from dataclasses import replace

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from changeflow.jobs.enrichment import EnrichmentJob
from changeflow.sources.captured import CapturedTable, LogPosition, Snapshot
from changeflow.sources.logs import LogFolder
from changeflow.spec import Constraints, Link, TableSpec

# The log positions at which the user and recharge snapshots, and the provider dump, were taken.
SNAPSHOT_CUTOFF = 100_000_000_000
PROVIDER_DUMP_CUTOFF = 300_000_000_000
# SNAPSHOT_CUTOFF expressed in the source database's log coordinates.
SNAPSHOT_POSITION = LogPosition(file_no=999_793, log_pos=17_751_300, row_no=0)

# Log reader options. Each micro-batch reads at most 32 GiB per log.
LOG_OPTIONS = {"maxBytesPerTrigger": str(32 << 30)}

_TINYINT_RANGE = (-128, 127)

USERS = TableSpec(
    database="topup",
    name="user_info",
    schema=StructType(
        [
            StructField("user_id", LongType()),
            StructField("username", StringType()),
            StructField("phone_num", StringType()),
            StructField("login_time", TimestampType()),
            StructField("status", IntegerType()),
        ]
    ),
    keys=["user_id"],
    defaults={"status": 0},
    constraints=Constraints(
        not_null=["username", "login_time"],
        max_chars={"username": 255, "phone_num": 128},
        ranges={"status": _TINYINT_RANGE},
    ),
)

RECHARGES = TableSpec(
    database="topup",
    name="recharge_info",
    schema=StructType(
        [
            StructField("id", LongType()),
            StructField("user_id", LongType()),
            StructField("price", IntegerType()),
            StructField("action_time", TimestampType()),
            StructField("pay_method", IntegerType()),
            StructField("remark", StringType()),
        ]
    ),
    keys=["id"],
    required=["user_id"],
    constraints=Constraints(
        not_null=["id", "price", "pay_method"],
        max_chars={"remark": 128},
        ranges={"pay_method": _TINYINT_RANGE},
    ),
)

PROVIDERS = TableSpec(
    database="catalog",
    name="t_provider",
    schema=StructType(
        [
            StructField("id", LongType()),
            StructField("name", StringType()),
            StructField("description", StringType()),
        ]
    ),
    keys=["id"],
    constraints=Constraints(not_null=["id"], max_chars={"name": 32, "description": 64}),
)

PAYER_JOIN = Link(on=["user_id"], into="user_info", spread_by=["seq", "id"])

# The fields of an enriched recharge message, in order.
MESSAGE_FIELDS = ("user_info", "price", "action_time", "pay_method", "remark")


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a shop table."""
    return f"{data_dir}/{name}.parquet"


def users(data_dir: str) -> CapturedTable:
    """Return the user table, backed by a snapshot and a raw feed."""
    snapshot = Snapshot(table_path(data_dir, "user_info"), SNAPSHOT_CUTOFF)
    return CapturedTable(USERS, _log(data_dir, "user_feed"), snapshot)


def recharges(data_dir: str) -> CapturedTable:
    """Return the recharge (top-up payment) table, backed by a snapshot and a raw feed."""
    snapshot = Snapshot(table_path(data_dir, "recharge_info"), SNAPSHOT_CUTOFF)
    return CapturedTable(RECHARGES, _log(data_dir, "recharge_feed"), snapshot)


def providers_table(data_dir: str) -> CapturedTable:
    """Return the provider table, backed by its typed log only."""
    return CapturedTable(PROVIDERS, _log(data_dir, "provider_log"), typed=True)


def providers_with_snapshot(data_dir: str) -> CapturedTable:
    """Return the provider table, backed by a snapshot (the provider dump) and its typed log."""
    return replace(
        providers_table(data_dir),
        snapshot=Snapshot(table_path(data_dir, "t_provider"), PROVIDER_DUMP_CUTOFF),
    )


def feeds(data_dir: str) -> dict[str, CapturedTable]:
    """Return the two tables that have raw feeds, keyed by feed name."""
    return {"user_feed": users(data_dir), "recharge_feed": recharges(data_dir)}


def enrichment(data_dir: str) -> EnrichmentJob:
    """Return the job that enriches the recharges in `data_dir` with their payers."""
    return build_enrichment(recharges(data_dir), users(data_dir))


def build_enrichment(facts: CapturedTable, dimension: CapturedTable) -> EnrichmentJob:
    """Build the enrichment job for the given recharge facts and user dimension."""
    return EnrichmentJob(facts, dimension, PAYER_JOIN, MESSAGE_FIELDS)


def _log(data_dir: str, name: str) -> LogFolder:
    return LogFolder(table_path(data_dir, name), options=LOG_OPTIONS)
