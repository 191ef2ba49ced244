"""A small shop dataset with ties, duplicates and malformed records. All rows, payloads and names are synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

from pyspark.sql.types import LongType, StructField, StructType

from changeflow.plans.shop import PROVIDERS, RECHARGES, SNAPSHOT_CUTOFF, USERS
from changeflow.sources.logs import FEED_SCHEMA, typed_log_schema
from tests.support import add_file, timestamp_at_minute

_CHUNK_COLUMNS = ("chunk_id", "first_user_id", "last_user_id", "low_seq", "high_seq")

SCHEMAS = {
    "user_info": USERS.schema,
    "user_backup": USERS.schema,
    "user_chunks": StructType(
        [StructField(name, LongType()) for name in _CHUNK_COLUMNS]
    ),
    "user_chunk_rows": StructType([*USERS.schema, StructField("chunk_id", LongType())]),
    "recharge_info": RECHARGES.schema,
    "user_feed": FEED_SCHEMA,
    "recharge_feed": FEED_SCHEMA,
    "t_provider": PROVIDERS.schema,
    "provider_log": typed_log_schema(PROVIDERS),
}

_EDGE_CASE_USER_IDS = [-(2**63), -1, 0, *range(1, 40), 2**63 - 1]
_EDGE_CASE_RECHARGE_IDS = [-1001, -1000, -1, *range(960, 1060), 2**63 - 1]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "__DELETED__",
    '充值 "x"\\\n😀',
    "é" * 300,
]
_EDGE_CASE_INTEGERS = [
    None,
    0,
    1,
    2,
    2,
    -129,
    2**31 - 1,
    2**31,
    12.7,
    "-12.7",
    "x",
    True,
    False,
    [],
    {},
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1.5,
    1772323200123,
    "2026-03-01 08:00:00",
    "2026-02-30 00:00:00",
    "1772323200123",
    10**16,
]
_INVALID_PAYLOADS = [
    None,
    "",
    " \t",
    "null",
    "[]",
    "7",
    '"text"',
    '{"after":',
    "{}",
    '{"after":{"user_id":1}} trailing',
]

# Every sequence number that a query uses as a boundary, plus the values on either side.
_BOUNDARY_SEQS = [
    SNAPSHOT_CUTOFF * multiple + offset
    for multiple in (1, 2, 3, 4)
    for offset in (-1, 0, 1)
]

# Arrival bursts, including some at the midnight boundaries between runs and increments, and some ten minutes apart.
_ARRIVAL_TIMES = [
    timestamp_at_minute(day * 1440 + offset) + timedelta(microseconds=jitter)
    for day in (0, 6, 7, 20, 31, 40, 50)
    for offset in (-10, 0, 4, 10, 14)
    for jitter in (0, 0, 1500)
]


def write_empty_shop(folder: Path) -> str:
    """Write the shop's tables without any rows."""
    for name, schema in SCHEMAS.items():
        add_file(folder / f"{name}.parquet", [], schema)
    return str(folder)


def write_odd_shop(folder: Path, seed: int = 1) -> str:
    """Write the shop's tables with skewed edge-case data: one user and one provider get a third of the changes."""
    rng = _RandomDataGenerator(seed)
    seqs = [*_BOUNDARY_SEQS, *rng.sample(range(5 * SNAPSHOT_CUTOFF), 420)]

    def generate_log(make_row):
        rows = [make_row(seq) for seq in {*_BOUNDARY_SEQS, *rng.sample(seqs, 330)}]
        rows += rng.sample(rows, 30) + [rng.choice(rows)] * 40
        return rng.sample(rows, len(rows))

    tables = {
        "user_info": [
            rng.stored_user(key) for key in rng.sample(_EDGE_CASE_USER_IDS, 20)
        ],
        "user_backup": [
            rng.stored_user(key) for key in rng.sample(_EDGE_CASE_USER_IDS, 30)
        ],
        "recharge_info": [
            rng.stored_recharge(key) for key in rng.sample(_EDGE_CASE_RECHARGE_IDS, 70)
        ],
        "user_feed": generate_log(
            lambda seq: rng.record(seq, USERS, RECHARGES, rng.user)
        ),
        "recharge_feed": generate_log(
            lambda seq: rng.record(seq, RECHARGES, USERS, rng.recharge)
        ),
        "t_provider": [rng.provider(key) for key in rng.sample(range(60), 40)],
        "provider_log": generate_log(rng.provider_change),
    }
    key_ranges = [
        (-(2**63), 1),
        (35, 2**63 - 1),
        (7, 7),
        (9, 8),
        *((low, low + low % 9) for low in range(4, 25, 2)),
    ]
    low_seqs = [rng.choice(_BOUNDARY_SEQS[:9]) for _ in key_ranges]
    tables["user_chunks"] = [
        (i, *key_ranges[i], low, low + i % 2 * SNAPSHOT_CUTOFF // 4)
        for i, low in enumerate(low_seqs)
    ]
    chunk_rows = [
        (*rng.stored_user(key), i)
        for i in range(len(key_ranges) + 1)
        for key in rng.sample(_EDGE_CASE_USER_IDS, 30)
    ]
    tables["user_chunk_rows"] = chunk_rows + chunk_rows[::3]
    for name, rows in tables.items():
        add_file(folder / f"{name}.parquet", rows, SCHEMAS[name])
    return str(folder)


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.88 else self.choice(edge_cases)

    def user_id(self):
        return 7 if self.random() < 1 / 3 else self.choice(_EDGE_CASE_USER_IDS)

    def stored_user(self, key):
        return (
            key,
            self.choice("aA"),
            self.choice(_EDGE_CASE_STRINGS[:2]),
            self.choice(_ARRIVAL_TIMES[:3]),
            self.choice([None, 0]),
        )

    def stored_recharge(self, key):
        paid_at = self.choice([None, *_ARRIVAL_TIMES])
        return (
            key,
            self.user_id(),
            self.choice([-5, 2**31 - 1]),
            paid_at,
            self.randrange(2),
            self.choice(_EDGE_CASE_STRINGS),
        )

    def user(self):
        return {
            "user_id": self.mostly(
                self.user_id(), "007", "+3", "abc", 1.5, None, 2**63
            ),
            "username": self.mostly(
                self.choice("aA"), *_EDGE_CASE_STRINGS, 5, True, {}
            ),
            "phone_num": self.mostly(None, *_EDGE_CASE_STRINGS),
            "login_time": self.mostly(1772322600001, *_EDGE_CASE_TIMESTAMPS),
            self.mostly("status", "Status"): self.mostly(
                self.choice([None, 0, 1]), *_EDGE_CASE_INTEGERS
            ),
        }

    def recharge(self):
        return {
            "id": self.mostly(
                self.choice(_EDGE_CASE_RECHARGE_IDS), None, "n/a", "1000"
            ),
            "user_id": self.mostly(self.user_id(), "007", "", None, 999),
            "price": self.choice(_EDGE_CASE_INTEGERS),
            "action_time": self.choice(_EDGE_CASE_TIMESTAMPS),
            self.mostly("pay_method", "extra"): self.choice(_EDGE_CASE_INTEGERS),
            "remark": self.mostly(self.choice(_EDGE_CASE_STRINGS), 1.5, []),
        }

    def record(self, seq, spec, other_spec, make_image):
        arrived_at = self.choice(_ARRIVAL_TIMES)
        op = self.mostly(self.choice("ccuuudd"), "r", "D", None, 5)
        source = {
            "ts_ms": self.mostly(
                int(arrived_at.timestamp() * 1000) - self.randrange(-50, 10**7),
                None,
                "x",
            ),
            "file": self.mostly(
                self.choice(["log.999999", "a.b.1000000"]), "log", "log.1x", None
            ),
            "pos": self.mostly(self.randrange(20), "4", None),
            "row": self.randrange(2),
            "db": spec.database if seq % 23 else None,
            "table": spec.name if seq % 19 else other_spec.name,
        }
        envelope = {
            "before": self.mostly(None if op == "c" else make_image(), None, 3),
            "after": self.mostly(
                None if op == "d" else make_image(), None, {}, make_image()
            ),
            "source": source,
            "op": op,
        }
        payload_variants = [
            json.dumps(value)
            for value in (json.dumps(envelope), {"payload": envelope}, make_image())
        ]
        payload = self.mostly(
            json.dumps(envelope, ensure_ascii=False),
            *payload_variants,
            self.choice(_INVALID_PAYLOADS),
        )
        table = self.mostly(
            (spec.database, spec.name),
            (spec.database, other_spec.name),
            ("test", spec.name),
        )
        return seq, *table, arrived_at, payload

    def provider(self, key):
        return (
            key,
            self.mostly(self.choice("aA"), *_EDGE_CASE_STRINGS),
            self.mostly(self.choice([None, "d", "d"]), *_EDGE_CASE_STRINGS),
        )

    def provider_change(self, seq):
        old_id, new_id = (
            3 if self.random() < 1 / 3 else self.randrange(40) for _ in range(2)
        )
        ids = old_id, self.choice([old_id, new_id])
        images = [
            self.mostly(self.provider(key), None, self.provider(None)) for key in ids
        ]
        database = self.mostly("catalog", "catalog_east", "catalog_west", "Catalog")
        op = self.mostly(self.choice("cuuuud"), "r", "U", "t")
        return (
            seq,
            database,
            "t_provider",
            self.choice(_ARRIVAL_TIMES),
            op,
            *images,
            self.choice(_ARRIVAL_TIMES),
        )
