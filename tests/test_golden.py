"""Golden tests comparing enriched messages with hand-computed results for a small shop dataset."""

import json
from collections import Counter
from datetime import datetime

import pytest

from changeflow.plans.catalog import discover_queries
from changeflow.plans.shop import RECHARGES, USERS
from tests.odd_shop import write_empty_shop
from tests.support import add_file


@pytest.mark.parametrize(
    "name", ["recharge_enrichment_backfill", "recharge_enrichment_stream"]
)
def test_enrichment_matches_golden_output(spark, tmp_path, name):
    def parse_timestamp(text):
        return datetime.fromisoformat(f"2026-{text}Z")

    # The users are synthetic. All logins follow all payments, so a join on those timestamps would find no matches.
    logins = ["06-29 20:15:48", "06-30 13:31:36", "07-01 04:17:02", "07-02 18:02:43"]
    users = [
        (key, f"user-{key}", f"555-010{key}", parse_timestamp(login), 1)
        for key, login in enumerate(logins, 1)
    ]
    payments = [
        (1, 380),
        (2, 500),
        (1, 250),
        (3, 700),
        (2, 600),
        (3, 470),
        (3, 200),
        (1, 150),
    ]
    recharges = [
        (key, *payment, parse_timestamp("01-12 23:18:06"), 2, "点卡充值")
        for key, payment in enumerate(payments, 1)
    ]
    write_empty_shop(tmp_path)
    add_file(tmp_path / "user_info.parquet", users, USERS.schema)
    add_file(tmp_path / "recharge_info.parquet", recharges, RECHARGES.schema)

    rows = (
        discover_queries()[name](spark, str(tmp_path)).orderBy("recharge_id").collect()
    )
    assert rows[0].message == (
        '{"userInfo":{"userId":1,"username":"user-1","phoneNum":"555-0101","loginTime":1782764148000,"status":1},'
        '"price":380,"actionTime":1768259886000,"payMethod":2,"remark":"点卡充值"}'
    )
    totals = Counter()
    for message in (json.loads(row.message) for row in rows):
        totals[message["userInfo"]["username"]] += message["price"]
    assert totals == {"user-1": 780, "user-2": 1100, "user-3": 1370}
