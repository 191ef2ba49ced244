"""Check each catalog query against reference SQL or a brute-force result on sample, edge-case and empty tables."""

import json
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import timedelta

import pytest

from changeflow.plans import shop as shop_tables
from changeflow.plans.catalog import discover_queries
from changeflow.plans.expected import load_expected_sql, prepend_ctes
from tests.odd_shop import write_empty_shop, write_odd_shop
from tests.support import (
    assert_rows_equal,
    data_dir,
    collect_rows,
    run_duckdb_sql,
    override_min_slice_rows,
)

# Each of these queries has a dedicated test below, named after the query.
SEPARATELY_TESTED_QUERIES = {
    "capture_lag_quantiles",
    "changed_users_estimate",
    "hot_user_keys",
    "recharge_enrichment_live_sources",
    "recharge_range_checksums",
    "unreadable_value_report",
    "unwrap_changes",
}


class ShopDataset:
    """Query results for one dataset. Queries run concurrently because Spark overhead dominates on small inputs."""

    def __init__(self, spark, folder, query_names, pool):
        def run_query(name):
            result_df = discover_queries()[name](spark, folder)
            return result_df.columns, collect_rows(result_df)

        self.folder = folder
        self._results = {name: pool.submit(run_query, name) for name in query_names}

    def result(self, name):
        return self._results[name].result()

    def rows(self, name):
        return self.result(name)[1]

    def select(self, cte_names, sql):
        return run_duckdb_sql(
            prepend_ctes(f"-- uses: {cte_names}\n{sql}"), self.folder
        )[1]


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def shop(request, spark, tmp_path_factory):
    kind = request.param
    writers = {"odd": write_odd_shop, "empty": write_empty_shop}
    folder = (
        writers[kind](tmp_path_factory.mktemp(kind))
        if kind in writers
        else data_dir("sf0.001")
    )
    query_names = [
        name
        for name in discover_queries()
        if any(name in item.name for item in request.session.items)
    ]
    with (
        override_min_slice_rows(spark) if kind == "odd" else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        yield ShopDataset(spark, folder, query_names, pool)
        pool.shutdown(cancel_futures=True)


def test_two_feed_streams_match_expected_sql_when_rate_limited(
    spark, tmp_path, monkeypatch
):
    files_per_batch = max(spark.sparkContext.defaultParallelism // 2, 1)
    monkeypatch.setattr(
        shop_tables, "LOG_OPTIONS", {"maxFilesPerTrigger": str(files_per_batch)}
    )
    query_names = [
        "recharge_enrichment_resume",
        "enrich_by_arrival_stream",
        "enrich_wait_for_user_stream",
    ]
    with ThreadPoolExecutor(len(query_names)) as pool:
        dataset = ShopDataset(spark, write_odd_shop(tmp_path), query_names, pool)
        for name in query_names:
            assert_rows_equal(
                dataset.rows(name),
                run_duckdb_sql(load_expected_sql(name), dataset.folder)[1],
            )


def test_unwrap_changes(shop):
    def normalize_row_images(rows):
        return [
            (*row[:4], json.dumps(json.loads(row[4]), sort_keys=True), row[5])
            for row in rows
        ]

    _, expected = run_duckdb_sql(load_expected_sql("unwrap_changes"), shop.folder)
    assert_rows_equal(
        normalize_row_images(shop.rows("unwrap_changes")),
        normalize_row_images(expected),
    )


def test_unreadable_value_report(shop):
    def normalize_json_values(rows):
        return [
            (*row[:5], json.dumps(json.loads(row[5]), sort_keys=True)) for row in rows
        ]

    columns, expected = run_duckdb_sql(
        load_expected_sql("unreadable_value_report"), shop.folder
    )
    assert shop.result("unreadable_value_report")[0] == columns
    assert_rows_equal(
        normalize_json_values(shop.rows("unreadable_value_report")),
        normalize_json_values(expected),
    )


def test_recharge_range_checksums(shop):
    columns = ["id", "user_id", "price", "action_time", "pay_method", "remark"]
    sql = """SELECT id, user_id, price, floor(epoch_us(action_time) / 1000)::BIGINT, pay_method, remark
             FROM current_recharges"""
    crcs_by_range = defaultdict(dict)
    for row in shop.select("current_recharges", sql):
        row_json = json.dumps(
            dict(zip(columns, row)), separators=(",", ":"), ensure_ascii=False
        )
        crcs_by_range[row[0] // 1000][row[0]] = zlib.crc32(row_json.encode())
    expected = [
        (range_id, len(crcs), min(crcs), max(crcs), sum(crcs.values()))
        for range_id, crcs in crcs_by_range.items()
    ]
    assert_rows_equal(shop.rows("recharge_range_checksums"), expected)


def test_capture_lag_quantiles(shop):
    sql = """SELECT feed, committed_at, arrived_at FROM valid_changes WHERE committed_at IS NOT NULL
             UNION ALL SELECT 'provider_log', committed_at, arrived_at FROM provider_rows"""
    lags_by_feed_day = defaultdict(list)
    for feed, committed_at, arrived_at in shop.select(
        "valid_changes, provider_rows", sql
    ):
        lags_by_feed_day[feed, committed_at.date()].append(
            (arrived_at - committed_at) // timedelta(milliseconds=1)
        )

    rows = shop.rows("capture_lag_quantiles")
    assert sorted(row[:2] for row in rows) == sorted(lags_by_feed_day)
    for feed, day, count, *quantiles, max_lag in rows:
        lags = sorted(lags_by_feed_day[feed, day])
        assert (count, max_lag, quantiles) == (len(lags), lags[-1], sorted(quantiles))
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            ranks = [rank for rank, lag in enumerate(lags, 1) if lag == value]
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_changed_users_estimate(shop):
    changes = shop.select(
        "valid_changes", "SELECT feed, arrived_at::DATE, user_id FROM valid_changes"
    )
    rows = shop.rows("changed_users_estimate")
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, n) for key, n in Counter(row[:2] for row in changes).items()],
    )
    for feed, day, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 10**6), estimates, strict=True):
            users = {
                user
                for name, arrival, user in changes
                if name == feed and 0 <= (day - arrival).days < window_days
            }
            assert abs(estimate - len(users)) <= max(2, 0.05 * len(users))


def test_hot_user_keys(shop):
    sql = "SELECT feed, user_id FROM valid_changes UNION ALL SELECT 'recharge_info', user_id FROM recharge_info"
    occurrences = shop.select("valid_changes", sql)
    key_counts = Counter(occurrences)
    totals = Counter(source for source, _ in occurrences)
    rows = shop.rows("hot_user_keys")
    assert {
        key for key, count in key_counts.items() if count >= 0.005 * totals[key[0]]
    } <= {row[:2] for row in rows}
    for source, user_id, estimate, total in rows:
        assert total == totals[source]
        assert key_counts[source, user_id] >= 0.004 * total
        assert abs(estimate - key_counts[source, user_id]) <= 0.001 * total


def test_recharge_enrichment_live_sources(shop):
    """Regardless of stream timing, every recharge is published intact and each hit matches a version of its user."""

    def strip_user_attributes(seq, recharge_id, op, message):
        payment = json.loads(message)
        return seq, recharge_id, op, payment.pop("userInfo")["userId"], payment

    rows = shop.rows("recharge_enrichment_live_sources")
    expected = shop.select(
        "enriched_recharges", "SELECT seq, id, op, message FROM enriched_recharges"
    )
    assert_rows_equal(
        [strip_user_attributes(*row[:3], row[4]) for row in rows],
        [strip_user_attributes(*row) for row in expected],
    )

    sql = """SELECT user_id, username, phone_num, floor(epoch_us(login_time) / 1000)::BIGINT, status
             FROM user_changes WHERE NOT is_delete"""
    user_versions = set(shop.select("user_changes", sql))
    for *_, is_hit, message in rows:
        user = tuple(json.loads(message)["userInfo"].values())
        assert user in user_versions if is_hit else user[1:] == (None,) * 4
