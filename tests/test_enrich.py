"""Tests for batch dimension lookups."""

import random
from datetime import timedelta

from pyspark.sql.functions import count

from changeflow.operators import enrich
from changeflow.operators.state import get_latest_changes
from changeflow.spec import Link
from tests.support import assert_rows_equal, make_df, timestamp_at_minute

USER_JOIN = Link(on=["key"], into="user")
CHANGES_SCHEMA = "seq bigint, is_delete boolean, key bigint, name string, phone string"
SINGLE_KEY_CHANGES = [
    (2, False, 1, "A", "P"),
    (4, False, 1, "B", None),
    (6, True, 1, "B", None),
    (9, False, 1, "C", "Q"),
]


def make_facts_df(spark, *positions, key=1):
    return make_df(spark, [(seq, key) for seq in positions], "seq bigint, key bigint")


def test_as_of_join_uses_full_dimension_row_at_fact_position(spark):
    enriched = enrich.enrich_as_of(
        make_facts_df(spark, 1, 3, 5, 7, 9),
        make_df(spark, SINGLE_KEY_CHANGES, CHANGES_SCHEMA),
        USER_JOIN,
    )
    expected = [
        (1, 1, None, False, (1, None, None)),
        (3, 1, 2, True, (1, "A", "P")),
        (5, 1, 4, True, (1, "B", None)),
        (7, 1, 6, False, (1, None, None)),
        (9, 1, 9, True, (1, "C", "Q")),
    ]
    assert_rows_equal(enriched, expected)


def test_enrich_current_joins_latest_row_to_all_matching_facts(spark):
    facts = make_facts_df(spark, 1, 7).union(make_facts_df(spark, 8, key=2))
    enriched = enrich.enrich_current(
        facts,
        get_latest_changes(make_df(spark, SINGLE_KEY_CHANGES, CHANGES_SCHEMA), ["key"]),
        USER_JOIN,
    )
    assert_rows_equal(
        enriched.select("seq", "user"),
        [(1, (1, "C", "Q")), (7, (1, "C", "Q")), (8, (2, None, None))],
    )


def test_classifies_lookup_misses_and_repairs_only_early_facts(spark):
    facts = make_facts_df(spark, 1, 3, 7).union(make_facts_df(spark, 8, key=2))
    misses = enrich.diagnose_lookup_misses(
        facts, make_df(spark, SINGLE_KEY_CHANGES, CHANGES_SCHEMA), USER_JOIN
    )
    expected = [
        (1, "created_later", 2, "A"),
        (7, "deleted", None, None),
        (8, "unknown", None, None),
    ]
    assert_rows_equal(misses.select("seq", "reason", "dim_seq", "user.name"), expected)


def test_drift_compares_only_tracked_columns(spark):
    changes = make_df(
        spark, [*SINGLE_KEY_CHANGES, (11, False, 1, "D", "Q")], CHANGES_SCHEMA
    )
    drifted = enrich.find_dimension_drift(
        make_facts_df(spark, 1, 5, 10), changes, USER_JOIN, ["phone"]
    )
    assert_rows_equal(drifted, [(1, 1, "appeared", []), (5, 1, "changed", ["phone"])])


def test_enrich_with_wait_releases_facts_on_first_match_or_timeout(spark):
    changes = [
        (1, timestamp_at_minute(10), False, 1),
        (2, timestamp_at_minute(10.001), False, 2),
        # An upsert is never visible if it arrives with or after a delete that has a higher seq.
        (3, timestamp_at_minute(1), False, 3),
        (5, timestamp_at_minute(1), True, 3),
        (4, timestamp_at_minute(2), False, 3),
        (6, timestamp_at_minute(3), False, 3),
        (7, timestamp_at_minute(0), False, 4),
    ]
    enriched = enrich.enrich_with_wait(
        make_df(
            spark,
            [(0, timestamp_at_minute(0), key) for key in (1, 2, 3, 4)],
            "seq bigint, arrived_at timestamp, key bigint",
        ),
        make_df(
            spark,
            changes,
            "seq bigint, arrived_at timestamp, is_delete boolean, key bigint",
        ),
        USER_JOIN,
        timedelta(minutes=10),
    )
    expected = [
        (1, 1, timestamp_at_minute(10)),
        (2, None, timestamp_at_minute(10)),
        (3, 6, timestamp_at_minute(3)),
        (4, 7, timestamp_at_minute(0)),
    ]
    assert_rows_equal(enriched.select("key", "dim_seq", "released_at"), expected)


def test_sliced_as_of_join_on_composite_foreign_key_matches_brute_force(spark, sliced):
    rng = random.Random(3)
    keys = [("north", 1)] * 3 + [("north", 2), ("south", 1), ("", 0)]
    changes = [
        (seq, rng.random() < 0.3, *rng.choice(keys), f"v{seq}")
        for seq in rng.sample(range(200), 60)
    ]
    # About half of the facts share one log position to simulate snapshot rows.
    facts = [
        (sale_id, rng.choice([100, rng.randrange(200)]), *rng.choice(keys))
        for sale_id in range(300)
    ]
    expected = []
    for sale_id, seq, *key in facts:
        latest = max(
            (
                change
                for change in changes
                if list(change[2:4]) == key and change[0] <= seq
            ),
            default=None,
        )
        expected.append(
            (
                sale_id,
                latest and latest[0],
                (*key, latest[4] if latest and not latest[1] else None),
            )
        )

    enriched = enrich.enrich_as_of(
        make_df(spark, facts, "sale int, seq bigint, sold_in string, sold_item bigint"),
        make_df(
            spark,
            changes,
            "seq bigint, is_delete boolean, shop string, item int, label string",
        ),
        Link(on=["shop", "item"], into="stock", foreign_keys=["sold_in", "sold_item"]),
    )
    assert_rows_equal(enriched.select("sale", "dim_seq", "stock"), expected)


def test_finds_orphaned_keys_without_current_dimension_row(spark):
    changes = make_df(
        spark, [*SINGLE_KEY_CHANGES, (12, True, 2, None, None)], CHANGES_SCHEMA
    )
    facts = (
        make_facts_df(spark, 1)
        .union(make_facts_df(spark, 2, 3, key=2))
        .union(make_facts_df(spark, 4, key=3))
    )
    orphans = enrich.find_orphaned_keys(
        facts, changes, USER_JOIN, count("*").alias("facts")
    )
    assert_rows_equal(orphans, [(2, "deleted", 12, 2), (3, "unknown", None, 1)])
