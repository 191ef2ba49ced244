"""Property tests checking out-of-order, duplicated change feeds against a reference dict updated in log order."""

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from changeflow.operators.changelog import to_keyed_changes, to_typed_log
from changeflow.operators.decode import (
    decode_changes,
    decode_dimension,
    deduplicate_by_seq,
)
from changeflow.operators.enrich import enrich_as_of
from changeflow.operators.records import (
    from_upsert_records,
    to_append_records,
    to_upsert_records,
)
from changeflow.operators.state import get_latest_state
from changeflow.plans.shop import PAYER_JOIN, PROVIDERS, RECHARGES, USERS
from changeflow.sources.logs import FEED_SCHEMA
from changeflow.storage import materialize
from tests.support import (
    assert_rows_equal,
    make_envelope,
    make_feed_row,
    make_df,
    collect_rows,
    override_min_slice_rows,
)

# Each example runs Spark jobs, so limit the number of examples and disable shrinking.
few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
keys = st.sampled_from([7, 7, 0, -1, 2**63 - 1])
names = st.none() | st.text(max_size=4)


def make_unordered_feed(spark, records):
    return make_df(spark, records[1::2] + records[::-2] + records[::2], FEED_SCHEMA)


@few_examples
@given(
    steps=st.lists(
        st.tuples(st.sampled_from("rcudd"), keys, names, keys), min_size=30, max_size=60
    )
)
def test_as_of_enrichment_matches_reference_model(spark, steps):
    users = {}
    user_feed = []
    recharge_feed = []
    expected = {}
    for seq, (op, user_id, name, payer_id) in enumerate(steps):
        user_feed.append(
            make_feed_row(
                USERS,
                seq,
                make_envelope(op, after={"user_id": user_id, "username": name}),
            )
        )
        recharge_feed.append(
            make_feed_row(
                RECHARGES, seq, make_envelope(op, before={"user_id": payer_id})
            )
        )
        users[user_id] = {} if op == "d" else {"username": name, "status": 0}
        default_user = {
            "userId": payer_id,
            **dict.fromkeys(["username", "phoneNum", "loginTime", "status"]),
        }
        expected[seq] = {"userInfo": default_user | users.get(payer_id, {})}

    facts = materialize(
        deduplicate_by_seq(
            decode_changes(make_unordered_feed(spark, recharge_feed), RECHARGES)
        )
    )
    changes = materialize(
        decode_dimension(make_unordered_feed(spark, user_feed), USERS)
    )
    with override_min_slice_rows(spark):
        records = collect_rows(
            to_append_records(
                enrich_as_of(facts, changes, PAYER_JOIN), [PAYER_JOIN.into], ["seq"]
            )
        )
    assert [(seq, json.loads(message)) for seq, message in sorted(records)] == list(
        expected.items()
    )


@few_examples
@given(
    steps=st.lists(
        st.tuples(st.sampled_from("cuud"), keys, keys, names), min_size=10, max_size=40
    )
)
def test_latest_upsert_record_per_key_rebuilds_table(spark, steps):
    expected_state, feed = {}, []
    for seq, (op, old_key, new_key, name) in enumerate(steps):
        before = (
            None
            if op == "c"
            else {"id": old_key, "name": expected_state.pop(old_key, None)}
        )
        after = None if op == "d" else {"id": new_key, "name": name}
        if after:
            expected_state[new_key] = name
        feed.append(make_feed_row(PROVIDERS, seq, make_envelope(op, before, after)))

    changes = to_keyed_changes(
        to_typed_log(make_unordered_feed(spark, feed), PROVIDERS), PROVIDERS.keys
    )
    upsert_records = materialize(to_upsert_records(changes, PROVIDERS.keys))
    replica = get_latest_state(
        from_upsert_records(upsert_records, PROVIDERS), PROVIDERS.keys
    )
    assert_rows_equal(replica.select("id", "name"), list(expected_state.items()))
