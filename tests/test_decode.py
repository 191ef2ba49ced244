"""Tests for decoding raw payloads. All malformed payloads are synthetic."""

import hashlib
import json
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import md5, parse_json
from pyspark.sql.types import StructType

from changeflow.functions import json_values
from changeflow.operators import decode
from changeflow.operators.rejects import validate_changes, split_rejects, repair_rejects
from changeflow.plans.shop import PAYER_JOIN, RECHARGES, USERS
from changeflow.spec import TableSpec
from tests import model
from tests.support import (
    assert_rows_equal,
    make_envelope,
    make_feed_df,
    make_df,
    collect_rows,
)

# For each decoder, a mapping from JSON input to the expected value.
DECODER_CASES = {
    json_values.read_id: {
        "7": 7,
        '"007"': 7,
        '"+7"': 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "7.0", "1e2", "1.9", "true", "null", "[7]"]
        ),
        **dict.fromkeys(
            ['"9223372036854775808"', '""', '" 7"', '"7\\n"', '"7.0"', '"٧"', '"abc"']
        ),
    },
    json_values.read_integer: {
        "12.7": 12,
        '"-12.7"': -12,
        "1e3": 1000,
        "2147483647.9": 2**31 - 1,
        '"-2147483648.9"': -(2**31),
        "true": 1,
        **dict.fromkeys(
            [
                "false",
                '"true"',
                '"x"',
                '""',
                '"1e3"',
                '" 1"',
                '"12."',
                '"-0.5"',
                "[1]",
                "{}",
            ],
            0,
        ),
        **dict.fromkeys(["null", "2147483648", '"4294967297"', "1e400"]),
    },
    json_values.read_time: {
        "1768259886123": datetime(2026, 1, 12, 23, 18, 6, 123000),
        '"2026-01-12 23:18:06"': datetime(2026, 1, 12, 23, 18, 6),
        '"1582-10-10 00:00:00"': datetime(1582, 10, 10),
        "-1.9": datetime(1969, 12, 31, 23, 59, 59, 999000),
        "-62135596800000": datetime(1, 1, 1),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999000),
        **dict.fromkeys(
            [
                "253402300800000",
                "-62135596800001",
                "1e30",
                '"1768259886000"',
                "true",
                "null",
            ]
        ),
        **dict.fromkeys(
            [
                '"2026-01-12T23:18:06Z"',
                '"2026-01-12 23:18:06.5"',
                '"2026-1-12 23:18:06"',
            ]
        ),
        **dict.fromkeys(
            ['"2026-02-30 00:00:00"', '"2026-01-12 24:00:00"', '"2026-01-12 23:59:60"']
        ),
        **dict.fromkeys(['"0000-01-01 00:00:00"', '"2026-01-12 23:18:06\\n"']),
    },
    json_values.read_text: {
        '" é "': " é ",
        '"{}"': "{}",
        **{
            text: text for text in ["17", "-1.5", "7.0", "true", "12345678901234567890"]
        },
        **dict.fromkeys(['""', "[]", '{"a":1}'], ""),
        "null": None,
    },
    json_values.json_type: {
        **dict.fromkeys(["7", "7.5", "1e3"], "number"),
        **{
            '"7"': "string",
            "true": "boolean",
            "{}": "object",
            "[{}]": "array",
            "null": "null",
            None: "missing",
        },
    },
}


@pytest.mark.parametrize("rule", DECODER_CASES, ids=lambda rule: rule.__name__)
def test_value_decoders(spark, rule):
    input_df = make_df(
        spark, [(text,) for text in DECODER_CASES[rule]], "text string"
    ).repartition(1)
    assert (
        dict(
            collect_rows(
                input_df.select("text", rule(parse_json("text")).alias("value"))
            )
        )
        == DECODER_CASES[rule]
    )


def test_row_images_are_not_merged_and_delete_op_is_case_sensitive(spark):
    cases = [
        (
            make_envelope("u", {"user_id": 1, "username": "old"}, {"user_id": 2}),
            ("u", False, 2, None, 0),
        ),
        (
            make_envelope("d", {"user_id": 1, "username": "old", "status": 3}),
            ("d", True, 1, None, None),
        ),
        (
            make_envelope("D", {"user_id": 1, "username": "old"}),
            ("D", False, 1, "old", 0),
        ),
        ('{"user_id":1,"extra":true,"op":null}', ("c", False, 1, None, 0)),
        ('{"user_id":1,"username":"__DELETED__"}', ("c", False, 1, "__DELETED__", 0)),
        ('{"user_id":1,"user_id":2,"Status":5}', ("c", False, 2, None, 0)),
    ]
    changes = decode.decode_dimension(
        make_feed_df(spark, USERS, [payload for payload, _ in cases]), USERS
    )
    actual = changes.orderBy("seq").select(
        "op", "is_delete", "user_id", "username", "status"
    )
    assert collect_rows(actual) == [row for _, row in cases]


def test_deleted_fact_retains_values_and_has_key_only_user(spark):
    feed = make_feed_df(
        spark, RECHARGES, [make_envelope("d", {"user_id": 1, "price": 5})]
    )
    facts = decode.decode_facts(feed, RECHARGES, USERS, PAYER_JOIN)
    assert_rows_equal(
        facts.select("op", "id", "price", "user_info"),
        [("d", None, 5, (1, None, None, None, None))],
    )


def test_every_record_is_either_valid_or_rejected_with_a_reason(spark):
    reasons = {
        **dict.fromkeys([None, "", " \t\r\n", " null "], "empty"),
        **dict.fromkeys(
            ['{"after":', "{'user_id':1}", '{"user_id":1,}', '{"user_id":NaN}', "\f"],
            "malformed",
        ),
        **dict.fromkeys(
            ['{"user_id":1} x', '{"user_id":1}{"user_id":2}', '{"user_id":1}]', "1,2"],
            "malformed",
        ),
        **dict.fromkeys(
            ['[{"user_id":1}]', '{"user_id":null}', '{"user_id":1,"after":{}}'],
            "missing_key",
        ),
        **dict.fromkeys(
            ['{"user_id":"abc"}', '{"user_id":1.9}', '{"user_id":""}'], "bad_key"
        ),
    }
    valid, rejects = split_rejects(
        validate_changes(
            make_feed_df(spark, USERS, [*reasons, '{"user_id":"007"}']), USERS
        )
    )
    assert dict(collect_rows(rejects.select("payload", "reason"))) == reasons
    assert_rows_equal(valid.select("user_id"), [(7,)])


def test_json_exceeding_parser_limits_is_accepted_unless_malformed(spark):
    long_text = 'é"😀' + "x" * 20_000_001
    remarks = {
        f'"remark":{"1" * 1001},"price":{"1" * 1001}': "1" * 1001,
        f'"remark":{"[" * 1500}"]"{"]" * 1500}': "",
        f'"{"n" * 50_001}":1,"remark":"{"1" * 40} ["': "1" * 40 + " [",
        f'"remark":{json.dumps(long_text)}': long_text,
    }
    malformed = [
        f'"remark":0{"1" * 1001}',
        f'{"1" * 1001}:1',
        f'"remark":{"[" * 1500}',
        f'"{"n" * 50_001}\t":1',
    ]
    feed = make_feed_df(
        spark,
        RECHARGES,
        [f'{{{fields},"user_id":1}}' for fields in [*remarks, *malformed]],
    )
    actual = collect_rows(
        validate_changes(feed, RECHARGES).select(
            "seq", "reject_reason", "price", md5("remark")
        )
    )
    expected = [
        (None, None, hashlib.md5(remark.encode()).hexdigest())
        for remark in remarks.values()
    ]
    assert [row[1:] for row in sorted(actual)] == expected + [
        ("malformed", None, None)
    ] * len(malformed)


def test_long_numbers_preserve_precision_in_strings_and_row_images(spark):
    numbers = ["1" * 40, "-1e400", "0." + "3" * 50, "1.2345678901234567891e5"]
    payloads = [
        f'{{"price":{number},"remark":{number},"user_id":1}}' for number in numbers
    ]
    feed = make_feed_df(spark, RECHARGES, payloads)
    assert_rows_equal(
        decode.decode_changes(feed, RECHARGES).select("remark", "price"),
        zip(numbers, [None, None, 0, 123456]),
    )
    assert_rows_equal(
        decode.describe_images(decode.unwrap_changes(feed)).select("seq", "image"),
        enumerate(payloads),
    )


def test_decodes_epoch_days_and_binary_decimals_within_limits(spark):
    def make_spec(precision):
        schema = StructType.fromDDL(f"id int, day date, cost decimal({precision},2)")
        return TableSpec("retail", "stock", schema, ["id"], binary_decimals=True)

    payloads = ['{"id":1,"day":20513,"cost":"MDk="}', '{"id":2,"day":-1,"cost":"/w=="}']
    payloads.append('{"id":3,"day":1e9,"cost":1.5}')
    expected = [
        (date(2026, 3, 1), Decimal("123.45")),
        (date(1969, 12, 31), Decimal("-0.01")),
        (None, Decimal("1.5")),
    ]
    assert_rows_equal(
        decode.decode_changes(
            make_feed_df(spark, make_spec(9), payloads), make_spec(9)
        ).select("day", "cost"),
        expected,
    )
    with pytest.raises(ValueError, match="over 18 digits"):
        make_spec(19)


def test_repairs_are_not_chained_or_recursive(spark):
    valid_payload = '{"user_id":1}'
    repairs = {
        json.dumps(valid_payload): ("unquoted", valid_payload),
        f'{{"schema":{{}},"payload":{valid_payload}}}': ("unwrapped", valid_payload),
        json.dumps(json.dumps(valid_payload)): (None, None),
        json.dumps({"payload": valid_payload}): (None, None),
        json.dumps(valid_payload[:-1]): (None, None),
        '{"payload":{"user_id":7.0}}': (None, None),
        None: (None, None),
    }
    actual = repair_rejects(make_feed_df(spark, USERS, list(repairs)), USERS)
    assert {
        row[0]: row[1:]
        for row in collect_rows(actual.select("payload", "repair", "repaired_payload"))
    } == repairs


@pytest.mark.parametrize("zone", ["+08:00", "Asia/Shanghai"])
def test_time_zone_applies_only_to_string_timestamps_and_lost_fields_are_reported(
    spark, zone
):
    payloads = [
        '{"id":1,"action_time":"1999-01-01 08:00:00"}',
        '{"id":"x","price":1e10,"action_time":0}',
    ]
    images = decode.unwrap_changes(make_feed_df(spark, RECHARGES, payloads))
    conformed = decode.conform_table(
        images, replace(RECHARGES, zone=zone), renames={"id": "key"}, report_losses=True
    )
    expected = [
        (1, datetime(1999, 1, 1), []),
        (None, datetime(1970, 1, 1), ["id", "price"]),
    ]
    assert_rows_equal(conformed.select("key", "action_time", "lost_fields"), expected)


def test_field_names_are_sorted_by_code_point(spark):
    names = ["😀", "b", "\uffee", "B", ""]
    feed = make_feed_df(
        spark, USERS, [json.dumps(dict.fromkeys(names)), '{"after":5}', "[1]"]
    )
    image_metadata = decode.describe_images(decode.unwrap_changes(feed))
    assert_rows_equal(
        image_metadata.select("image_from", "field_names"),
        [("root", sorted(names)), ("after", [])],
    )


def test_decodes_additional_column_types_and_composite_key(spark):
    schema = StructType.fromDDL(
        "shop string, item int, cost decimal(6,2), sold boolean, day date, stock bigint"
    )
    spec = TableSpec("retail", "stock", schema, keys=["shop", "item"])
    row = {
        "shop": "n1",
        "item": "4",
        "cost": "1.25",
        "sold": True,
        "day": "2026-03-01",
        "stock": 2**40,
    }
    feed = make_feed_df(
        spark,
        spec,
        [
            json.dumps(row),
            json.dumps({**row, "shop": {}}),
            json.dumps({**row, "item": 2**31}),
        ],
    )
    expected = [("n1", 4, Decimal("1.25"), True, date(2026, 3, 1), 2**40)]
    assert_rows_equal(decode.decode_changes(feed, spec).select(spec.columns), expected)


@pytest.mark.parametrize(
    "columns, keys",
    [
        ("id int", []),
        ("id int", ["other"]),
        ("id int, Seq int", ["id"]),
        ("id int, `a.b` int", ["id"]),
    ],
)
def test_rejects_invalid_table_spec(spark, columns, keys):
    with pytest.raises(ValueError):
        TableSpec("db", "table", StructType.fromDDL(columns), keys)


_values = st.one_of(
    st.sampled_from([None, True, False, [], {"a": 1}]),
    st.integers(-(2**64), 2**64),
    st.integers(-(10**12), 10**12).map(lambda eighths: eighths / 8),
    st.from_regex(r"[+-]?[0-9]{1,20}(\.[0-9]{0,2})?", fullmatch=True),
    st.from_regex(
        r"[0-9]{4}-[01][0-9]-[0-3][0-9] [0-2][0-9]:[0-6][0-9]:[0-6][0-9]",
        fullmatch=True,
    ),
    st.text(max_size=5),
)
_images = st.fixed_dictionaries(
    {"user_id": st.integers(0, 9) | _values},
    optional=dict.fromkeys(["id", *RECHARGES.columns[2:]], _values),
)
_envelopes = st.fixed_dictionaries(
    {"after": st.none() | _images},
    optional={"before": _images | _values, "op": st.sampled_from("cud") | _values},
)
_payloads = st.builds(
    lambda root, mutate: mutate(json.dumps(root)),
    _envelopes | _images,
    st.sampled_from(
        [
            str,
            str,
            str,
            str,
            lambda text: text[:-1],
            lambda text: text + "]",
            json.dumps,
        ]
    ),
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[
        HealthCheck.too_slow,
        HealthCheck.large_base_example,
        HealthCheck.data_too_large,
    ],
)
@given(payloads=st.lists(_payloads, min_size=40, max_size=40))
def test_decoding_matches_reference_model(spark, payloads):
    validated = validate_changes(
        make_feed_df(spark, RECHARGES, payloads).repartition(1), RECHARGES
    )
    rows = sorted(
        collect_rows(validated.select("seq", "reject_reason", "op", *RECHARGES.columns))
    )
    assert [row[1] or row[2:] for row in rows] == [
        model.decode_recharge(payload) for payload in payloads
    ]
