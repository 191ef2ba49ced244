"""Tests for secret detection, checked against Python regular expressions. All keys and passwords are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from changeflow.llm import queries
from changeflow.llm.secrets import (
    find_secrets,
    generate_training_tokens,
    redact_secrets,
    train_secret_model,
)
from tests.llm.corpus import (
    load_fixture_rows,
    generate_text,
    records,
    make_texts_df,
    with_conflicting_columns,
    generate_words,
)
from tests.support import add_file, assert_rows_equal, data_dir, make_df, collect_rows

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FAKE_HEX_DIGEST = hashlib.sha1(b"made up").hexdigest()
FAKE_API_KEY = "q8Zr2LxV0mKp7YtW3bNc9HdF"


def _find_pattern_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), rank, kind, match.end(group))
        for rank, (kind, regex, group, min_length) in enumerate(RULES)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        generate_training_tokens(
            make_texts_df(spark, ((i, generate_text(400, i)) for i in range(40)))
        )
    )


def test_pattern_spans_match_python_regex(spark, model):
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "passwd",
        " = ",
        ":",
        "=",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "A1B2C3",
    ]
    fragments += [
        FAKE_HEX_DIGEST,
        FAKE_HEX_DIGEST[:16],
        "hunter2",
        "abc.def-ghi",
        "secret=token: abcdefgh",
        "ſecret=abcdefghij",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=30)) for seed in range(300)
    ]
    texts += [
        None,
        "",
        "token=AKIAABCDEFGHIJKL",
        f"😀 {FAKE_HEX_DIGEST} " * 3000,
        "token" + " " * 100_000,
        "a" * 100_000,
    ]
    result_rows = collect_rows(
        find_secrets(make_texts_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .select("secrets")
    )
    for text, (spans,) in zip(texts, result_rows, strict=True):
        assert [span for span in spans if span[0] != "markov"] == _find_pattern_spans(
            text
        )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(500)
    ]
    non_secrets = ["".join(generate_words(6, 900 + i)) for i in range(200)] + [
        str(rng.getrandbits(64)) for _ in range(50)
    ]
    non_secrets += """
        internationalization AbstractSingletonProxyFactoryBean getElementsByClassName MAX_CONNECTION_RETRIES
        src/main/resources/templates 2024-01-15-release-notes learning_rate_schedule XMLHttpRequestUpload
        Donaudampfschifffahrtsgesellschaft ArrayIndexOutOfBoundsException utf8_general_collation
    """.split()
    tokens_df = make_df(
        spark, [(token,) for token in keys + non_secrets], "token string"
    )
    flagged = {
        token
        for (token,) in collect_rows(tokens_df.where(model.is_secret(col("token"))))
    }
    assert len(flagged & set(keys)) >= 0.97 * len(keys)
    assert not flagged & set(non_secrets)


def test_only_trained_model_adds_spans(spark, model):
    documents_df = make_texts_df(spark, [(1, f"😀 use {FAKE_API_KEY}== now")])
    assert_rows_equal(
        find_secrets(documents_df, model).select("secrets"), [([("markov", 6, 32)],)]
    )
    single_class_df = make_df(
        spark,
        [(FAKE_API_KEY, True), (None, False), ("word", None)],
        "token string, is_secret boolean",
    )
    assert_rows_equal(
        find_secrets(documents_df, train_secret_model(single_class_df)).select(
            "secrets"
        ),
        [([],)],
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = {
        f'\ufeff😀 token = "{FAKE_HEX_DIGEST}"\ufeff and {FAKE_API_KEY}.': '\ufeff😀 token = "#"\ufeff and #.',
        f"{FAKE_HEX_DIGEST} password:x.{FAKE_HEX_DIGEST}.y end": "# password:# end",
        f"é {FAKE_HEX_DIGEST}" * 2000: "é #" * 2000,
        "nothing to hide": "nothing to hide",
        "": "",
        None: None,
    }
    documents_df = with_conflicting_columns(
        make_texts_df(spark, [(None, text) for text in cases] * 2)
    )
    redacted_df = redact_secrets(documents_df, model, marker="#")
    assert (
        redacted_df.columns
        == documents_df.columns
        == find_secrets(documents_df, model).columns
    )
    assert_rows_equal(
        redacted_df.select("text"), [(text,) for text in cases.values()] * 2
    )


def test_training_and_scanning_handle_empty_input(spark):
    empty_df = make_texts_df(spark, [])
    assert (
        find_secrets(
            empty_df, train_secret_model(generate_training_tokens(empty_df))
        ).count()
        == 0
    )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = [
        ("😀 Password = 'hunter22'", (1, 0, 0), "assign:2:22"),
        (f'token = "{FAKE_HEX_DIGEST}"', (1, 0, 1), "assign:0:49,hex:9:49"),
        (
            f"{FAKE_HEX_DIGEST}apikey:AKIAABCDEFGHIJKL",
            (1, 1, 1),
            "hex:0:41,assign:40:63,access:47:63",
        ),
        ("password = hunter2", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    documents = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    add_file(tmp_path / "documents.parquet", documents, "doc_id bigint, text string")
    result_rows = records(queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id"))
    for row, (_, counts, spans) in zip(result_rows, cases, strict=True):
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == counts
        assert (
            ",".join(
                span
                for span in row["spans"].split(",")
                if not span.startswith("markov")
            )
            == spans
        )
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_fixture_document_span_digests_match_python_regex(spark):
    texts = {row["doc_id"]: row["text"] for row in load_fixture_rows("documents")}
    result_rows = records(queries.secret_spans(spark, data_dir("sf0.01")))
    assert sorted(row["doc_id"] for row in result_rows) == sorted(texts)
    for row in result_rows:
        text = texts[row["doc_id"]]
        spans = [
            ":".join(map(str, span))
            for span in _find_pattern_spans(text, whole_matches=True)
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind, *_ in RULES
        )
        assert bool(row["spans"]) == bool(spans)
