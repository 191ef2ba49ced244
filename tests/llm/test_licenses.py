"""Tests for license detection. All copyright holders are fictional."""

import hashlib
import textwrap
from pathlib import Path

import pytest

from changeflow.llm import licenses, queries
from changeflow.llm.license_digests import LONG_LICENSES
from changeflow.llm.licenses import ALL_RIGHTS_RESERVED, scan_licenses
from tests.llm.corpus import (
    load_fixture_rows,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, make_df

LICENSE_TEXTS = {
    path.stem: path.read_text()
    for path in (Path(licenses.__file__).parent / "license_texts").iterdir()
}
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def _assert_licenses(spark, cases):
    result_df = scan_licenses(
        make_texts_df(spark, enumerate(text for text, _ in cases))
    )
    assert_rows_equal(
        result_df.select("doc_id", "license"),
        list(enumerate(expected for _, expected in cases)),
    )


def test_detects_licenses_regardless_of_formatting_case_and_spelling(spark):
    def generate_variants(text):
        yield text.upper().replace('"', "“").replace("\n", "\r\n")
        yield text.replace("icense", "icence").replace("https:", "http:").replace(
            "COPYRIGHT HOLDER", "COPYRIGHT OWNER"
        )
        yield text.replace("\n1. ", "\n * ").replace("\n2. ", "\n(b) ").replace(
            " and ", " & "
        )
        yield f"The Licence\n\nCopyright (c) 2021 Ada Example\n© 2022 Others. All rights reserved.\n\n{text}"
        for width in (30, 55, 79):
            wrapped = "\n\n".join(
                textwrap.fill(paragraph, width) for paragraph in text.split("\n\n")
            )
            yield textwrap.indent(f"Copyright 1999-2004 Example Ltd.\n{wrapped}", " * ")

    _assert_licenses(
        spark,
        [
            (variant, name)
            for name, text in LICENSE_TEXTS.items()
            for variant in generate_variants(text)
        ],
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="the system holds no copies of the published licences",
)
def test_stored_digests_match_published_license_texts(spark):
    def load_variants(name):
        (path,) = {
            SYSTEM_LICENSES_DIR / name,
            SYSTEM_LICENSES_DIR / name.removesuffix(".0"),
        } & set(SYSTEM_LICENSES_DIR.iterdir())
        terms, end_marker, appendix = path.read_text().partition(
            "END OF TERMS AND CONDITIONS"
        )
        return {terms + end_marker + appendix, terms + end_marker, terms}

    _assert_licenses(
        spark, [(text, name) for name in LONG_LICENSES for text in load_variants(name)]
    )


def test_no_endorsement_clause_may_name_copyright_holder(spark):
    holders = ["Ada Example", "Example, Inc.\n    (the Project)"]
    variants = [
        LICENSE_TEXTS["BSD-3-Clause"].replace(
            "name of the copyright holder", f"name of {holder}"
        )
        for holder in holders
    ]
    assert LICENSE_TEXTS["BSD-3-Clause"] not in variants
    _assert_licenses(spark, [(text, "BSD-3-Clause") for text in variants])


def test_modified_terms_and_license_mentions_do_not_match(spark):
    non_matching_texts = [
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"),
        LICENSE_TEXTS["MIT"] + "\nThe Software shall not be used commercially.",
        LICENSE_TEXTS["BSD-3-Clause"][:-40],
        "Not released under the MIT License.",
        "Licensed under CC BY-NC 3.0.",
    ]
    _assert_licenses(spark, [(text, None) for text in non_matching_texts])


def test_matches_paragraphs_and_lines_and_prefers_license_over_all_rights_reserved(
    spark, as_if_huge
):
    text = (
        f"{generate_text(50, 1)}\nAll rights reserved.\n\n{LICENSE_TEXTS['MPL-2.0']}\n"
    )
    text += f"{generate_text(100_000, 2)}\nLICENCED UNDER CC-BY 4.0!!"
    matches = [
        ("CC-BY-4.0", "line"),
        (ALL_RIGHTS_RESERVED, "line"),
        ("MPL-2.0", "paragraph"),
    ]
    assert_rows_equal(
        scan_licenses(make_texts_df(spark, [(1, text)])).select("license", "matches"),
        [("MPL-2.0", matches)],
    )


def test_handles_edge_case_rows_with_custom_catalog(spark):
    entries = [
        ("B", "Do as you like."),
        ("A", "do as you like"),
        (None, "x"),
        ("C", None),
        ("D", "..."),
    ]
    catalog_df = make_df(spark, entries, "license string, text string")
    rows = [
        (1, None),
        (2, ""),
        (3, "Do as\nyou like"),
        (3, "Do as\nyou like"),
        (None, "x"),
    ]
    empty_digest, license_digest, x_digest = (
        hashlib.sha256(text).hexdigest() for text in (b"", b"doasyoulike", b"x")
    )
    expected = [
        (1, empty_digest, None, []),
        (2, empty_digest, None, []),
        (3, license_digest, "A", [("A", "document")]),
    ]
    expected.append((None, x_digest, None, []))
    assert_rows_equal(
        scan_licenses(with_conflicting_columns(make_texts_df(spark, rows)), catalog_df),
        expected,
    )
    assert scan_licenses(make_texts_df(spark, []), catalog_df.limit(0)).count() == 0


def test_flags_exactly_the_fixture_documents_with_license_notices(spark):
    def has_notice(text):
        return any(keyword in text.lower() for keyword in ("license", "rights"))

    expected = [
        (row["doc_id"], has_notice(row["text"]))
        for row in load_fixture_rows("documents")
    ]
    result_df = queries.document_licenses(spark, data_dir("sf0.01"))
    assert_rows_equal(result_df.selectExpr("doc_id", "license IS NOT NULL"), expected)
