"""License detection by matching digests of canonicalized text, entirely in Spark SQL.

Texts that differ only in case, punctuation, layout, list numbers, copyright statements, the holder
named in a no-endorsement clause or the spelling of a few words share one canonical form. Its digest is
the join key into a license catalogue. Only complete texts match, so a license with a changed or added
clause is never mistaken for the original.
"""

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from changeflow.llm.license_digests import LONG_LICENSES
from changeflow.llm.support.expressions import bind, nested_literal
from changeflow.llm.support.frames import broadcast_if_small, repartition_if_small
from changeflow.storage import materialize

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names used in one-line notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache License 2.0",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": ["a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "a Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "a Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "a Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "Unlicense": ["the Unlicense"],
}
# A notice consists of a subject, a verb, a preposition and a license name.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
_NOTICE_PREPOSITIONS = ("under", "under the terms of")

# Spelling variants and their canonical forms, matched as word prefixes.
_SPELLING_VARIANTS = {
    "acknowledgment": "acknowledgement",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgment": "judgement",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
}

_DECORATION_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_PATTERN = r"(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *+\d{4})[^\n]*?(?=all rights reserved|$)"
_LIST_NUMBER_PATTERN = r"\(?[1-9a-h][.)](?= )"
_LINE_PREFIX_PATTERN = (
    rf"(?md)^{_DECORATION_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})"
)
_NAMED_HOLDER_PATTERN = r"\bneither\W+the\W+names?\W+of\W[^;]{1,100}?\Wnor\W+the\W+names(?=\W+of\W+its\W+contributors)"
_GENERIC_HOLDER_CLAUSE = "neither the name of the copyright holder nor the names"
# In canonical lines, matches a short license title and the "all rights reserved" that ends a copyright statement.
_HEADING_PATTERN = (
    r"\A\n*+(?:[^\n]{0,40}license[^\n]{0,20}\n++)?(?:allrightsreserved\n++)?"
)


def load_license_catalogue(
    spark: SparkSession, folder: str | Path = Path(__file__).parent / "license_texts"
) -> DataFrame:
    """Load a (`license`, `digest`) catalogue of long licenses, one-line notices and each `LICENSE-ID.txt` in `folder`."""
    entries = [
        (path.stem, path.read_text(encoding="utf-8"))
        for path in sorted(Path(folder).glob("*.txt"))
    ]
    entries += [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    entries += [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_NAMES
    ]
    names = [
        (spdx_id, name)
        for spdx_id, aliases in _LICENSE_NAMES.items()
        for name in (spdx_id, *aliases)
    ]
    prefixes = [
        f"{subject} {verb} {preposition} "
        for subject in _NOTICE_SUBJECTS
        for verb in _NOTICE_VERBS
        for preposition in _NOTICE_PREPOSITIONS
    ]

    def to_dataframe(pairs: list[tuple[str, str]]) -> DataFrame:
        pairs_df = spark.range(0, 1, 1, 1).select(
            explode(nested_literal(pairs, "array<array<string>>")).alias("pair")
        )
        return pairs_df.selectExpr("pair[0] AS license", "pair[1] AS text")

    notices = transform(
        nested_literal(prefixes, "array<string>"), lambda prefix: concat(prefix, "text")
    )
    texts = to_dataframe(entries).union(
        to_dataframe(names).select("license", explode(notices))
    )
    digests = [
        (spdx_id, digest)
        for spdx_id, variants in LONG_LICENSES.items()
        for digest in variants
    ]
    return texts.select("license", text_digest(col("text")).alias("digest")).union(
        to_dataframe(digests)
    )


def scan_licenses(
    documents: DataFrame,
    catalogue: DataFrame | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match each document, and each of its paragraphs and lines, against complete texts in the catalogue.

    The catalogue has a `license` column and either `digest` (a `text_digest`) or `text`.
    The result has `id_col`, the `digest` of the full canonical text, `matches` as a sorted list of
    (`license`, `scope`), and the best match as `license`. Matches are ranked by license grants before
    "all rights reserved", then by widest scope, then by name. A title above a full license is ignored.

    Null texts are treated as empty and match nothing. Rows are deduplicated by id and canonical text,
    with null treated as a regular id. Other columns are ignored. Catalogue entries with the same
    canonical text resolve to the first license by name, and entries with a null are dropped.
    """
    catalogue = (
        load_license_catalogue(documents.sparkSession)
        if catalogue is None
        else catalogue
    )
    join_key = (
        col("digest") if "digest" in catalogue.columns else text_digest(col("text"))
    )
    entries = (
        catalogue.select("license", join_key.alias("key"))
        .dropna()
        .where(col("key") != sha2(lit(""), 256))
    )
    license_lookup = entries.groupBy("key").agg(F.min("license").alias("license"))

    texts = repartition_if_small(
        documents.select(
            col(id_col).alias("id"), coalesce(text_col, lit("")).alias("text")
        )
    )
    # Exploding a single-element array makes Spark compute the digests once per document, not once per unit.
    digests = texts.select(
        "id",
        inline(transform(array(canonicalize_lines(col("text"))), _compute_digests)),
    )
    units = digests.select("id", "digest", inline("units"))
    joined = units.join(broadcast_if_small(materialize(license_lookup)), "key", "left")

    sort_key = struct(
        (col("license") == ALL_RIGHTS_RESERVED).alias("reserves"),
        "narrowness",
        "license",
    )
    by_document = joined.where("license IS NOT NULL OR narrowness = 0").groupBy(
        "id", "digest"
    )
    ranked = by_document.agg(
        sort_array(collect_set(when(isnotnull("license"), sort_key))).alias("found")
    )
    scopes = lit(["document", "paragraph", "line"])
    matches = transform(
        "found",
        lambda match: struct(
            match["license"].alias("license"),
            scopes[match["narrowness"]].alias("scope"),
        ),
    )
    return ranked.select(
        col("id").alias(id_col),
        "digest",
        get("found", 0)["license"].alias("license"),
        sort_array(matches).alias("matches"),
    )


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the canonicalized text as lowercase hex, or null for a null text."""
    return sha2(_joined(canonicalize_lines(text)), 256)


def canonicalize_lines(text: Column) -> Column:
    """Canonicalize a text to lowercase letters and digits only, preserving line breaks."""

    def normalize_spelling(lowercased: Column) -> Column:
        normalized = reduce(
            lambda acc, rule: regexp_replace(acc, *rule),
            _build_spelling_patterns(),
            lowercased,
        )
        has_variant = reduce(
            Column.__or__,
            (
                lowercased.contains(variant.split()[-1])
                for variant in _SPELLING_VARIANTS
            ),
        )
        return when(has_variant, normalized).otherwise(lowercased)

    def normalize_holder(lowercased: Column) -> Column:
        return when(
            lowercased.contains("endorse"),
            regexp_replace(lowercased, _NAMED_HOLDER_PATTERN, _GENERIC_HOLDER_CLAUSE),
        ).otherwise(lowercased)

    body = replace(
        regexp_replace(lower(text), _LINE_PREFIX_PATTERN, ""), lit(" & "), lit(" and ")
    )
    return regexp_replace(
        bind(bind(body, normalize_spelling), normalize_holder), r"[^\p{L}\p{N}\n]+", ""
    )


def _build_spelling_patterns() -> list[tuple[str, str]]:
    return [
        (r"\b" + variant.replace(" ", r"\W+"), canonical)
        for variant, canonical in _SPELLING_VARIANTS.items()
    ]


def _compute_digests(lines: Column) -> Column:
    """Return a struct of the full canonical text's `digest` and its lookup `units`, each (`narrowness`, `key`)."""

    def hash_units(scope_index: int, texts: Column) -> Column:
        return transform(
            texts,
            lambda text: struct(
                lit(scope_index).alias("narrowness"), sha2(text, 256).alias("key")
            ),
        )

    def build_digest_struct(full_text: Column) -> Column:
        document_variants = array_distinct(
            array(full_text, _joined(regexp_replace(lines, _HEADING_PATTERN, "")))
        )
        paragraphs = when(
            lines.contains("\n\n"), transform(split(lines, "\n\n"), _joined)
        ).otherwise(array())
        segments = (
            array_except(texts, array(lit(""), full_text))
            for texts in (paragraphs, split(lines, "\n"))
        )
        all_units = concat(
            *(
                hash_units(scope_index, texts)
                for scope_index, texts in enumerate([document_variants, *segments])
            )
        )
        return struct(sha2(full_text, 256).alias("digest"), all_units.alias("units"))

    return bind(_joined(lines), build_digest_struct)


def _joined(lines: Column) -> Column:
    return replace(lines, lit("\n"), lit(""))
