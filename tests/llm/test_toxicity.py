"""Tests for toxicity scoring. Toxic terms are made-up words injected into synthetic text."""

import math
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from changeflow.llm import queries, recipe
from changeflow.llm.sentences import split_sentences
from changeflow.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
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

LABELS_SCHEMA = "doc_id bigint, toxic int"


def _make_example(doc_id):
    """Return a document's text and its toxic sentence, or None for the sentence if the text is clean."""
    prefix = generate_text(8 * (1 + doc_id % 9), doc_id)
    suffix = generate_text(40, 10_000 + doc_id)
    if doc_id % 4:
        return f"{prefix}\n{suffix}", None
    toxic_term = random.Random(doc_id).choice(
        ["zorgwax", "GRUMPFH", f"vexq{generate_words(1, doc_id)[0]}"]
    )
    sentence = " ".join([*generate_words(3, 20_000 + doc_id), toxic_term]) + "!"
    return f"{prefix} {sentence} {suffix}", sentence


@pytest.fixture(scope="module")
def corpus(spark):
    return make_texts_df(
        spark, [(doc_id, _make_example(doc_id)[0]) for doc_id in range(600)]
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    # Include a few incorrect, null and duplicate labels.
    labels = [(i, int(i % 4 == 0 or i % 97 == 0)) for i in range(400)] + [
        (None, 1),
        (401, None),
        (4, 0),
        (9999, 1),
    ]
    return train_toxicity_model(
        with_conflicting_columns(corpus), make_df(spark, labels, LABELS_SCHEMA)
    )


@settings(deadline=None)
@for_all(st.lists(st.none() | st.text("aZé😀 .!\n,", max_size=25), max_size=5))
def test_split_sentences_preserves_all_tokens_in_order(texts):
    sentences = split_sentences(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = sentences.vocabulary.take(sentences.token_word).to_pylist()
    for i, (text_idx, start, end) in enumerate(
        zip(sentences.text, sentences.start, sentences.end)
    ):
        sentence_tokens = [
            token
            for token, sentence_idx in zip(tokens, sentences.token_sentence)
            if sentence_idx == i and token
        ]
        assert sentence_tokens == re.findall(
            "[azé😀]+", texts[text_idx][start:end].lower()
        )
    assert [*filter(None, tokens)] == re.findall(
        "[azé😀]+", " ".join(filter(None, texts)).lower()
    )


def test_model_trained_on_document_labels_finds_toxic_sentences_in_unseen_text(
    corpus, model
):
    for row in records(
        score_toxicity(corpus.where("doc_id >= 400"), model, min_sentence_score=0.5)
    ):
        text, sentence = _make_example(row["doc_id"])
        assert [
            text[span["start"] : span["end"]] for span in row["toxic_sentences"]
        ] == [sentence] * bool(sentence)
        assert (row["score"] >= 0.5) == bool(sentence)


def test_learns_toxic_term_that_only_cooccurs_with_another(spark):
    def make_text(doc_id):
        toxic_terms = ["zorgwax"] * (doc_id % 4 == 0) + ["grumpfh"] * (doc_id % 8 == 0)
        return " ".join(
            [
                generate_text(40, doc_id),
                *(
                    f"{generate_words(1, 30_000 + doc_id)[0]} {term}!"
                    for term in toxic_terms
                ),
            ]
        )

    labels_df = make_df(
        spark, [(i, int(i % 4 == 0)) for i in range(200)], LABELS_SCHEMA
    )
    trained_model = train_toxicity_model(
        make_texts_df(spark, [(i, make_text(i)) for i in range(200)]), labels_df
    )
    scores = (
        trained_model.assess(
            pa.array(["So zorgwax", "So grumpfh", make_text(201)]), 0.5
        )
        .field("score")
        .to_pylist()
    )
    assert [score >= 0.5 for score in scores] == [True, True, False]


def test_document_score_is_noisy_or_of_sentence_scores(model):
    (result,) = model.assess(pa.array(["Zorgwax. Fine.\nSo grumpfh"]), 0.0).to_pylist()
    non_toxic_prob = math.prod(1 - span["score"] for span in result["toxic_sentences"])
    assert len(result["toxic_sentences"]) == 2
    assert 1 - result["score"] == pytest.approx((1 - model.base_rate) * non_toxic_prob)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "?!"),
        (3, "Nothing wrong here. " * 100_000),
    ]
    documents_df = with_conflicting_columns(
        make_texts_df(spark, [*clean_rows, (4, clean_rows[-1][1] + "You zorgwax")])
    )
    scored_df = score_toxicity(documents_df, model)
    assert scored_df.columns == [*documents_df.columns, "toxic_sentences"]
    assert sorted(score for (score,) in collect_rows(scored_df.select("score")))[
        :5
    ] == pytest.approx([model.base_rate] * 5)
    assert_rows_equal(
        drop_toxic(documents_df, model),
        with_conflicting_columns(make_texts_df(spark, clean_rows)),
    )
    assert score_toxicity(make_texts_df(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 0), (2, 1)]])
def test_insufficient_labels_produce_model_without_features(spark, corpus, labels):
    empty_model = train_toxicity_model(corpus, make_df(spark, labels, LABELS_SCHEMA))
    assert not empty_model.weights
    assert drop_toxic(corpus, empty_model).count() == 600


def test_training_respects_max_characters(spark, corpus):
    labels_df = make_df(
        spark, [(i, int(i % 4 == 0)) for i in range(600)], LABELS_SCHEMA
    )
    assert not train_toxicity_model(
        corpus, labels_df, TrainingConfig(max_characters=1000)
    ).weights


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    splits = collect_rows(corpus.select("doc_id", recipe.held_out()))
    for name, flip in (("true", 0), ("flipped", 1)):
        labels = [
            (doc_id, (doc_id % 4 == 0) ^ (flip * is_held_out))
            for doc_id, is_held_out in splits
        ]
        add_file(tmp_path / name / "labels.parquet", labels, LABELS_SCHEMA)
    assert recipe.build_toxicity_model(
        corpus, f"{tmp_path}/true"
    ) == recipe.build_toxicity_model(corpus, f"{tmp_path}/flipped")


def test_held_out_precision_and_recall_on_fixture_labels(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in load_fixture_rows("labels", "sf0.1")
    }
    scored_rows = records(queries.toxicity_scores(spark, data_dir("sf0.1")))
    pairs = [
        (row["predicted"], labels[row["doc_id"]])
        for row in scored_rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + pairs.count((0, 1))) >= 0.85
