"""Toxicity scoring with multiple-instance learning: a sentence-level model trained on document labels.

A document is toxic if any of its sentences is, so its score is the noisy-OR of its sentence scores.
Training fits the weights through that aggregation, which lets the model identify the toxic sentences.
Features are words, prefixes and suffixes, so the model generalizes to unseen inflections. Languages
written without spaces or punctuation between words must be segmented first.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    struct,
    try_divide,
    when,
    xxhash64,
)

from changeflow.llm.sentences import Sentences, split_sentences
from changeflow.llm.support.arrays import to_list_array, expand_counts, iter_text_slices
from changeflow.llm.support.frames import unpack_rows, repartition_if_small
from changeflow.llm.support.memory import limit_batch_bytes, map_texts, release_memory
from changeflow.storage import materialize, scratch_scope

_MAX_SLICE_BYTES = 4 << 20
_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
_SUFFIX_LENGTHS = (4, 6)
_BIAS = -6.0
# Cap the base rate so text with no matching features is never classified as toxic, even with few or imbalanced labels.
_MAX_BASE_RATE = 0.25
_FITTING_STEPS = 400
# The sentence-level G statistic that gives a penalty of 1, and the toxic example count at which `sparsity` fully applies.
_WEAK_EVIDENCE_THRESHOLD = 18.0
_MANY_EXAMPLES = 250
_SCORE_SCHEMA = "score double, toxic_sentences array<struct<start: bigint, end: bigint, score: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and regularization settings for training.

    Whole labeled documents are sampled in id hash order, up to `max_documents` and `max_characters`.
    Feature selection keeps the `max_features` features most strongly associated with the toxic label.
    Each must have a G statistic of at least `min_evidence` and occur in more than one document.
    `sparsity` is the L1 penalty for a well-supported feature, given enough examples. Each step masks a
    `dropout` fraction of the sentences in toxic documents, so a toxic term is learned even if it always
    co-occurs with others.
    """

    max_documents: int = 20_000
    max_characters: int = 200_000_000
    max_features: int = 4_000
    min_evidence: float = 7.9
    sparsity: float = 0.7
    dropout: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Positive feature weights (keyed by `word`, `prefix-` or `-suffix`) and the base rate for text with no matches."""

    weights: Mapping[str, float]
    base_rate: float

    def assess(self, texts: pa.Array, min_sentence_score: float) -> pa.StructArray:
        """Return the `score` and `toxic_sentences` for each text."""
        sentences = split_sentences(texts)
        sentence_ids, feature_ids = _find_feature_occurrences(
            sentences, pa.array(self.weights, pa.string())
        )
        weights = np.fromiter(self.weights.values(), float)
        hazards = _compute_hazard(
            np.bincount(sentence_ids, weights[feature_ids], len(sentences.text))
        )
        scores = 1 - (1 - self.base_rate) * np.exp(
            -np.bincount(sentences.text, hazards, len(texts))
        )

        sentence_scores = -np.expm1(-hazards)
        is_toxic = (sentence_scores >= min_sentence_score) & (hazards > 0)
        fields = [
            sentences.start[is_toxic],
            sentences.end[is_toxic],
            sentence_scores[is_toxic],
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        spans_by_doc = to_list_array(
            np.bincount(sentences.text[is_toxic], minlength=len(texts)), spans
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores), spans_by_doc], ["score", "toxic_sentences"]
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on documents labeled 1 (toxic) or 0 in `labels`, using text features only.

    Null ids and labels are ignored, an id with conflicting labels is treated as toxic, and duplicate ids
    count once. Null text is treated as empty. If either class is missing, the model has only a base rate.
    """
    valid_labels = labels.select(
        col(id_col).alias("id"), (col(label_col).cast("int") > 0).alias("toxic")
    ).dropna()
    matched_labels = valid_labels.join(
        documents.select(col(id_col).alias("id")).distinct(), "id"
    )
    deduped_labels = (
        matched_labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64("id"))
    )
    sampled_labels = deduped_labels.orderBy("draw").limit(config.max_documents)
    texts = documents.select(
        col(id_col).alias("id"), coalesce(text_col, lit("")).alias("text")
    )
    examples = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("draw", "toxic")
        .agg(F.min("text").alias("text"))
    )

    with scratch_scope(documents.sparkSession):
        examples = materialize(examples.withColumn("length", F.length("text")))
        sizes = examples.select("draw", "toxic", "length").toArrow().sort_by("draw")
        sizes = sizes.filter(
            np.cumsum(sizes["length"].to_numpy(), dtype=np.int64)
            <= config.max_characters
        )
        id_hashes = sizes["draw"].to_numpy()
        is_toxic = sizes["toxic"].to_numpy()
        if is_toxic.all() or not is_toxic.any():
            return ToxicityModel(
                {},
                min(float(is_toxic.sum() + 0.1) / (len(is_toxic) + 1), _MAX_BASE_RATE),
            )
        examples = repartition_if_small(
            examples.where(col("draw") <= int(id_hashes[-1]))
        )
        features = _select_features(
            examples, int(is_toxic.sum()), int((~is_toxic).sum()), config
        )
        bags = _build_sentence_bags(examples, features)

    sentence_features = bags["features"].combine_chunks()
    doc_indices = np.searchsorted(id_hashes, bags["draw"].to_numpy())
    toxic_fraction = np.average(is_toxic, weights=sizes["length"].to_numpy() + 1.0)
    g_statistics = _compute_g_statistics(
        sentence_features, is_toxic[doc_indices], toxic_fraction, len(features)
    )
    min_penalty = config.sparsity * min(is_toxic.sum() / _MANY_EXAMPLES, 1)
    # Penalize short affixes more, so the most specific of several equally predictive features is kept.
    affix_factors = np.array([1 + ("-" in name) / len(name) for name in features])
    penalties = affix_factors * np.maximum(
        min_penalty, (_WEAK_EVIDENCE_THRESHOLD / g_statistics.clip(min=1)) ** 2
    )
    weights, base_rate = _fit_noisy_or(
        sentence_features, doc_indices, is_toxic, penalties, config.dropout
    )
    return ToxicityModel(
        {
            name: weight
            for name, weight in zip(features, weights.tolist())
            if weight > 0
        },
        base_rate,
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    min_sentence_score: float = 0.2,
    text_col: str = "text",
) -> DataFrame:
    """Add `score` (0 to 1) and `toxic_sentences` (`start`, `end`, `score`) to every row.

    Scoring itself needs no shuffle. Offsets are in code points and end-exclusive. Null, empty and harmless
    texts get the base rate regardless of length. Each row is scored independently on its full text, so
    duplicates and nulls in other columns pass through. Existing columns with the same names are replaced.
    """
    prediction = _score_text(
        documents.sparkSession, col(text_col), model, min_sentence_score
    )
    packed_df = repartition_if_small(documents).select(
        struct("*").alias("row"), prediction.alias("assessed")
    )
    return unpack_rows(
        packed_df,
        score=col("assessed.score"),
        toxic_sentences=col("assessed.toxic_sentences"),
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the unchanged rows that `score_toxicity` would score below `threshold`."""
    prediction = _score_text(documents.sparkSession, col(text_col), model, math.inf)
    return repartition_if_small(documents).where(prediction["score"] < threshold)


def _score_text(
    spark: SparkSession, text: Column, model: ToxicityModel, min_sentence_score: float
) -> Column:
    @arrow_udf(_SCORE_SCHEMA)
    def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                model.assess(texts[row_slice], min_sentence_score)
                for row_slice in iter_text_slices(texts, _MAX_SLICE_BYTES)
            )
        release_memory()

    limit_batch_bytes(spark)
    # Mark the UDF nondeterministic so the optimizer cannot duplicate it in filters or push it below `repartition_if_small`.
    return assess.asNondeterministic()(text.cast("string"))


def _compute_hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Compute -log(1 - p) for a logistic sentence score p, minus the no-feature baseline.

    Hazards are additive under noisy-OR.
    """
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _extract_word_features(words: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (word indices, feature names) for whole words and for each prefix and suffix length."""
    lengths = pc.utf8_length(words).to_numpy()
    yield np.flatnonzero(lengths), words.filter(lengths > 0)
    for length in _PREFIX_LENGTHS:
        has_affix = lengths > length
        yield np.flatnonzero(has_affix), pc.utf8_replace_slice(
            words.filter(has_affix), length, 2**31 - 1, "-"
        )
    for length in _SUFFIX_LENGTHS:
        has_affix = lengths > length
        yield np.flatnonzero(has_affix), pc.utf8_replace_slice(
            words.filter(has_affix), 0, -length, "-"
        )


def _find_feature_occurrences(
    sentences: Sentences, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (sentence index, feature index) pairs as two parallel arrays."""
    word_ids, feature_ids = [], []
    for vocab_indices, names in _extract_word_features(sentences.vocabulary):
        matches = pc.index_in(names, features).fill_null(-1).to_numpy()
        word_ids.append(vocab_indices[matches >= 0])
        feature_ids.append(matches[matches >= 0])
    word_ids = np.concatenate(word_ids)
    feature_ids = np.concatenate(feature_ids)
    counts = np.bincount(word_ids, minlength=len(sentences.vocabulary))
    token_indices, offsets = expand_counts(counts[sentences.token_word])
    matches = feature_ids[np.argsort(word_ids)][
        (np.cumsum(counts) - counts)[sentences.token_word[token_indices]] + offsets
    ]
    stride = max(len(features), 1)
    return np.divmod(
        np.unique(sentences.token_sentence[token_indices] * stride + matches), stride
    )


def _select_features(
    examples: DataFrame, num_toxic: int, num_clean: int, config: TrainingConfig
) -> list[str]:
    """Select the top features in descending order of G statistic.

    A feature must occur in multiple toxic examples, at no less than twice its rate in clean examples.
    """

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, sentences in _iter_sentence_batches(batches):
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            token_to_doc = sentences.text[sentences.token_sentence]
            word_ids, word_doc_indices = np.divmod(
                _sorted_unique(sentences.token_word * len(batch) + token_to_doc),
                len(batch),
            )
            for vocab_indices, names in _extract_word_features(sentences.vocabulary):
                names = names.dictionary_encode()
                word_to_feature = np.full(len(sentences.vocabulary), -1)
                word_to_feature[vocab_indices] = names.indices
                pairs = _sorted_unique(
                    word_to_feature[word_ids] * len(batch) + word_doc_indices
                )
                feature_ids, doc_indices = np.divmod(pairs[pairs >= 0], len(batch))
                counts = np.bincount(
                    2 * feature_ids + is_toxic[doc_indices],
                    minlength=2 * len(names.dictionary),
                )
                yield pa.record_batch(
                    {
                        "feature": names.dictionary,
                        "clean": counts[::2],
                        "toxic": counts[1::2],
                    }
                )

    partial_counts = map_texts(
        examples,
        count_document_frequencies,
        "feature string, clean bigint, toxic bigint",
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    rate = (col("toxic") + col("clean")) / (num_toxic + num_clean)
    cells = [
        (col(label), size * rate)
        for label, size in (("toxic", num_toxic), ("clean", num_clean))
    ]
    cells += [
        (size - col(label), size * (1 - rate))
        for label, size in (("toxic", num_toxic), ("clean", num_clean))
    ]
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(
            0.0
        )
        for observed, expected in cells
    )
    is_frequent = (col("toxic") > 1) & (
        col("toxic") / num_toxic >= 2 * col("clean") / num_clean
    )
    frequent_df = counts.where(is_frequent).withColumn("evidence", g_statistic)
    significant_df = frequent_df.where(col("evidence") >= config.min_evidence).orderBy(
        desc("evidence"), "feature"
    )
    return [row.feature for row in significant_df.limit(config.max_features).collect()]


def _build_sentence_bags(examples: DataFrame, features: list[str]) -> pa.Table:
    """Collect the bounded sample's sentences that contain a feature, each with its document's id hash (`draw`)."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sentences in _iter_sentence_batches(batches):
            sentence_ids, feature_ids = _find_feature_occurrences(
                sentences, pa.array(features, pa.string())
            )
            sentence_ids, counts = np.unique(sentence_ids, return_counts=True)
            id_hashes = batch["draw"].take(sentences.text[sentence_ids])
            starts = sentences.start[sentence_ids]
            yield pa.record_batch(
                {
                    "draw": id_hashes,
                    "start": starts,
                    "features": to_list_array(counts, feature_ids),
                }
            )

    bags = map_texts(
        examples, encode, "draw bigint, start bigint, features array<bigint>"
    ).toArrow()
    return bags.sort_by([("draw", "ascending"), ("start", "ascending")])


def _compute_g_statistics(
    sentence_features: pa.ListArray,
    in_toxic_doc: np.ndarray,
    toxic_fraction: float,
    num_features: int,
) -> np.ndarray:
    """Compute each feature's sentence-level G statistic for overrepresentation in toxic documents.

    Expected counts are based on `toxic_fraction`, the toxic documents' share of all text.
    """
    sentence_ids, _ = expand_counts(sentence_features.value_lengths().to_numpy())
    observed = np.bincount(
        2 * sentence_features.flatten().to_numpy() + in_toxic_doc[sentence_ids],
        minlength=2 * num_features,
    ).reshape(-1, 2)
    expected = observed.sum(axis=1, keepdims=True) * [
        1 - toxic_fraction,
        toxic_fraction,
    ]
    return (
        2
        * (observed * np.log(observed.clip(min=1) / expected)).sum(axis=1)
        * (observed[:, 1] > expected[:, 1])
    )


def _fit_noisy_or(
    sentence_features: pa.ListArray,
    doc_indices: np.ndarray,
    is_toxic: np.ndarray,
    penalties: np.ndarray,
    dropout: float,
) -> tuple[np.ndarray, float]:
    """Maximize the noisy-OR likelihood of the labels with projected Adam and return the weights and base rate.

    The last parameter is the log of a leak hazard shared by all documents, which absorbs label noise. Hazards
    are scaled up to compensate for dropout. Clean documents are scaled too, giving them a margin below the threshold.
    """
    sentence_ids, _ = expand_counts(sentence_features.value_lengths().to_numpy())
    feature_ids = sentence_features.flatten().to_numpy()
    parameters = np.append(np.ones(len(penalties)), -3.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    rng = np.random.default_rng(0)
    keep_prob = np.where(is_toxic[doc_indices], 1 - dropout, 1.0)
    for step in range(1, _FITTING_STEPS + 1):
        dropout_mask = (rng.random(len(doc_indices)) < keep_prob) / (1 - dropout)
        weight_sums = np.bincount(
            sentence_ids, parameters[feature_ids], len(doc_indices)
        )
        leak = np.exp(parameters[-1])
        hazards = leak + np.bincount(
            doc_indices, dropout_mask * _compute_hazard(weight_sums), len(is_toxic)
        )
        doc_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        sentence_grad = (
            dropout_mask * doc_grad[doc_indices] / (1 + np.exp(-_BIAS - weight_sums))
        )
        feature_grad = (
            np.bincount(feature_ids, sentence_grad[sentence_ids], len(penalties))
            + penalties
        )
        gradient = np.append(feature_grad, leak * doc_grad.sum() - 0.5)

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / (_FITTING_STEPS + 1))
        parameters -= (
            learning_rate
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-1], min(-math.expm1(-math.exp(parameters[-1])), _MAX_BASE_RATE)


def _iter_sentence_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Sentences]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _MAX_SLICE_BYTES):
            yield batch[row_slice], split_sentences(batch["text"][row_slice])


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]
