"""Secret detection and redaction in Spark SQL, using regexes and two character-level Markov models.

Regexes detect secrets with a known format. Other long tokens are classified by the log-likelihood
ratio of two Markov chains: one for random strings and one for ordinary words and identifiers.
Scanning is a plain projection and needs no shuffle.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    instr,
    left,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sha2,
    size,
    sort_array,
    split,
    stack,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from changeflow.llm.support.expressions import bind, nested_literal, prefix_scan
from changeflow.llm.support.frames import repartition_if_small


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. `group` captures the secret, which must end the match and meet `min_length`."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
CANDIDATE_PATTERN = SecretPattern(
    "markov", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}"
)

# Character classes for the Markov chains. The space represents the start of a token and any unlisted character.
_CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/",
    "_",
    "-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_CLASS_BY_INDEX = [char_class for char_class in _CHAR_CLASSES for _ in char_class]
_BACKOFF_WEIGHT = 0.1

# Common words in identifiers, so the non-secret model recognizes code even when trained on prose.
_CODE_WORDS = """
    abstract access account adapter address application array async attribute backup buffer builder cache callback
    channel check client column config connection context controller count create customer data default delete
    document element encoding error event exception execute factory field file filter format function get global
    group handler header image index input instance international item java json key layout length library list
    load local lock manager mapping max message method model module name network node null number object offset
    option output package parse path payment policy process project property provider public query queue read
    record remove request resource response result schema search server service session set size source state
    status stream string submit system table task template test thread timeout type update user utils value
    version view width window with worker write zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (secret vs. non-secret) for every character transition.

    A token is a secret if its ratio is at least `min_total` nats in total and `min_per_character` on average.
    """

    ratios: tuple[float, ...]
    min_total: float = 8.0
    min_per_character: float = 0.4

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio (secret vs. non-secret) in nats."""
        return bind(
            nested_literal(self.ratios, "array<double>"),
            lambda ratios: aggregate(
                _encode_transitions(token),
                lit(0.0),
                lambda acc, transition: acc + ratios[transition],
            ),
        )

    def is_secret(self, token: Column) -> Column:
        """Return whether the token meets both the total and per-character thresholds."""
        threshold = greatest(
            lit(self.min_total), F.length(token) * self.min_per_character
        )
        return self.log_likelihood_ratio(token) >= threshold


def train_secret_model(
    samples: DataFrame, *, token_col: str = "token", label_col: str = "is_secret"
) -> SecretModel:
    """Fit both Markov chains to labelled tokens. Only the transition counts (under 9,000 rows) are collected.

    Rows with a null token or label are ignored. If either label has no samples, the model detects nothing.
    """
    transitions = samples.select(
        col(label_col).cast("boolean").alias("label"),
        explode(_encode_transitions(col(token_col))).alias("step"),
    )
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for label, transition, count in (
        transitions.dropna().groupBy("label", "step").count().collect()
    ):
        counts[label][divmod(transition, len(_ALPHABET))] = count
    if not all(counts.values()):
        return SecretModel((0.0,) * len(_ALPHABET) ** 2)
    probabilities = zip(
        _fit_markov_chain(counts[True]), _fit_markov_chain(counts[False])
    )
    return SecretModel(
        tuple(
            round(math.log(secret_prob / non_secret_prob), 3)
            for secret_prob, non_secret_prob in probabilities
        )
    )


def generate_training_tokens(
    documents: DataFrame,
    *,
    max_documents: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Generate synthetic training samples (`token`, `is_secret`) from an unlabelled corpus.

    Documents are sampled by taking the `max_documents` ids with the smallest hashes. Negative samples are
    their distinct words, both alone and combined into identifiers in common naming styles. Positive
    samples are hashes of the same words, in encodings typical of keys.
    """
    hashed_docs = documents.select(
        xxhash64(id_col).alias("draw"), col(text_col).alias("text")
    )
    sampled_hashes = hashed_docs.select("draw").orderBy("draw").limit(max_documents)
    texts = hashed_docs.join(broadcast(sampled_hashes), "draw", "semi")
    words = texts.select(
        explode(regexp_extract_all("text", lit("[A-Za-z]{2,40}"), 0)).alias("word")
    ).distinct()
    words = words.repartition(
        documents.sparkSession.sparkContext.defaultParallelism, "word"
    )

    def choose_by_hash(salt: int, options: Column) -> Column:
        return get(options, pmod(F.hash("word", lit(salt)), size(options)))

    word, digest = col("word"), sha2("word", 256)
    first_word, second_word = (
        choose_by_hash(salt, nested_literal(_CODE_WORDS, "array<string>"))
        for salt in (1, 2)
    )
    number = pmod(xxhash64("word"), lit(10**18)).cast("string")
    identifiers = array(
        concat(first_word, initcap(second_word), initcap(word)),
        concat(initcap(first_word), initcap(second_word), left(number, lit(2))),
        concat(first_word, second_word),
        concat_ws("_", first_word, word, second_word, left(number, lit(4))),
        concat_ws("-", left(number, lit(4)), right(number, lit(2)), first_word, word),
        concat_ws("/", first_word, second_word, word),
        upper(concat_ws("_", first_word, second_word)),
        upper(word),
        number,
    )
    base64 = left(F.base64(unhex(digest)), lit(16))
    alphanumeric = translate(base64, "+/", "")
    keys = array(
        left(digest, lit(16)),
        upper(left(digest, lit(16))),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    )
    samples = stack(
        lit(3),
        word,
        lit(False),
        choose_by_hash(3, identifiers),
        lit(False),
        choose_by_hash(4, keys),
        lit(True),
    )
    return words.select(samples.alias("token", "is_secret"))


def find_secrets(
    documents: DataFrame,
    model: SecretModel,
    *,
    text_col: str = "text",
    whole_matches: bool = False
) -> DataFrame:
    """Add a `secrets` column of spans (`kind`, `start`, `end`). Offsets are in code points, with `end` exclusive.

    Spans are sorted by start, then by kind in `SECRET_PATTERNS` order, with model detections last. Spans of
    different kinds may overlap. Null and empty texts have no spans. Each row is scanned in full and independently,
    so duplicates and nulls in other columns are preserved. An existing `secrets` column is replaced.

    By default a span covers only the secret. With `whole_matches` it covers the full regex match, so an
    assignment's span starts at the key name. The same secrets are found either way.
    """
    spans = _find_secret_spans(coalesce(text_col, lit("")), model, whole_matches)
    return repartition_if_small(documents).withColumn("secrets", spans)


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    *,
    marker: str = "[REDACTED]",
    text_col: str = "text"
) -> DataFrame:
    """Replace each secret in the text with `marker`, merging adjacent or overlapping spans.

    All rows and other columns are preserved, and null text stays null.
    """
    text = col(text_col)
    redacted = bind(
        _find_secret_spans(coalesce(text, lit("")), model),
        lambda spans: when(
            size(spans) > 0, _redact_spans(text, spans, marker)
        ).otherwise(text),
    )
    return repartition_if_small(documents).withColumn(text_col, redacted)


def _find_secret_spans(
    text: Column, model: SecretModel, whole_matches: bool = False
) -> Column:
    scans = [
        _scan_pattern(text, pattern, lambda _: lit(True), whole_matches)
        for pattern in SECRET_PATTERNS
    ]
    scans.append(_scan_pattern(text, CANDIDATE_PATTERN, model.is_secret))

    def scan_to_spans(scan: Column, rank: Column) -> Column:
        def build_span(end: Column, length: Column) -> Column:
            return when(
                length.isNotNull(),
                _named_struct(
                    start=end - length, rank=rank, kind=scan["kind"], end=end
                ),
            )

        spans = zip_with(
            prefix_scan(scan["strides"], operator.add), scan["lengths"], build_span
        )
        return when(scan.isNotNull(), array_compact(spans)).otherwise(array())

    sorted_spans = sort_array(flatten(transform(array(*scans), scan_to_spans)))
    return transform(
        sorted_spans,
        lambda span: _named_struct(
            kind=span["kind"], start=span["start"], end=span["end"]
        ),
    )


def _scan_pattern(
    text: Column,
    pattern: SecretPattern,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return the `lengths` of a pattern's accepted secrets and the `strides` between consecutive match ends.

    The result is null if no match is accepted, so offsets are only computed for the few texts that need them.
    """

    def get_accepted_length(match: Column) -> Column:
        secret = (
            regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        is_accepted = (F.length(secret) >= pattern.min_length) & predicate(secret)
        return when(is_accepted, F.length(match if whole_matches else secret))

    def measure_matches(matches: Column) -> Column:
        lengths = transform(matches, get_accepted_length)
        gaps = F.slice(split(text, pattern.regex), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        scan = _named_struct(kind=lit(pattern.kind), lengths=lengths, strides=strides)
        return when(array_max(lengths).isNotNull(), scan)

    return bind(regexp_extract_all(text, lit(pattern.regex), 0), measure_matches)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    def build_redacted_text(utf32_bytes: Column, running_max_ends: Column) -> Column:
        # UTF-32 is fixed-width, so seeking to an offset needs no scan. Prepending a BOM preserves a leading U+FEFF.
        def slice_text(start: Column, end: Column) -> Column:
            segment = substr(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit("\ufeff".encode("utf-32-be")), segment), "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(running_max_ends, index - 1), lit(0))
            needs_marker = (index == 0) | (span["start"] > previous_end)
            return when(
                needs_marker,
                concat(slice_text(previous_end, span["start"]), lit(marker)),
            )

        return concat(
            array_join(transform(spans, redact_span), ""),
            slice_text(element_at(running_max_ends, -1), F.length(text)),
        )

    return bind(
        prefix_scan(spans["end"], greatest),
        lambda max_ends: bind(
            encode(make_valid_utf8(text), "UTF-32"),
            lambda utf32_bytes: build_redacted_text(utf32_bytes, max_ends),
        ),
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each character transition in a token as previous * alphabet size + current."""
    characters = regexp_extract_all(token, lit("[^=]"), 0)
    codes = transform(
        characters, lambda character: instr(lit(_ALPHABET[1:]), character)
    )

    def to_transitions(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, index: coalesce(get(codes, index - 1), lit(0)) * len(_ALPHABET)
            + code,
        )

    return bind(codes, to_transitions)


def _fit_markov_chain(counts: Mapping[tuple[int, int], int]) -> list[float]:
    """Return transition probabilities in row-major order, with backoff to a chain over character classes.

    Backoff keeps an unseen letter pair far more likely in the non-secret model than a letter after a digit.
    """
    char_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (previous, current), count in counts.items():
        char_totals[previous] += count
        class_totals[_CHAR_CLASS_BY_INDEX[previous]] += count
        class_transitions[
            _CHAR_CLASS_BY_INDEX[previous], _CHAR_CLASS_BY_INDEX[current]
        ] += count

    def estimate_probability(previous: int, current: int) -> float:
        source = _CHAR_CLASS_BY_INDEX[previous]
        target = _CHAR_CLASS_BY_INDEX[current]
        class_prob = (
            (class_transitions[source, target] + 1)
            / (class_totals[source] + len(_CHAR_CLASSES))
            / len(target)
        )
        backoff_prob = (1 - _BACKOFF_WEIGHT) * class_prob + _BACKOFF_WEIGHT / len(
            _ALPHABET
        )
        smoothed_prob = (
            counts.get((previous, current), 0) + len(_ALPHABET) * backoff_prob
        ) / (char_totals[previous] + len(_ALPHABET))
        return (1 - _BACKOFF_WEIGHT) * smoothed_prob + _BACKOFF_WEIGHT * backoff_prob

    return [
        estimate_probability(previous, current)
        for previous in range(len(_ALPHABET))
        for current in range(len(_ALPHABET))
    ]
