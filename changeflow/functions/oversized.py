"""Preprocess well-formed JSON that Spark's parser would otherwise reject or parse with precision loss.

- Numbers that fit neither a decimal nor a double become strings prefixed with `NUMBER_MARK`.
- Strings over the parser's length limit become arrays of chunks delimited by `CHUNK_MARK`.
- Field names over the length limit are replaced by their hash, and content nested deeper than `_MAX_DEPTH`
  is dropped. Neither can map to a table column.

The markers start with a Unicode noncharacter, which is reserved for internal use.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    format_string,
    get,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    when,
)

NUMBER_MARK = "\ufdd0number:"
CHUNK_MARK = "\ufdd0chunk"

# Just under the limits of Spark's JSON parser.
_MAX_DEPTH = 900
_MAX_DIGITS = 900
_MAX_NAME = 24_000
_MAX_STRING = 9_000_000

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_TOKEN_PATTERN = rf"(?s)(?:{_STRING_PATTERN}|[-+.\w]++)(?:[ \t\r\n]*+:)?|."
_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_HIGH_PRECISION_PATTERN = r"[0-9](?:[eE][+-]?[0-9]{3}|[0-9.]{15}(?:[eE]|[0-9.]{23}))"
# Cheap prefilter matching a superset of the above: a number at a value position with an exponent or over 37 characters.
_HIGH_PRECISION_PREFILTER_PATTERN = r"[:,\[ \t\r\n]-?+[0-9][0-9.]{0,36}+[0-9.eE]"
_CHUNK_PATTERN = r"(?:[^\\]|\\u[dD][89abAB]..\\u....|\\u....|\\.){1,1000000}+"


def may_be_oversized(payload: Column) -> Column:
    """Check whether a payload may need rewriting. Allows false positives but no false negatives."""
    size = octet_length(payload)
    may_exceed_depth = (size > 2 * _MAX_DEPTH) & (
        regexp_count(payload, lit(r"[\[{]")) > _MAX_DEPTH
    )
    return (
        (size > _MAX_NAME)
        | may_exceed_depth
        | concat(lit(" "), payload).rlike(_HIGH_PRECISION_PREFILTER_PATTERN)
    )


def rewrite_oversized_payload(payload: Column, exact_numbers: bool) -> Column:
    """Rewrite the oversized parts of a payload. Other payloads are returned unchanged.

    Unless `exact_numbers` is set, payloads too short to be rejected are not scanned, so their numbers may be rounded.
    """
    tokens = transform(
        regexp_extract_all(payload, lit(_TOKEN_PATTERN), 0), _rewrite_token
    )
    rewritten = when(
        _compute_nesting_depth(tokens) > _MAX_DEPTH, _limit_nesting_depth(tokens)
    ).otherwise(array_join(tokens, ""))
    should_scan = lit(exact_numbers) | (octet_length(payload) > _MAX_DIGITS)
    return when(should_scan & may_be_oversized(payload), rewritten).otherwise(payload)


def extract_exact_number_text(payload: Column, path: Column, rounded: Column) -> Column:
    """Recover the original text of the number at a JSON path, falling back to `rounded`, the parsed double's text."""
    quoted_payload = regexp_replace(
        payload, r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)', '"$1$2"'
    )
    candidates = array(call_function("get_json_object", quoted_payload, path))

    def was_rounded(text: Column) -> Column:
        return text.rlike(_HIGH_PRECISION_PATTERN) & (
            text.try_cast("double") == rounded.try_cast("double")
        )

    # The lambda also excludes this projection from whole-stage codegen, whose method would be too large to compile.
    return coalesce(get(F.filter(candidates, was_rounded), 0), rounded)


def restore_json_text(value: Column) -> Column:
    """Serialize a parsed value to JSON, restoring oversized numbers and strings to their original form."""
    number_pattern = f'"{NUMBER_MARK}([^"]*)"'
    chunk_marker = f'"{CHUNK_MARK}"'
    return regexp_replace(
        to_json(value),
        rf'{number_pattern}|\[{chunk_marker},|",{chunk_marker},"|,{chunk_marker}\]',
        "$1",
    )


def _rewrite_token(token: Column) -> Column:
    is_string = token.startswith('"')
    length = F.length(token)
    chunk_marker = f'"{CHUNK_MARK}"'
    chunks = regexp_extract_all(substring(token, 2, length - 2), lit(_CHUNK_PATTERN), 0)
    chunked = concat(
        lit(f'[{chunk_marker},"'),
        array_join(chunks, f'",{chunk_marker},"'),
        lit(f'",{chunk_marker}]'),
    )
    return (
        when(
            token.rlike(_NUMBER_PATTERN) & token.rlike(_HIGH_PRECISION_PATTERN),
            concat(lit(f'"{NUMBER_MARK}'), token, lit('"')),
        )
        .when(
            is_string & token.endswith(":") & (length > _MAX_NAME),
            format_string('"%s":', sha2(token, 256)),
        )
        .when(is_string & (length > _MAX_STRING), chunked)
        .otherwise(token)
    )


def _depth_delta(token: Column) -> Column:
    return when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)


def _compute_nesting_depth(tokens: Column) -> Column:
    """Return the first nesting depth that exceeds `_MAX_DEPTH`, or the final depth if none does."""
    return aggregate(
        tokens,
        lit(0),
        lambda depth, token: depth
        + (depth <= _MAX_DEPTH).cast("int") * _depth_delta(token),
    )


def _limit_nesting_depth(tokens: Column) -> Column:
    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + _depth_delta(token)
        text = acc["text"]
        updated_text = when(
            least(depth, acc["depth"]) < _MAX_DEPTH, concat(text, token)
        ).otherwise(text)
        return struct(depth.alias("depth"), updated_text.alias("text"))

    initial_value = struct(lit(0), lit("")).cast("struct<depth: int, text: string>")
    return aggregate(tokens, initial_value, append_token)["text"]
