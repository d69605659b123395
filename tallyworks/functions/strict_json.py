"""Strict parsing and validation of JSON with no guaranteed schema.

``from_json`` alone is too permissive for validation: it ignores text after the first value, and
reads ``"1"`` and ``1`` identically into a string field. ``parse_json`` preserves types but rejects
duplicate keys. Documents are therefore *marked* first: every string is prefixed with an apostrophe.
Each value can then be read into a string column, where its first character identifies its type.

The parser has two non-configurable limits: key length, and the nesting depth of a value that it
copies. Marking works around both, so no entries are lost regardless of document structure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.values import let

# By default, the parser treats long strings, long numbers and deep nesting as malformed JSON.
_UNLIMITED_SIZE_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_SIZE_OPTIONS,
}
_STRING_MARKER = "'"
_STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Keys of this many characters, and documents of this many bytes, are well within both limits.
_MAX_SAFE_LENGTH = 1000
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_KEY_PATTERN = (
    rf'("{_JSON_CHAR_PATTERN}{{{_MAX_SAFE_LENGTH}}}+){_JSON_CHAR_PATTERN}++(")(?=\s*+:)'
)
# Three levels are parsed: document, section and entry. Values inside an entry are only copied.
_MAX_PARSE_DEPTH = 3


def is_valid(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON value."""
    # The parser must reach a sentinel placed after the text: the text's own hash, which it cannot
    # contain. Only a single value allows that both as an object member and as the contents of an
    # array. The parser skips the text without copying it, so its size and depth don't matter.
    sentinel = F.md5(text)

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        start = F.lit('{"text":' + prefix)
        middle = F.lit(suffix + ',"sentinel":"')
        wrapped = F.concat(
            start, _truncate_long_keys(text), middle, sentinel, F.lit('"}')
        )
        return (
            F.from_json(wrapped, "sentinel string", _STRICT_JSON_OPTIONS)["sentinel"]
            == sentinel
        )

    return (parses_when_wrapped("", "") & parses_when_wrapped("[", "]")).eqNullSafe(
        True
    )


def mark(text: Column) -> Column:
    """Convert a document to the marked form the functions below expect; null for invalid JSON."""
    marked = F.regexp_replace(
        F.btrim(text, F.lit(" \t\r\n")),
        f'"{_STRING_CONTENT_PATTERN}"',
        f'"{_STRING_MARKER}$1"',
    )
    is_safe_length = F.octet_length(text) <= _MAX_SAFE_LENGTH
    sanitized = let(_quote_oversized_values(marked), _truncate_long_keys)
    return F.when(is_valid(text), F.when(is_safe_length, marked).otherwise(sanitized))


def _truncate_long_keys(text: Column) -> Column:
    """Truncate keys too long to be requested as field names, without affecting JSON validity."""
    # Other strings are matched too, so that a match never starts inside one.
    truncated = F.regexp_replace(
        text, f"{_LONG_KEY_PATTERN}|({_STRING_PATTERN}?)", "$1$2$3"
    )
    return F.when(F.octet_length(text) <= _MAX_SAFE_LENGTH, text).otherwise(truncated)


def _quote_oversized_values(marked: Column) -> Column:
    """Quote entry values with deep nesting or long keys, so they are copied as unparsed strings.

    These strings have no marker, so they are read back as the original array or object.
    """
    flat_pattern = rf'[^"\[\]{{}}]++|(?!{_LONG_KEY_PATTERN}){_STRING_PATTERN}'
    safe_pattern = flat_pattern
    for _ in range(_MAX_PARSE_DEPTH + 1):
        safe_pattern = rf"{flat_pattern}|[\[{{](?:{safe_pattern})*+[\]}}]"

    def track_boundaries(state: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        depth = state["depth"] + depth_delta
        position = state["at"] + 1
        is_boundary = (depth_delta != 0) & (
            F.least(state["depth"], depth) == _MAX_PARSE_DEPTH
        )
        appended = F.array_append(
            state["edges"], position + (depth_delta < 0).cast("int")
        )
        boundaries = F.when(is_boundary, appended).otherwise(state["edges"])
        return F.struct(
            depth.alias("depth"), position.alias("at"), boundaries.alias("edges")
        )

    def rewrite_tokens(tokens: Column) -> Column:
        def join_segments(state: Column) -> Column:
            def render_segment(start: Column, index: Column) -> Column:
                end = F.coalesce(F.get(state["edges"], index + 1), state["at"] + 1)
                text = F.array_join(F.slice(tokens, start, end - start), "")
                compact = F.regexp_replace(text, rf"({_STRING_PATTERN})|\s++", "$1")
                escaped = F.regexp_replace(compact, r'["\\]', r"\\$0")
                quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
                return F.when(index % 2 == 0, text).otherwise(quoted)

            return F.array_join(F.transform(state["edges"], render_segment), "")

        initial_state = F.expr(
            "struct(0 AS depth, 0 AS at, CAST(array(1) AS array<int>) AS edges)"
        )
        return F.aggregate(tokens, initial_state, track_boundaries, join_segments)

    # Each run of content within the limits is one token, so a typical document is a single token.
    return let(
        F.regexp_extract_all(
            marked, F.lit(rf"(?:{safe_pattern})++|{_STRING_PATTERN}|."), 0
        ),
        rewrite_tokens,
    )


def is_object(value: Column) -> Column:
    """Check whether a marked value is an object."""
    return _starts_with(value, "{")


def is_array(value: Column) -> Column:
    """Check whether a marked value is an array."""
    return _starts_with(value, "[")


def is_string(value: Column) -> Column:
    """Check whether a marked value is a string."""
    return _starts_with(value, _STRING_MARKER)


def is_one_of(value: Column, *allowed: str) -> Column:
    """Check whether a marked value exactly matches one of the allowed strings."""
    return value.isNotNull() & value.isin(
        [_STRING_MARKER + string for string in allowed]
    )


def extract_fields(value: Column, names: Sequence[str]) -> Column:
    """Extract marked fields into a struct; null if missing or null. The last duplicate key wins."""
    parsed = F.from_json(
        value,
        ", ".join(f"`{_STRING_MARKER}{name}` string" for name in names),
        _UNLIMITED_SIZE_OPTIONS,
    )
    return parsed.cast(f"struct<{', '.join(f'`{name}`: string' for name in names)}>")


def has_field(value: Column, name: str) -> Column:
    """Check whether an object contains the key, even if its value is null."""
    nulls_replaced = F.replace(value, F.lit("null"), F.lit("true"))
    return extract_fields(nulls_replaced, [name])[name].isNotNull()


def elements(value: Column) -> Column:
    """Return an array's marked elements, or an empty array if the value is not an array."""
    parsed = F.from_json(value, "array<string>", _UNLIMITED_SIZE_OPTIONS)
    return F.when(is_array(value), parsed).otherwise(F.array())


def as_text(value: Column) -> Column:
    """Return a string's content, or the JSON text of any other value."""
    unmarked = F.regexp_replace(
        value, f'"{_STRING_MARKER}{_STRING_CONTENT_PATTERN}"', '"$1"'
    )
    return F.when(
        value.startswith(_STRING_MARKER), F.substr(value, F.lit(2))
    ).otherwise(unmarked)


def as_number(value: Column) -> Column:
    """Cast a JSON number to double; return null for any other value, including numeric strings."""
    return F.when(~value.startswith(_STRING_MARKER), value.try_cast("double"))


def _starts_with(value: Column, prefix: str) -> Column:
    return value.isNotNull() & value.startswith(prefix)
