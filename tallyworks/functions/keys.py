"""Deterministic, content-based keys, so that a record gets the same key in every export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.text import clean_cell
from tallyworks.functions.values import built_once

KEY_DIGITS = 24
_UNKNOWN_SUPPLIER_DIGITS = 16
_SLUG_LENGTH = 60


def sha256_prefix(text: Column, digits: int = KEY_DIGITS) -> Column:
    """Return the leading hex digits of the text's SHA-256 hash."""
    return F.substring(F.sha2(text, 256), 1, digits)


def to_canonical_json(**fields: Column) -> Column:
    """Serialize to compact JSON with sorted keys, in printable ASCII with lowercase escapes."""
    record = F.struct(*[fields[name].alias(name) for name in sorted(fields)])
    json_text = F.to_json(record, {"writeNonAsciiCharacterAsCodePoint": "true"})
    # Spark leaves DEL unescaped and writes uppercase hex digits. Tokenize into escape sequences and
    # literal text, so that an escaped backslash followed by 'u' is not mistaken for a \u escape.
    json_text = F.replace(json_text, F.lit("\x7f"), F.lit("\\u007f"))
    tokens = F.regexp_extract_all(json_text, F.lit(r"\\u.{4}|\\.|[^\\]+"), 0)
    return F.array_join(
        F.transform(
            tokens, lambda t: F.when(t.startswith("\\u"), F.lower(t)).otherwise(t)
        ),
        "",
    )


def build_stable_key(source_key: Column, prefix: str, content: Column) -> Column:
    """Return the source key or, if it is empty, the prefix followed by a hash of the content."""
    return F.when(
        source_key == "", F.concat(F.lit(prefix), sha256_prefix(content))
    ).otherwise(source_key)


@built_once
def supplier_key() -> Column:
    """Derive an email's supplier key: sender domain, else a name and subject slug, else a hash."""
    address = F.lower(clean_cell("sender_email"))
    name = clean_cell("sender_name")
    subject = clean_cell("subject")
    domain = F.btrim(F.substring_index(address, "@", -1), F.lit(" ."))
    name_and_subject = F.lower(F.concat_ws(" ", name, subject))
    slug = F.btrim(F.regexp_replace(name_and_subject, "[^a-z0-9]+", "-"), F.lit("-"))
    fingerprint = sha256_prefix(
        F.concat_ws("|", address, name, subject), _UNKNOWN_SUPPLIER_DIGITS
    )
    return (
        F.when(address.contains("@") & (domain != ""), domain)
        .when(
            slug != "",
            F.concat(F.lit("name-subject:"), F.substring(slug, 1, _SLUG_LENGTH)),
        )
        .otherwise(F.concat(F.lit("unknown:"), fingerprint))
    )
