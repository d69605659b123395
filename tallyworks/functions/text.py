"""Text cleaning and pattern matching helpers."""

from __future__ import annotations

from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches from the first to the last character that isn't Unicode whitespace. Spark's built-in trim
# removes only U+0020, and is several times slower than this when given the full whitespace set.
_TRIMMED_TEXT_PATTERN = r"(?sU:\S(?:.*\S)?)"
_WHITESPACE_PATTERN = r"(?U:\s*+)"

# Placeholders that spreadsheet tools write for missing values.
_NULL_PLACEHOLDER_PATTERN = "(?i:nan|nat|none)"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)


def trim_to_empty(text: Column | str) -> Column:
    """Trim text, converting null to ''."""
    return F.coalesce(trim(text), F.lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim text, converting blank strings to null."""
    return F.nullif(trim(text), F.lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty text with ``default``."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def clean_cell(text: Column | str) -> Column:
    """Trim text, converting null and placeholders such as 'NaN' to ''."""
    pattern = rf"\A{_WHITESPACE_PATTERN}(?!{_NULL_PLACEHOLDER_PATTERN}{_WHITESPACE_PATTERN}\z)({_TRIMMED_TEXT_PATTERN})"
    return F.regexp_extract(F.ifnull(text, F.lit("")), pattern, 1)


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern at both ends. Unlike ``$``, this does not allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def anchor_padded_pattern(pattern: str) -> str:
    """Like ``anchor_pattern``, but allow surrounding whitespace to avoid a separate trim."""
    return anchor_pattern(f"{_WHITESPACE_PATTERN}(?:{pattern}){_WHITESPACE_PATTERN}")


def escape_regex(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regular expression."""
    return "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text)


def fold_name(name: Column | str) -> Column:
    """Normalize a header or file name by lowercasing it and keeping only a-z and digits."""
    # Java uses a lookup table for explicitly listed characters, which is faster than range checks.
    return F.regexp_replace(F.lower(name), f"[^{ascii_lowercase}{digits}]", "")


def casefold(text: Column) -> Column:
    """Apply Unicode case folding, so that variants such as 'ß' and 'SS' compare equal."""
    lowered = F.lower(text)
    # Uppercasing would merge the dotless i with 'i', so temporarily replace it with a Kelvin sign,
    # which is unaffected by uppercasing and never appears in lowercased text.
    dotless_i = F.lit("\N{LATIN SMALL LETTER DOTLESS I}")
    kelvin = F.lit("\N{KELVIN SIGN}")
    expanded = F.replace(
        F.upper(F.replace(lowered, dotless_i, kelvin)), kelvin, dotless_i
    )
    folded = F.replace(F.lower(expanded), F.lit("ς"), F.lit("σ"))
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, lowered).otherwise(folded)


def decode_utf8(column_name: str) -> Column:
    """Decode a binary column to a string; return null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col(column_name).cast("string"))


def has_extension(file_name: Column | str, *extensions: str) -> Column:
    """Check whether a file name has one of the given extensions, ignoring case."""
    return F.rlike(file_name, F.lit(rf"(?i)\.(?:{'|'.join(extensions)})\z"))


def format_failed_checks(**failures: Column) -> Column:
    """Return the comma-separated names of the conditions that are true, in argument order."""
    return F.concat_ws(
        ",", *[F.when(failed, name) for name, failed in failures.items()]
    )


def first_matching_label(otherwise: str | None = None, **conditions: Column) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none match."""
    labels = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))
