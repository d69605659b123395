"""Scans for text that must not be released: invalid characters, addresses and denylisted terms.

Results contain only names and counts, never the matched text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import strict_json
from tallyworks.functions.text import (
    casefold,
    decode_utf8,
    has_extension,
    escape_regex,
    anchor_pattern,
)
from tallyworks.functions.values import built_once
from tallyworks.operators.frames import union_all, with_computed

# Regex for each finding type. Mojibake is UTF-8 that was wrongly decoded as Latin-1 or Windows-1252.
FINDING_PATTERNS = {
    "replacement": r"\x{fffd}",
    "control": r"[\x00-\x08\x0b\x0c\x0e-\x1f]",
    "del": r"\x7f",
    "mojibake": r"[\xc2\xc3][\x80-\xbf]|\xe2[\x80-\xbf]{2}|\xf0\x{178}|\x{fffd}",
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++@[a-z0-9.-]+\.[a-z]{2,}+(?![a-z0-9.-])",
    "guid": (
        r"(?i)(?<![0-9a-f])[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
        r"(?![0-9a-f])"
    ),
    "url": r"(?i)https?://(?!127\.0\.0\.1(?![0-9.])|localhost(?![a-z0-9.-]))",
}
# Substring pre-filters, which are much cheaper to evaluate than the full regex.
_REQUIRED_SUBSTRINGS = {
    "replacement": chr(0xFFFD),
    "del": "\x7f",
    "email": "@",
    "guid": "-",
    "url": "://",
}
# Text limited to these characters can only match the GUID pattern, which requires four hyphens.
_SAFE_CHARACTERS = "".join(
    c for c in map(chr, (*range(0x20, 0x7F), *range(0xC0, 0x100))) if c not in "@:"
)

# Tokens of at least this length also match with separators between their characters.
LOOSE_MATCH_TOKEN_LENGTH = 7


def count_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count matching cells per table, string column and finding type."""
    # Most rows are clean, so pre-filtering whole rows is cheaper than checking every cell.
    is_suspect = _is_suspect(F.col("_row"))
    suspect_rows = {
        name: with_computed(table, "_row", F.concat_ws(" ", *_text_columns(table)))
        .filter(is_suspect)
        .drop("_row")
        for name, table in tables.items()
    }
    return _count_cells(suspect_rows, _findings()).withColumnRenamed("hit", "finding")


def get_file_findings(raw_files: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Return the distinct findings per file. Workbooks are checked using their scanned cells."""
    text = F.col("text")
    is_invalid_json = has_extension("file_name", "json") & ~strict_json.is_valid(text)
    problem = F.when(text.isNull(), "invalid_utf8").when(
        is_invalid_json, "invalid_json"
    )
    text_files = (
        raw_files.filter(~has_extension("file_name", "xlsx"))
        .withColumn("text", decode_utf8("file_bytes"))
        .select("file_id", "text", problem.alias("problem"))
    )
    workbook_cells = workbook_rows.select(
        "file_id", F.explode_outer("cells").alias("text"), "problem"
    )
    return (
        union_all([text_files, workbook_cells])
        .select(
            "file_id",
            F.explode(F.concat(_findings(), F.array("problem"))).alias("finding"),
        )
        .filter("finding IS NOT NULL")
        .distinct()
    )


def count_denylist_matches(
    tables: Mapping[str, DataFrame], tokens: Sequence[str], fragments: Sequence[str]
) -> DataFrame:
    """Count matching cells per column and term, identifying terms only by their 1-based position.

    Fragments match as substrings. Tokens match as whole words, except that long tokens match
    anywhere within a line, ignoring non-alphanumeric characters.
    """
    text = F.col("folded")
    conditions = {
        **{
            ("token", n): _has_token(text, token.casefold())
            for n, token in enumerate(tokens, 1)
        },
        **{
            ("fragment", n): text.contains(fragment.casefold())
            for n, fragment in enumerate(fragments, 1)
        },
    }
    hits = [
        F.when(condition, F.struct(*map(F.lit, term)))
        for term, condition in conditions.items()
    ]
    matched_terms = F.array(*hits).cast(
        "array<struct<term_kind: string, class_no: int>>"
    )
    counts = _count_cells(tables, matched_terms, folded=casefold(F.col("text")))
    return counts.select("table_name", "column_name", "hit.*", "cell_count")


def _text_columns(table: DataFrame) -> list[str]:
    return [column for column, dtype in table.dtypes if dtype == "string"]


def _count_cells(
    tables: Mapping[str, DataFrame], hits: Column, **extra_columns: Column
) -> DataFrame:
    """Count non-null elements of ``hits``, an array built from ``text`` and ``extra_columns``."""
    exploded = union_all(
        table.unpivot([], _text_columns(table), "column_name", "text")
        .withColumns(extra_columns)
        .select(
            F.lit(name).alias("table_name"), "column_name", F.explode(hits).alias("hit")
        )
        for name, table in tables.items()
    )
    grouped = exploded.filter("hit IS NOT NULL").groupBy(
        "table_name", "column_name", "hit"
    )
    return grouped.agg(F.count("*").alias("cell_count"))


@built_once
def _findings() -> Column:
    """Build an array of the finding names that match ``text``, with nulls for non-matches."""
    text = F.col("text")
    findings = [
        F.when(
            text.contains(_REQUIRED_SUBSTRINGS.get(name, "")) & text.rlike(pattern),
            name,
        )
        for name, pattern in FINDING_PATTERNS.items()
    ]
    return F.when(_is_suspect(text), F.array(*findings)).otherwise(F.array())


def _is_suspect(text: Column) -> Column:
    hyphen_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("-")))
    return ~text.rlike(anchor_pattern(f"(?>[{escape_regex(_SAFE_CHARACTERS)}]*)")) | (
        hyphen_count >= 4
    )


def _has_token(text: Column, token: str) -> Column:
    """Match a token, using substring pre-filters to skip the regex for nearly all cells."""
    if len(token) >= LOOSE_MATCH_TOKEN_LENGTH and token.isascii() and token.isalnum():
        has_all_chars = reduce(and_, map(text.contains, dict.fromkeys(token)))
        return has_all_chars & text.rlike(r"[^a-z0-9\r\n]*+".join(token))
    return text.contains(token) & text.rlike(
        rf"(?<![a-z0-9]){escape_regex(token)}(?![a-z0-9])"
    )
