"""Parse one large JSON array in parallel, with the same records and errors as a single-task parse.

A file part cannot tell whether it starts inside a string or which brackets are open. Each part is
therefore scanned twice, as starting outside and inside a string, and a sequential pass over the
scan summaries locates its first array element. The text before that split point moves to the
preceding part, which closes the open brackets, while this part reopens them. Each resulting *chunk*
is a standalone JSON document, and all chunks are valid if and only if the file is.

The top-level member that holds the records is known only after all chunks are parsed. Each chunk
emits an *outline* (metadata row) for at most five members, and these determine the selected member
and the record positions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.errors import UnreadableFileError
from tallyworks.functions.text import decode_utf8
from tallyworks.operators.frames import union_all
from tallyworks.operators.lookups import join_lookup
from tallyworks.operators.rowwise import flat_map, fold_groups
from tallyworks.schemas import CELLS_TYPE
from tallyworks.session import materialize
from tallyworks.sources import file_parts
from tallyworks.sources.file_parts import PART_KEY, get_file_key_ddl

# An export may be a single line, but each of its records begins with a brace.
SEPARATOR = b"{"

_SCAN_STATE_TYPE = """struct<closed: int, opened: string, ends_quoted: boolean,
    objects: array<struct<closed: int, opened: string, at: int>>>"""
_NEXT_BRACKET_PATTERN = re.compile(
    r'(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+(.?)', re.DOTALL
)
# Maps the brackets open at a split point to (chunk prefix, previous chunk's suffix). The empty
# array is a placeholder for the next element, since it is valid in the same positions.
_CHUNK_WRAPPERS = {"[": ("[", "[]]"), "{[": ('{"":[', "[]]}")}
# Sentinel ranks: a member continued from an earlier chunk, and one whose key is not a record key.
_CONTINUED, _UNWANTED = -1, -2


def get_record_keys(list_name: str) -> tuple[str, ...]:
    """Return the keys that may hold the records, in priority order; the first non-empty is used."""
    return "value", "rows", list_name


def loads(text: str, object_pairs_hook: Callable[[list], dict] | None = None) -> Any:
    """Parse strict JSON, preserving the original text of numbers."""
    number_hooks = {
        "parse_int": _RawJson,
        "parse_float": _RawJson,
        "parse_constant": _reject_constant,
    }
    try:
        return json.loads(text, object_pairs_hook=object_pairs_hook, **number_hooks)
    except (ValueError, RecursionError) as error:
        raise UnreadableFileError("invalid_json") from error


def extract_records(items: list) -> Iterator[list[tuple[str, str | None]]]:
    """Yield the cells of each object in a JSON array, skipping other elements."""
    for item in items:
        if isinstance(item, dict):
            yield list(
                {
                    _to_cell_text(key): _to_cell_text(value)
                    for key, value in item.items()
                }.items()
            )


def parts_of_lines(lines: DataFrame) -> DataFrame:
    """Build file parts from a text scan that uses ``SEPARATOR`` as the line separator."""
    # Move each part's trailing brace to the next part, which also drops the extra one added at EOF.
    leading_brace = F.when(F.col("start") > 0, F.lit(SEPARATOR)).otherwise(F.lit(b""))
    part = F.concat(leading_brace, F.expr("substr(part, 1, length(part) - 1)"))
    return file_parts.from_lines(lines, SEPARATOR).withColumn("part", part)


def records(parts: DataFrame) -> DataFrame:
    """Parse file parts into records with ``file``, ``position`` and ``cells``.

    The input needs ``file``, ``start``, ``part``, ``list_name`` and ``file_size``. A file without
    records produces one placeholder row, with ``problem`` set unless it is a valid array.
    """
    member_key_ddl = f"{get_file_key_ddl(parts)}, start bigint, member int"
    parsed_schema = f"{member_key_ddl}, position bigint, cells {CELLS_TYPE}, rank int, kind string, records bigint"
    chunks, rejected_files = _build_chunks(parts)
    parsed = materialize(flat_map(chunks, _parse_chunk, parsed_schema))
    outlines = parsed.filter("position IS NULL").drop("position", "cells")
    offsets_schema = f"{member_key_ddl}, before bigint, problem string"
    offsets = materialize(
        fold_groups(
            outlines,
            ["file"],
            ["start", "member"],
            _select_records_member,
            offsets_schema,
        )
    )
    positioned_records = join_lookup(
        parsed.filter("position IS NOT NULL"),
        offsets.filter("start IS NOT NULL"),
        [*PART_KEY, "member"],
    ).selectExpr("file", "before + position AS position", "cells")
    return union_all(
        [
            positioned_records,
            offsets.filter("start IS NULL").select("file", "problem"),
            rejected_files,
        ]
    )


def _build_chunks(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the JSON chunks and the files rejected with a ``problem`` before parsing."""
    decoded = parts.select(
        *PART_KEY, "list_name", "file_size", decode_utf8("part").alias("text")
    )
    part_key_ddl = f"{get_file_key_ddl(parts)}, start bigint"
    scan_schema = f"""{part_key_ddl}, list_name string, file_size bigint, text string,
        unquoted {_SCAN_STATE_TYPE}, quoted {_SCAN_STATE_TYPE}"""
    scanned = materialize(flat_map(decoded, _scan_part, scan_schema))
    summaries = scanned.withColumns(
        {"is_text": F.isnotnull("text"), "n": F.octet_length("text")}
    )
    boundary_schema = f"{part_key_ddl}, continued int, owner bigint, opening string, closing string, problem string"
    boundaries = materialize(
        fold_groups(
            summaries.drop("text"),
            ["file"],
            ["is_text", "start"],
            _resolve_part_boundaries,
            boundary_schema,
        )
    )
    joined = join_lookup(scanned, boundaries.filter("start IS NOT NULL"), PART_KEY)
    continuation_text = F.expr("ifnull(concat(left(text, continued), closing), text)")
    chunks = file_parts.align_to_record_boundaries(
        joined.filter("opening IS NOT NULL"),
        joined.filter("owner IS NOT NULL"),
        continuation_text,
    )
    rejected_files = boundaries.filter("start IS NULL").select("file", "problem")
    return chunks.select(*PART_KEY, "list_name", "opening", "text"), rejected_files


def _scan_part(part: Any) -> Iterator[tuple]:
    yield *part, _scan_text(part.text or "", False), _scan_text(part.text or "", True)


def _scan_text(text: str, is_quoted: bool) -> tuple[int, str, bool, list]:
    """Return the number of earlier brackets closed, the brackets left open, whether the text ends
    inside a string, and the first object offset for each bracket state that may start an element.
    """
    closed_count = 0
    open_stack = []
    object_offsets = {}
    for match in _NEXT_BRACKET_PATTERN.finditer('"' * is_quoted + text):
        token = match[1]
        if token in ('"', ""):
            break
        if token == "{" and len(open_stack) <= 2:
            object_offsets.setdefault(
                (closed_count, "".join(open_stack)), match.start(1) - is_quoted
            )
        if token in "[{":
            open_stack.append(token)
        elif open_stack:
            open_stack.pop()
        else:
            closed_count += 1
    return (
        closed_count,
        "".join(open_stack),
        token == '"',
        [(*state, offset) for state, offset in object_offsets.items()],
    )


def _resolve_part_boundaries(summaries: Iterator[Any]) -> list[tuple]:
    """Resolve each part's split point in order. Non-UTF-8 parts sort first and reject the file."""
    boundaries = []
    brackets = ""
    is_quoted = False
    chunk_start = None
    total_bytes = 0
    for part in summaries:
        if not part.is_text:
            return [(part.file, None, None, None, None, None, "invalid_utf8")]
        closed_count, opened, is_quoted, object_offsets = (
            part.quoted if is_quoted else part.unquoted
        )
        split_point = (
            (0, "", None)
            if chunk_start is None
            else _find_first_split_point(brackets, object_offsets)
        )
        boundaries.append(
            (part.file, part.start, split_point[0], chunk_start, *split_point[1:], None)
        )
        chunk_start = chunk_start if split_point[0] is None else part.start
        brackets = _after(brackets, closed_count, opened)
        total_bytes = total_bytes + part.n
    # A text scan silently drops a byte order mark and a trailing "{"; both make the JSON invalid.
    is_complete = total_bytes == part.file_size
    return (
        boundaries
        if is_complete
        else [(part.file, None, None, None, None, None, "invalid_json")]
    )


def _find_first_split_point(brackets: str, object_offsets: list[tuple]) -> tuple:
    for closed_count, opened, offset in object_offsets:
        if wrapper := _CHUNK_WRAPPERS.get(_after(brackets, closed_count, opened)):
            return offset, *wrapper
    return None, None, None


def _after(brackets: str, closed_count: int, opened: str) -> str:
    return brackets[: max(len(brackets) - closed_count, 0)] + opened


def _parse_chunk(piece: Any) -> Iterator[tuple]:
    """Yield the records and then the outline row for each relevant member of a chunk."""
    try:
        members = _parse_top_level_members(piece.opening + piece.text)
    except UnreadableFileError:
        yield piece.file, piece.start, 0, None, None, _UNWANTED, "invalid", 0
        return
    record_keys = get_record_keys(piece.list_name)
    ranks = [
        record_keys.index(key) if key in record_keys else _UNWANTED
        for key, _ in members
    ]
    if piece.opening:
        ranks[0] = _CONTINUED
    # For duplicate keys, keep only the last occurrence.
    for rank, member_index in {
        rank: member_index for member_index, rank in enumerate(ranks)
    }.items():
        value, position = members[member_index][1], 0
        kind = "empty" if not value else "array" if isinstance(value, list) else "other"
        if kind == "array" and rank != _UNWANTED:
            for position, record in enumerate(extract_records(value), 1):
                yield piece.file, piece.start, member_index, position, record, None, None, None
        yield piece.file, piece.start, member_index, None, None, rank, kind, position


def _parse_top_level_members(text: str) -> list[tuple[str, Any]]:
    """Return the top-level members in order, at least one. A non-object gets the key 'value'."""
    last_pairs = []

    def capture_pairs(pairs: list) -> dict:
        last_pairs[:] = pairs
        return dict(pairs)

    value = loads(text, capture_pairs)
    if isinstance(value, dict):
        return last_pairs or [("value", [])]
    # Map scalars to True so that a falsy one is not mistaken for an empty record array.
    return [("value", value if isinstance(value, list) else True)]


def _select_records_member(outlines: Iterator[Any]) -> Iterator[tuple]:
    """Select the member holding a file's records and yield the record offset of each segment."""
    segments_by_rank: dict[int, list] = {}
    for outline in outlines:
        if outline.kind == "invalid":
            yield outline.file, None, None, None, "invalid_json"
            return
        if outline.rank != _CONTINUED:
            segments = segments_by_rank[outline.rank] = []
        segments.append(outline)
    candidates = (
        segments_by_rank[rank] for rank in sorted(segments_by_rank.keys() - {_UNWANTED})
    )
    selected = next(
        (candidate for candidate in candidates if candidate[0].kind != "empty"), []
    )
    offset = 0
    for segment in selected:
        yield segment.file, segment.start, segment.member, offset, None
        offset += segment.records
    if not offset:
        is_array = not selected or selected[0].kind == "array"
        yield outline.file, None, None, None, None if is_array else "no_record_array"


class _RawJson(str):
    """JSON text that is serialized verbatim, such as a number."""

    def __bool__(self) -> bool:
        return float(self) != 0


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _to_cell_text(value: Any) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else "".join(_iter_json_tokens(value))
    # A JSON escape can produce a lone surrogate, which a UTF-8 column cannot store.
    return text.encode(errors="replace").decode()


def _iter_json_tokens(value: Any) -> Iterator[str]:
    """Yield compact JSON tokens iteratively, since nesting may exceed Python's recursion limit."""
    comma = _RawJson(",")
    colon = _RawJson(":")
    stack = [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            tokens = [
                token
                for key, item in value.items()
                for token in (comma, key, colon, item)
            ]
            stack += [_RawJson("}"), *tokens[:0:-1], _RawJson("{")]
        elif isinstance(value, list):
            tokens = [token for item in value for token in (comma, item)]
            stack += [_RawJson("]"), *tokens[:0:-1], _RawJson("[")]
        else:
            yield (
                value
                if isinstance(value, _RawJson)
                else json.dumps(value, ensure_ascii=False)
            )
