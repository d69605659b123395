"""Tests that split reads of CSV and JSON lists match sequential parsing. All data is synthetic."""

from __future__ import annotations

import json
import random

from tallyworks import plans
from tallyworks.errors import UnreadableFileError
from tallyworks.sources import file_parts, handed_in, snapshot_files
from tallyworks.sources.warehouse import Warehouse
from tests.support.checks import assert_same_rows, rows, settings
from tests.support.files import file, write_uploads

CSV_FRAGMENTS = ["a", "bé", ",", ",", '"', '"', '""', "\n", "\n", "\r\n", "\r", " "]
BOM = "\N{BYTE ORDER MARK}".encode()
JSON_KEYS = ["value", "rows", "SLA_Action_Log", "", "meta", "v\\u0061lue"]
JSON_SCALARS = [
    "0",
    "-1.50",
    "null",
    "true",
    '""',
    '"é{"',
    '"},{\\"a\\":["',
    '"\\\\"',
    '"{{]"',
]


def generate_random_csv(seed: int, num_fragments: int) -> bytes:
    return "".join(random.Random(seed).choices(CSV_FRAGMENTS, k=num_fragments)).encode()


def generate_json_value(rng: random.Random, types_by_depth: list[str]) -> str:
    """Generate random JSON from the types allowed at each depth: (a)rray, (o)bject or (s)calar."""
    json_type = rng.choice(types_by_depth[0]) if types_by_depth else "s"
    if json_type == "s":
        return rng.choice(JSON_SCALARS)
    values = [
        generate_json_value(rng, types_by_depth[1:])
        for _ in range(rng.randrange(len(types_by_depth) + 2))
    ]
    if json_type == "a":
        return "[" + ", ".join(values) + "]"
    return (
        "{"
        + ",\n".join(f'"{rng.choice(JSON_KEYS)}": {value}' for value in values)
        + "}"
    )


def generate_json_list(seed: int) -> bytes:
    """Generate a bare or wrapped JSON array; every third seed deletes, replaces or inserts a character."""
    rng = random.Random(seed)
    text = generate_json_value(
        rng, [*(["a"], ["o", "aaaaos"])[seed % 2], "ooooas", "ssoa", "sso"]
    )
    if seed % 3 == 0:
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", *'{}[]",:1\\'])
            + text[pos + rng.randrange(2) :]
        )
    return text.encode()


def parse_sequentially(content: bytes, file_name: str = "a.csv") -> list[tuple]:
    try:
        records = list(
            snapshot_files.parse_records(file_name, content, "SLA_Action_Log")
        )
    except UnreadableFileError as exc:
        return [(None, (), str(exc))]
    return [(n, tuple(cells), None) for n, cells in enumerate(records, 1)] or [
        (None, (), None)
    ]


def test_csv_split_read_matches_sequential_parse_for_any_quote_position(
    spark, tables, monkeypatch
):
    contents = [generate_random_csv(seed, 150) for seed in range(60)] + [
        BOM
        + b'\n\n\n\n\n\n\n\n"long\n\n\n\n\n\n\n\n\nheading",b\n1,"'
        + b"line\n" * 20
        + b'"\n2',
        b"only,headings\n\n\n\n\n\n\n\n\n",
        b"a,b\n" * 9 + b"\xff\n1,2",
        b"a\n1",
    ]
    monkeypatch.setattr(file_parts, "PART_BYTES", 6)
    monkeypatch.setattr(snapshot_files, "_PARTS_PER_TASK", 200)
    raw_files = [
        file(n, "a", "SLA_Action_Log.csv", content)
        for n, content in enumerate(contents)
    ]
    routed = snapshot_files.route_files(
        Warehouse(spark, tables(raw_files=raw_files)).read("raw_files")
    )
    actual = (
        snapshot_files.scan(routed)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert_same_rows(
        [
            (r.file_id, r.record_no, tuple(map(tuple, r.cells or ())), r.problem)
            for r in actual
        ],
        [
            (n, *row)
            for n, content in enumerate(contents)
            for row in parse_sequentially(content)
        ],
    )
    assert len({row.task for row in actual if row.file_id == 0}) > 2


def test_large_csv_upload_is_read_by_byte_ranges(
    spark, tables, tmp_path, out, monkeypatch
):
    content = BOM + b"a,b\n" + generate_random_csv(1, 6000) + b'x"\nlast,"record"'
    uploads = write_uploads(
        tmp_path / "drop",
        file(1, "a", "SLA_Action_Log.csv", content),
        file(2, "a", "SLA_Email_Tracker.csv", content + b"\xff"),
        file(3, "a", "contacts.csv", content),
    )
    monkeypatch.setattr(file_parts, "PART_BYTES", 300)
    # These limits are too low to allow a whole-file read.
    with settings(
        spark, {"files.maxPartitionBytes": "2000", "sources.binaryFile.maxLength": "99"}
    ):
        assert (
            handed_in.read_folder_lines(spark, uploads)
            .select("split")
            .distinct()
            .count()
            > 3
        )
        receipts = plans.land_files(spark, tables(), out, uploads)
    snapshot_rows = rows(Warehouse(spark, out).read("snapshot_rows"), "row_id", "cells")
    assert [tuple(map(tuple, cells)) for _, cells in snapshot_rows] == [
        r[1] for r in parse_sequentially(content)
    ]
    assert rows(receipts, "status", "problem", "row_count") == [
        ("current", None, len(snapshot_rows)),
        ("skipped", None, 0),
        ("unreadable", "invalid_utf8", 0),
    ]


def test_json_split_read_matches_sequential_records_and_errors(
    spark, tables, monkeypatch
):
    json_array = b'[{"a": 1}, {"a": 2}, {"a": 3}]'
    contents = [generate_json_list(seed) for seed in range(300)] + [
        b'{"rows": %b, "value": [], "meta": %b}' % (json_array, json_array),
        b'{"value": %b, "meta": %b, "value": 0, "rows": [{"b": 4}]}'
        % (json_array, json_array),
        b'{"rows": %b, "value": {"inner": {"a": {}}}}' % json_array,
        b'{"meta": %b}' % json_array,
        b'[{"a": 1}, 1{"a": 2}]',
        b'[{"a": 1}, {"a": 2}, {"a": NaN}]',
        b'"only a {text} with {braces}"',
        b"        null",
        b"{          }",
        json_array + json_array,
        json_array + b"{",
        json_array[:-1] + b"}",
        json_array[:-1] + b', "\xff"]',
        BOM + json_array,
    ]
    monkeypatch.setattr(file_parts, "PART_BYTES", 6)
    monkeypatch.setattr(snapshot_files, "_PARTS_PER_TASK", 500)
    raw_files = [
        file(n, "a", "SLA_Action_Log.JSON", content)
        for n, content in enumerate(contents)
    ]
    routed = snapshot_files.route_files(
        Warehouse(spark, tables(raw_files=raw_files)).read("raw_files")
    )
    actual = (
        snapshot_files.scan(routed)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert_same_rows(
        [
            (r.file_id, r.record_no, tuple(map(tuple, r.cells or ())), r.problem)
            for r in actual
        ],
        [
            (n, *row)
            for n, content in enumerate(contents)
            for row in parse_sequentially(content, "a.json")
        ],
    )
    assert {r.problem for r in actual} == {
        None,
        "invalid_json",
        "invalid_utf8",
        "no_record_array",
    }
    assert len({(row.file_id, row.task) for row in actual}) > 1.2 * len(contents)


def test_single_line_json_is_read_by_byte_ranges(
    spark, tables, tmp_path, out, monkeypatch
):
    actions = [
        {"Key": str(n), "Subject": '{"é": [' * (n % 90), "By": {"Id": n}}
        for n in range(99)
    ]
    content = json.dumps({"meta": [{}], "value": actions}, ensure_ascii=False).encode()
    uploads = write_uploads(
        tmp_path / "drop",
        file(1, "a", "SLA_Action_Log.json", content),
        file(2, "a", "SLA_Action_Log_2.json", content + b"{"),
        file(3, "a", "SLA_Action_Log_3.json", BOM + content),
    )
    monkeypatch.setattr(file_parts, "PART_BYTES", 300)
    # These limits are too low to allow a whole-file read.
    limits = {"files.maxPartitionBytes": "15000", "sources.binaryFile.maxLength": "99"}
    with settings(spark, limits):
        receipts = plans.land_files(spark, tables(), out, uploads)
    snapshot_rows = rows(Warehouse(spark, out).read("snapshot_rows"), "row_id", "cells")
    assert [dict(map(tuple, cells)) for _, cells in snapshot_rows] == [
        action | {"By": f'{{"Id":{n}}}'} for n, action in enumerate(actions)
    ]
    assert rows(receipts, "status", "problem", "row_count") == [
        ("current", None, len(actions)),
        *[("unreadable", "invalid_json", 0)] * 2,
    ]


def test_deeply_nested_value_is_serialized_as_json_string():
    nested = '[{"b":[1.0,"x",null],"c":' * 700 + "{}" + "}]" * 700
    assert parse_sequentially(f'[{{"a": {nested}}}]'.encode(), "a.json") == [
        (1, (("a", nested),), None)
    ]
