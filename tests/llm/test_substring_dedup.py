"""Tests that anchor matching and extension find exactly the duplicated word windows."""

from __future__ import annotations

import random

import pytest

from tallyworks.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    find_duplicate_word_positions,
    split_words,
)
from tests.support.checks import assert_same_rows


def assert_matches_brute_force(
    spark, input_rows, window, bucket_text_bytes=20_000, **kwargs
):
    result = remove_duplicate_substrings(
        make_documents_df(spark, input_rows), window, bucket_text_bytes, **kwargs
    ).collect()
    expected = []
    for (doc_id, text), duplicate_positions in zip(
        input_rows, find_duplicate_word_positions(input_rows, window), strict=True
    ):
        words = split_words(text)
        starts = sorted(
            pos for pos in duplicate_positions if pos - 1 not in duplicate_positions
        )
        ends = sorted(
            pos + 1 for pos in duplicate_positions if pos + 1 not in duplicate_positions
        )
        spans = tuple(
            (start, end - start) for start, end in zip(starts, ends, strict=True)
        )
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        )
        expected.append(
            (doc_id, len(words), len(duplicate_positions), spans, deduped_text)
        )
    assert_same_rows(
        [(*r[:3], tuple(map(tuple, r.spans)), r.text) for r in result], expected
    )


def test_detects_duplicates_at_any_offset_only_when_window_length_is_met(spark):
    rng, input_rows = random.Random(1), []
    for shift in range(20):
        for length in (34, 35, 60):
            passage = generate_text(rng, length)
            for prefix_length in (shift, 3 * shift % 7):
                text = f"{generate_text(rng, prefix_length)} {passage}\n{generate_text(rng, shift % 3)}"
                input_rows.append((len(input_rows), text))
    # Use chunks shorter than the window so every duplicate must be detected across the shuffle.
    assert_matches_brute_force(spark, input_rows, 35, piece_words=30)


@pytest.mark.parametrize("window", [1, 2, 7])
def test_handles_dense_duplicates_edge_cases_and_long_text(spark, window):
    rng = random.Random(window)
    input_rows = [
        (n, " ".join(rng.choices("abcA", k=rng.randrange(60)))) for n in range(80)
    ]
    input_rows += [
        *make_edge_case_rows(100),
        (200, generate_text(rng, 30_000)),
        (201, "again and " * 500),
    ]
    assert_matches_brute_force(spark, input_rows, window)


def test_returns_result_for_every_copy_of_heavily_duplicated_row(spark):
    rng = random.Random(4)
    hot_text = generate_text(rng, 50)
    pair_text = generate_text(rng, 50)
    input_rows = [
        *[(None, hot_text)] * 300,
        *[(1, pair_text)] * 2,
        *[(2, "too short")] * 30,
        *[(3, None)] * 30,
    ]
    assert_matches_brute_force(
        spark, [*input_rows, (4, f"{generate_text(rng, 40)} {hot_text}")], 35
    )


def test_restores_duplicate_rows_in_multiple_batches(spark):
    docs_df = spark.range(70_000).selectExpr(
        "7 AS doc_id", "'the same few words' AS text"
    )
    result_df = remove_duplicate_substrings(docs_df, 3, bucket_text_bytes=1 << 20)
    counts_df = result_df.groupBy("doc_id", "n_words", "n_removed", "text").count()
    assert list(map(tuple, counts_df.collect())) == [(7, 4, 4, "", 70_000)]


def test_multi_stage_hash_shuffle_finds_same_duplicates(spark):
    rng = random.Random(5)
    passages = [generate_text(rng, rng.randrange(30, 50)) for _ in range(60)]
    input_rows = [
        (n, f"{generate_text(rng, n % 23)} {rng.choice(passages)}") for n in range(90)
    ]
    assert_matches_brute_force(
        spark, input_rows, 35, bucket_text_bytes=2_500, fan_out=3
    )


def test_detects_duplicates_across_chunk_boundaries_in_long_text(spark):
    words = [f"{n:040}" for n in range(130_000)]
    input_rows = [(1, "\n".join(words)), (2, " ".join(words[20_000:60_000]))]
    input_rows += [
        (3, " ".join(words[69_990:70_025])),
        (4, " ".join(words[79_990:80_024])),
    ]
    assert_matches_brute_force(
        spark, input_rows, 35, bucket_text_bytes=1 << 20, piece_words=10_000
    )


def test_shuffles_texts_only_once(spark, tmp_path):
    rng = random.Random(6)
    input_rows = [
        (n, text)
        for n, text in enumerate([generate_text(rng, 50) for _ in range(20)] * 2)
    ]
    make_documents_df(spark, input_rows).write.parquet(str(tmp_path / "docs"))
    result_df = remove_duplicate_substrings(spark.read.parquet(str(tmp_path / "docs")))
    assert {row.n_removed for row in result_df.collect()} == {50}
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
