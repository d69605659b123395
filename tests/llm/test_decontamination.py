"""Test block-max WAND against exhaustive scoring, and that leak detection ignores chance overlap.

All benchmark items in this module are synthetic.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import item_index
from tallyworks.llm.bm25 import BlockMaxIndex, build_bm25_postings
from tallyworks.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_benchmark_items,
    find_unchecked_items,
)
from tallyworks.llm.item_index import ItemIndex, LeakRules
from tallyworks.llm.long_texts import PART_BYTES
from tests.llm.support import (
    make_documents_df,
    make_text_table,
    make_edge_case_rows,
    generate_text,
)
from tests.support.checks import assert_same_rows, get_physical_plan, rows

QUESTION = "Which straße in old Velmora leads from the café to the harbour gate?"
ANSWER = "The Lantern Steps"
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, "Who rang the bell first?", "Odo"),
    (3, "Yes or no?", None),
    (None, None, None),
]


def make_item_table(items: list[tuple]) -> pa.Table:
    return make_text_table(items, "item_id", "question", "answer")


def leaks(items: list[tuple], *texts: str) -> list[list[tuple]]:
    leaks_by_doc = ItemIndex(make_item_table(items), LeakRules()).leaks(pa.array(texts))
    return [[leak[:2] for leak in doc_leaks] for doc_leaks in leaks_by_doc]


def test_weights_match_bm25_formula():
    term_ids, item_ids, weights = build_bm25_postings(
        np.array([0, 0, 1, 1]), np.array([0, 0, 0, 1]), 2
    )
    assert list(zip(term_ids, item_ids, strict=True)) == [(0, 0), (1, 0), (1, 1)]
    assert weights[0] == pytest.approx(
        math.log(2) * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 1.5))
    )


@pytest.mark.parametrize("seed", range(4))
def test_search_matches_exhaustive_scoring(seed):
    rng = np.random.default_rng(seed)
    _, tokens = np.unique(rng.zipf(1.3, 6000) % 300, return_inverse=True)
    term_ids, item_ids, weights = build_bm25_postings(
        tokens, rng.integers(0, 400, 6000), 400
    )
    thresholds = rng.uniform(4, 12, 400)
    query_term_mask = rng.random((80, tokens.max() + 1)) < rng.random((80, 1)) / 5
    weight_matrix = np.zeros((tokens.max() + 1, 400))
    weight_matrix[term_ids, item_ids] = weights
    expected_scores = query_term_mask @ weight_matrix
    query_ids, matched_item_ids, scores = BlockMaxIndex(
        term_ids, item_ids, weights, thresholds
    ).search(*np.nonzero(query_term_mask))
    assert len(query_ids) > 100
    assert_same_rows(
        zip(query_ids, matched_item_ids, strict=True),
        np.argwhere(expected_scores >= thresholds),
    )
    assert np.allclose(scores, expected_scores[query_ids, matched_item_ids])


def test_detects_leak_across_chunk_boundary_in_long_text(monkeypatch):
    index = ItemIndex(make_item_table(ITEMS[1:]), LeakRules())
    leaked_text = f"{QUESTION} {ANSWER}"
    [expected] = index.leaks(pa.array([f"x {leaked_text}"]))
    monkeypatch.setattr(item_index, "_WORDS_AT_ONCE", 4)
    texts = [
        "Who rang the",
        "bell first? Odo",
        f"{'x' * (PART_BYTES - 30)} {leaked_text}",
        None,
    ]
    assert expected and index.leaks(pa.array(texts)) == [[], [], expected, []]


def test_questions_and_answers_are_verified_separately():
    assert leaks(
        ITEMS[1:],
        f"Quiz: {QUESTION.upper().replace(' ', '!!\n')} Scroll down for it: the lantern steps.",
        f"{QUESTION} Nobody knows.",
        f"We climbed {ANSWER}. Yes or no?",
        " ".join(reversed(f"{QUESTION} {ANSWER}".split())),
        "Who rang the bell first? Not me.",
        "Who rang the bell first? It was Odo.",
    ) == [
        [(1, "question and answer")],
        [(1, "question")],
        [],
        [],
        [],
        [(2, "question and answer")],
    ]


def test_detects_long_item_excerpts_regardless_of_passage_boundaries():
    rng = random.Random(1)
    items = [(n, generate_text(rng, 300), generate_text(rng, 20)) for n in range(20)]
    words = items[7][1].split()
    for length, expected in ((13, [(7, "excerpt")]), (12, [])):
        excerpts = [" ".join(words[offset:][:length]) for offset in range(150)]
        texts = [
            f"{generate_text(rng, offset, 'el')} {excerpt} end"
            for offset, excerpt in enumerate(excerpts)
        ]
        assert leaks(items, *texts) == [expected] * 150


def test_detects_near_duplicates_and_unsegmented_text():
    words = generate_text(random.Random(2), 40).split()
    edited_words = ["edit" if i % 9 == 8 else word for i, word in enumerate(words)]
    items = [(1, " ".join(words), None), (2, "港の門へ続く道はどれですか", None)]
    assert leaks(
        items, " ".join(edited_words), "さて、港の門へ続く道はどれですか。"
    ) == [
        [(1, "question")],
        [(2, "question")],
    ]


@pytest.mark.parametrize("index_text_bytes", [60, 1 << 20])
def test_reports_and_drops_contaminated_rows_with_single_or_sharded_index(
    spark, index_text_bytes
):
    contaminated_text = f"{generate_text(random.Random(3), 30_000)} {QUESTION} {ANSWER}"
    docs_df = make_documents_df(
        spark,
        [
            (50, contaminated_text),
            (50, contaminated_text),
            (None, QUESTION),
            *make_edge_case_rows(1),
        ],
    )
    items_df = spark.createDataFrame(make_item_table(ITEMS))
    leaks_df = find_leaks(docs_df, items_df, index_text_bytes=index_text_bytes)
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert rows(leaks_df.drop("score")) == [
        (None, 1, "question", 1.0, 0.0, 13),
        *[(50, 1, "question and answer", 1.0, 1.0, 16)] * 2,
    ]
    clean_df = drop_contaminated(docs_df, items_df, index_text_bytes=index_text_bytes)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(rows(clean_df, "doc_id", "text"), make_edge_case_rows(1))


def reference_contamination(
    question: list[str], answer: list[str], text: str
) -> tuple | None:
    words = question + answer
    answer_start = len(question)
    ngram_spans = [range(start, start + 5) for start in range(len(words) - 4)]
    qa_spans = [range(answer_start), range(answer_start, len(words))]

    def find_matched_positions(spans: list[range]) -> set[int]:
        matched_spans = [
            s for s in spans if f" {' '.join(words[s.start : s.stop])} " in f" {text} "
        ]
        return {position for span in matched_spans for position in span}

    matched_positions = find_matched_positions(ngram_spans or [range(len(words))])
    longest_run = max(
        map(
            len,
            "".join(
                " x"[position in matched_positions] for position in range(len(words))
            ).split(" "),
        )
    )
    matched_positions |= find_matched_positions(
        [span for span in qa_spans if ngram_spans and len(span) < 5]
    )
    question_coverage, answer_coverage = (
        len(matched_positions & {*span}) / len(span) if span else None
        for span in qa_spans
    )
    has_question_match = (question_coverage or 0) >= 0.5
    has_enough_matched_words = len(matched_positions & {*qa_spans[0]}) >= 8
    leak_conditions = {
        "question and answer": has_question_match and (answer_coverage or 0) >= 0.5,
        "question": has_question_match and (has_enough_matched_words or not answer),
        "excerpt": longest_run >= 13,
    }
    leak_type = next(
        (
            label
            for label, is_met in leak_conditions.items()
            if is_met and len(words) >= 4
        ),
        None,
    )
    return leak_type and (leak_type, question_coverage, answer_coverage, longest_run)


def test_leaks_match_brute_force_and_sharding_preserves_scores(spark):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(12)]
    item_lengths = [
        (q, a) for q in (0, 1, 2, 3, 4, 6, 10, 30) for a in (0, 1, 2, 3, 4, 7, 60)
    ]
    items = [
        [rng.choices(vocabulary, k=length) for length in qa_lengths]
        for qa_lengths in item_lengths
    ]
    texts = []
    for question, answer in items * 4:
        fragments = [
            question,
            answer,
            question + answer,
            (question + answer)[rng.randrange(9) :],
        ]
        fillers = [rng.choices(vocabulary, k=rng.choice([0, 3, 200])) for _ in range(2)]
        doc_words = [
            *fillers[0],
            *rng.choice(fragments),
            *fillers[1],
            *rng.choice(fragments),
        ]
        texts.append(
            " ".join(word if rng.random() > 0.03 else "edit" for word in doc_words)
        )
    expected = [
        (doc_id, item_id, *leak)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (leak := reference_contamination(*item, text))
    ]
    assert {row[2] for row in expected} == {
        "question and answer",
        "question",
        "excerpt",
    }

    item_rows = [(n, *map(" ".join, item)) for n, item in enumerate(items)]
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = spark.createDataFrame(make_item_table(item_rows))
    leaks_df = find_leaks(docs_df, benchmark_df)
    assert_same_rows(leaks_df.drop("score").collect(), expected)
    assert rows(find_leaks(docs_df, benchmark_df, index_text_bytes=1500)) == rows(
        leaks_df
    )
    too_short_items = [
        (n, sum(qa_lengths))
        for n, qa_lengths in enumerate(item_lengths)
        if sum(qa_lengths) < 4
    ]
    assert rows(find_unchecked_items(benchmark_df)) == too_short_items


def test_detects_short_item_and_question_with_long_answer():
    question = generate_text(random.Random(5), 10)
    short_item = "Capital of Velmora? Ostrum"
    items = [
        (1, question, generate_text(random.Random(6), 60)),
        (2, *short_item.split("?")),
    ]
    assert leaks(items, question, short_item, "Ostrum is the capital of Velmora") == [
        [(1, "question")],
        [(2, "question and answer")],
        [],
    ]


def test_empty_benchmark_returns_no_leaks():
    assert leaks([], QUESTION) == [[]]


def test_splits_items_into_question_and_answer(spark):
    texts = [
        "Why? Say it.\nAnswer: Rain.",
        "Who? Why? Rain. Wind.",
        "One. Two.\nThree.",
        "Go.",
    ]
    benchmark_df = spark.createDataFrame(
        pa.table({"item_id": range(5), "text": [*texts, None]})
    )
    assert rows(split_benchmark_items(benchmark_df)) == [
        (0, "Why? Say it.", " Rain."),
        (1, "Who? Why?", "Rain. Wind."),
        (2, "One. Two.", "Three."),
        (3, "Go.", None),
        (4, None, None),
    ]
