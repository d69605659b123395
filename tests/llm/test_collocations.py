"""Test automata against dictionaries and collocation mining against brute-force n-gram counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings as examples, strategies as st

from tallyworks.llm import collocations, ngram_counts
from tallyworks.llm.automata import AUTOMATA_SCHEMA, Automata, WeightedPaths
from tallyworks.llm.collocations import mine_collocations, select_top_collocations
from tallyworks.llm.hash_filter import BloomFilter
from tests.llm.support import make_documents_df, lower, make_edge_case_rows
from tests.support.checks import assert_same_rows, rows

VOCABULARY = pa.array(["a", "b", "c", "é"])
weighted_keys = st.dictionaries(
    st.lists(st.sampled_from("abcé"), min_size=1, max_size=4).map(tuple),
    st.sampled_from([1, 2, 2**40]),
    min_size=1,
)


def encode_keys(keys, vocabulary: pa.Array) -> np.ndarray:
    words = vocabulary.to_pylist()
    return np.array(
        [[words.index(w) + 1 for w in key] + [0] * (4 - len(key)) for key in keys]
    )


def round_trip_automata(*dictionaries: dict) -> Automata:
    """Build one automaton per dictionary, then serialize to rows and deserialize."""
    automaton_ids, keys, weights = zip(
        *[
            (n, *item)
            for n, dictionary in enumerate(dictionaries)
            for item in dictionary.items()
        ],
        strict=True,
    )
    paths = WeightedPaths(
        np.array(automaton_ids), encode_keys(keys, VOCABULARY), np.array(weights)
    ).in_order()
    columns = Automata.build(VOCABULARY, paths).to_columns()
    return Automata.from_rows(
        pa.record_batch(columns, names=AUTOMATA_SCHEMA.split()[::2])
    )


def decode_paths(paths: WeightedPaths, vocabulary: pa.Array) -> list[tuple]:
    words = vocabulary.to_pylist()
    return [
        (n, tuple(words[i - 1] for i in key if i), w)
        for n, key, w in zip(*paths, strict=True)
    ]


@examples(deadline=None)
@given(st.lists(weighted_keys, min_size=2, max_size=4))
def test_union_composition_and_lookup_match_dict_reference(dictionaries):
    automata = round_trip_automata(*dictionaries)
    first_dict = dictionaries[0]
    total_weights = sum(map(Counter, dictionaries), Counter())
    assert decode_paths(automata.union(least=2), automata.vocabulary) == sorted(
        (0, key, weight) for key, weight in total_weights.items() if weight >= 2
    )
    assert decode_paths(
        automata.compose(automata.only([0])), automata.vocabulary
    ) == sorted(
        (n, key, first_dict[key])
        for n, dictionary in enumerate(dictionaries)
        for key in dictionary
        if key in first_dict
    )
    weights = automata.only([0]).weigh(encode_keys(total_weights, automata.vocabulary))
    assert weights.tolist() == [first_dict.get(key, 0) for key in total_weights]


def test_shared_prefixes_and_suffixes_are_stored_once():
    automata = round_trip_automata(
        {(first, "a", "b", last): 1 for first in "abc" for last in "cé"}
    )
    assert np.diff(automata.first_arc).tolist() == [3, 1, 1, 2]


def reference_collocations(
    docs: list[tuple], max_words: int, min_count: int, subsumption_percent: int
) -> list[tuple]:
    counts = Counter()
    for _, text, lang in docs:
        for segment in re.split("[.,;:!?\n-\r]", lower(text)):
            words = tuple(re.findall("[^ \t]+", segment))
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang, words[start : start + size]
                    ] += 1
    frequent_phrases = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed_phrases = {
        (lang, words[start : start + size])
        for (lang, words), count in frequent_phrases.items()
        for size in range(2, len(words))
        for start in range(len(words) - size + 1)
        if 100 * count
        >= subsumption_percent * counts[lang, words[start : start + size]]
    }
    results = []
    for lang, words in frequent_phrases.keys() - subsumed_phrases:
        count, total_words = counts[lang, words], counts[lang, ()]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, split_index, *part_counts = min(
            (1000 * count * total_words // (left * right), k, left, right)
            for k, left, right in splits
        )
        results.append(
            (
                lang,
                " ".join(words),
                count,
                *part_counts,
                total_words,
                score,
                split_index,
            )
        )
    return results


def corpus() -> list[tuple]:
    rng = random.Random(1)
    words = ["the"] * 8 + "The of Of É é a\x00 a\x01b a\xa0b 日本 #656E ice".split()
    words += [f"rare{n}" for n in range(9)]
    separators = [" "] * 20 + [
        "  ",
        "\t",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
    ]

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(num_words)
        )[1:]

    languages = ["en", "en", "en", None, "und", "", "two words"]
    docs = [
        (n, make_text(rng.randrange(40)), rng.choice(languages)) for n in range(300)
    ]
    docs += [(300, "Salt and pepper to taste now", "en")] * 150 + [
        (301, "la " * 3000, "la")
    ]
    return docs + [(*row, "en") for row in make_edge_case_rows(400)]


@pytest.mark.parametrize(
    ("limits", "sizes"),
    [
        ((5, 3, 100), ()),
        ((5, 3, 100), (3000, 500)),
        ((3, 1, 60), (9000, 50)),
        ((2, 20, 100), ()),
    ],
)
def test_collocations_match_reference_regardless_of_partitioning(spark, limits, sizes):
    collocations_df = mine_collocations(
        make_documents_df(spark, corpus(), "lang").repartition(3), *limits, *sizes
    )
    assert_same_rows(
        collocations_df.collect(), reference_collocations(corpus(), *limits)
    )


def test_skewed_first_word_is_split_across_ranges_and_aggregated_in_stages(
    spark, monkeypatch
):
    monkeypatch.setattr(ngram_counts, "_UNION_AFTER_BYTES", 1)
    monkeypatch.setattr(ngram_counts, "_FAN_OUT", 3)
    docs_df = make_documents_df(
        spark, [(n, f"the w{n % 900}. " * 9, "en") for n in range(1800)], "lang"
    )
    counts = ngram_counts.count_ngrams(
        docs_df, 2, 18, range_bytes=10_000, shard_bytes=5000
    )
    assert ngram_counts._spans(counts.range_count) == [9, 3, 1]
    bigram_counts = []
    for row in counts.transducers.toArrow().to_batches(max_chunksize=1):
        paths = Automata.from_rows(row).union()
        bigram_counts.append(
            paths.weight[np.count_nonzero(paths.labels, axis=1) == 3].tolist()
        )
    assert sum(bigram_counts, []) == [18] * 900 and max(map(len, bigram_counts)) < 300


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**12 + 1
    total_words = 10**15 + 7
    left = 3 * 10**12 + 1
    right = 7 * 10**12 + 3
    phrase_df = spark.sql(
        f"SELECT {count} a, {total_words} n, array({left}) firsts, array({right}) rests"
    )
    weakest_split = phrase_df.selectExpr(collocations._WEAKEST_SPLIT_EXPR).first()[0]
    assert weakest_split.score == 1000 * count * total_words // (left * right)


def test_ties_are_broken_by_count_then_byte_order(spark):
    docs = [
        (1, "é x. z y. ～ v. 🙂 w", "en"),
        (2, "p q. p q. r s. r. r. r. p. p. q. q. s", None),
    ]
    ranked_df = select_top_collocations(
        mine_collocations(make_documents_df(spark, docs, "lang"), min_count=1), 3
    )
    assert rows(ranked_df, "lang", "rank", "phrase") == [
        *[("en", 1, "z y"), ("en", 2, "é x"), ("en", 3, "～ v")],
        *[("und", 1, "p q"), ("und", 2, "r s")],
    ]


def test_returns_no_rows_without_frequent_phrases(spark):
    docs_df = make_documents_df(
        spark, [(1, None, None), (2, "", "en"), (3, " .,", "en")], "lang"
    )
    assert mine_collocations(docs_df).isEmpty()


@pytest.mark.parametrize(("max_bytes", "strangers"), [(1 << 20, 0.01), (64, 1)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_bytes, strangers
):
    members, non_members = np.random.default_rng(1).integers(
        -(2**63), 2**63 - 1, (2, 5000)
    )
    bloom_filter = BloomFilter.of(
        spark.createDataFrame(pa.table({"hash": members})), max_bytes
    )
    assert (
        bloom_filter.may_hold(members).all()
        and bloom_filter.may_hold(non_members).mean() <= strangers
    )
