"""End-to-end test that each pipeline stage processes the output of the previous stage."""

from __future__ import annotations

import random
import zlib
from array import array

import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from tallyworks.llm.tokenizer import get_tokenizer_path
from tests.llm.support import make_documents_df, generate_text


def test_pipeline_drops_documents_at_expected_stages_and_packs_clean_ones(
    spark, tmp_path
):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    languages = ["ka", "el"] * 10
    clean_texts = {
        n: generate_text(rng, 600 if n else 20_000, lang)
        for n, lang in enumerate(languages)
    }
    input_rows = [
        (n, f"{clean_texts[n]}\nShare this page", lang)
        for n, lang in enumerate(languages)
    ]
    clean_texts |= {
        0: input_rows[0][1],
        None: generate_text(rng, 100),
        400: f"{generate_text(rng, 50)}\n\nThe end",
    }
    input_rows += [(doc_id, clean_texts[400], "ka") for doc_id in range(400, 412)]
    input_rows += [
        (None, clean_texts[None], None),
        input_rows[3],
        (100, None, "ka"),
        (101, "", None),
        (102, "12 34 !!", "el"),
        (200, clean_texts[2].upper(), "ka"),
        (201, f"{clean_texts[0]} kaki", None),
        (
            300,
            f"{generate_text(rng, 200)} {benchmark_text} {generate_text(rng, 200)}",
            "ka",
        ),
    ]
    docs_df = make_documents_df(spark, input_rows, "lang").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = pa.table({"item_id": [1, None], "text": [benchmark_text, None]})
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")

    sequences = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "stages")
    ).collect()

    remaining_ids = {row[0] for row in input_rows}
    dropped_by_stage = []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = pq.read_table(tmp_path / "stages" / stage_name)
        assert stage_output.column_names == docs_df.columns
        dropped_by_stage.append(remaining_ids - set(stage_output["doc_id"].to_pylist()))
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [
        {100, 101, 102},
        set(range(401, 412)),
        {200, 201},
        {300},
    ]
    assert len(stage_output) == len(clean_texts)
    assert {
        d["doc_id"]: (d["text"], d["n_chars"], d["kept"])
        for d in stage_output.to_pylist()
    } == {n: (text, len(text), "mine") for n, text in clean_texts.items()}

    tokens_by_doc = {n: [] for n in clean_texts}
    for chunk in sorted(sequences, key=lambda chunk: chunk.start):
        assert chunk.ids_crc32 == zlib.crc32(chunk.token_ids)
        tokens_by_doc[chunk.doc_id] += array("I", bytes(chunk.token_ids))
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in clean_texts.items()
    }
    sorted_chunks = sorted(
        sequences, key=lambda c: (-c.length, c.doc_id is not None, c.doc_id, c.start)
    )
    assert [chunk.sequence_id for chunk in sorted_chunks] == list(range(len(sequences)))
