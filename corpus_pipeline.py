"""Training data pipeline: language filtering, deduplication, decontamination and sequence packing.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last preserve the input schema, including extra columns. Every stage accepts nulls in any column and
duplicate rows, as documented by its operator, and returns empty output for empty input. Very long
texts are not truncated, and ties between documents are broken by keeping the lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.documents import unique_column_name, repartition_by_id_range
from tallyworks.llm.language_id import filter_by_language, train_language_model
from tallyworks.llm.line_dedup import drop_common_lines
from tallyworks.llm.packing import bucket_sequences, decompose_documents
from tallyworks.llm.simhash import drop_near_duplicates
from tallyworks.llm.tokenizer import Tokenizer, get_tokenizer_path
from tallyworks.operators.frames import with_computed
from tallyworks.session import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or score below 0.5 for every trained language.

    The model is trained on the input's own labels; unlabeled documents can still pass the filter.
    """
    return filter_by_language(
        docs, train_language_model(docs.filter(~queries.held_out()))
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by ten or more documents, and recompute ``n_chars``.

    The first occurrence of each line is kept, so one copy of a heavily duplicated document stays
    intact. Documents left blank by the removal are dropped.
    """
    dropped_count_col = unique_column_name(docs, "lost_lines")
    cleaned = drop_common_lines(docs, keep_first=True, dropped=dropped_count_col)
    # Compute the text first so that the filter does not rebuild it.
    cleaned = with_computed(cleaned, "text", F.col("text"))
    cleaned = cleaned.filter(
        (F.col(dropped_count_col) == 0) | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.when(F.col(dropped_count_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        cleaned = cleaned.withColumn("n_chars", length)
    return cleaned.drop(dropped_count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster (3-word shingles, Hamming distance up to 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, queries.read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its ``token_ids`` and their checksum.

    Documents are sorted first, so those with unique ids get the same sequence ids on any cluster.
    """
    tokenizer = Tokenizer(get_tokenizer_path(queries.PACKING_VOCABULARY))
    sorted_docs = repartition_by_id_range(
        docs.select("doc_id", "text"), F.xxhash64("text")
    )
    sequences = bucket_sequences(
        decompose_documents(sorted_docs, tokenizer, queries.END_OF_DOCUMENT_ID)
    )
    with_checksum = sequences.withColumn("ids_crc32", F.crc32("token_ids"))
    return with_checksum.select(*queries.SEQUENCE_COLUMNS, "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training sequences.

    Each stage writes Parquet to a subdirectory named after it, which the next stage reads.
    ``output_dir`` defaults to a new directory in the shared scratch space.
    """
    base_dir = output_dir or new_scratch_path(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
