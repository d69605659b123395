"""Queries that run each operator on a full table in a data directory, with production settings.

The results are reports: text and token outputs are replaced by digests.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.values import complex_literal
from tallyworks.llm.best_fit import chunk_documents, pack_best_fit
from tallyworks.llm.collocations import mine_collocations, select_top_collocations
from tallyworks.llm.decontamination import find_leaks, split_benchmark_items
from tallyworks.llm.documents import repartition_by_id_range
from tallyworks.llm.html_extraction import extract_main_text
from tallyworks.llm.language_id import identify_languages, train_language_model
from tallyworks.llm.licenses import scan_licenses
from tallyworks.llm.line_dedup import drop_common_lines
from tallyworks.llm.neighbours import nearest_neighbours
from tallyworks.llm.packing import bucket_sequences, decompose_documents
from tallyworks.llm.simhash import find_near_duplicates
from tallyworks.llm.substring_dedup import remove_duplicate_substrings
from tallyworks.llm.token_counts import count_tokens
from tallyworks.llm.tokenizer import Tokenizer, get_tokenizer_path
from tallyworks.llm.whitening import fit_whitening, filter_valid_embeddings, whiten
from tallyworks.session import materialize
from tallyworks.sources.filesystem import Folder

NUM_FOLDS = 5
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUERY_SAMPLE_INTERVAL = 100
SEQUENCE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
PHRASES_PER_LANGUAGE = 2000
# Embeddings are quantized to integers before whitening, with scale 1/1024 and a large zero point.
STEPS_PER_UNIT, ZERO_STEP = 1024, 100_000
BEST_FIT_VOCABULARY = "byte_bpe_50k.json"
BEST_FIT_END = 2

_SMALLEST_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning by key if it is too small to give every core a split."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if 2 * len(files) > num_cores:
        return df
    paths = (unquote(file).rpartition("/") for file in files)
    total_bytes = sum(Folder(spark, folder).size(file) for folder, _, file in paths)
    is_small = 2 * total_bytes <= num_cores * _SMALLEST_SPLIT_BYTES
    return df.repartition(num_cores, df.columns[0]) if is_small else df


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return split_benchmark_items(
        spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    )


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language model training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training split's labels."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its checksum."""
    tokenizer = Tokenizer(get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir))
    chunks = decompose_documents(
        read_table(spark, data_dir, "documents"), tokenizer, END_OF_DOCUMENT_ID
    )
    extra_columns = {
        "ids_crc32": F.crc32("token_ids"),
        "serial": F.monotonically_increasing_id(),
    }
    digests = materialize(chunks.withColumns(extra_columns).drop("token_ids"))
    partitioned = repartition_by_id_range(digests, "serial").drop("serial")
    return bucket_sequences(partitioned).select(*SEQUENCE_COLUMNS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every contaminated (document, benchmark item) pair, with evidence of the leak."""
    return find_leaks(
        read_table(spark, data_dir, "documents"), read_benchmark(spark, data_dir)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over a 4096-token context window."""
    tokenizer = Tokenizer(get_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir))
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer).selectExpr(
        "doc_id",
        "bigint(ifnull(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with exact matches reported separately."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 35+ words; report word counts and a hash of each cleaned text."""
    cleaned = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10+ documents; report line counts and a hash of each cleaned text."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "ifnull(text, '') AS text"
    )
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    with_line_counts = docs.withColumn("n_lines", newline_count.cast("bigint") + 1)
    cleaned = drop_common_lines(with_line_counts, dropped="n_dropped")
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language (up to five words, 100+ occurrences)."""
    phrases = mine_collocations(read_table(spark, data_dir, "documents"))
    ranked = select_top_collocations(phrases, PHRASES_PER_LANGUAGE)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quantized embedding's first eight whitened components, one per row, with checks.

    ``deviation`` is the vector's exact squared distance from the mean, scaled by n squared; it is
    null on bigint overflow. ``identity_error`` is computed from the whitened rows.
    """
    quantize_expr = (
        f"transform(embedding, c -> floor({STEPS_PER_UNIT} * double(c)) + {ZERO_STEP})"
    )
    embeddings = filter_valid_embeddings(read_table(spark, data_dir, "embeddings"))
    quantized = embeddings.selectExpr("vec_id", f"{quantize_expr} AS embedding")
    whitening = fit_whitening(quantized)
    dimension_sums = (
        quantized.select(F.posexplode("embedding")).groupBy("pos").sum("col")
    )
    sums = complex_literal(
        [total for _, total in sorted(dimension_sums.collect())], "array<bigint>"
    )
    n = F.lit(whitening.rows).cast("bigint")
    scaled_diffs = F.zip_with(
        "embedding", sums, lambda x, s: F.try_multiply(n, F.zeroifnull(x)) - s
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.expr("0L"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    whitened = whiten(quantized, whitening).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    whitened = materialize(whitened)
    explained_variance = complex_literal(whitening.explained.tolist(), "array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(explained_variance, "pos").alias("explained"),
        F.lit(_compute_whitening_error(whitened, len(whitening.variances))).alias(
            "identity_error"
        ),
    )


def _compute_whitening_error(df: DataFrame, num_components: int) -> float:
    """Return the maximum absolute error between the ``whitened`` covariance and the identity."""
    errors = [
        f"abs(covar_pop(whitened[{i}], whitened[{j}]) - {int(i == j)})"
        for i, j in combinations_with_replacement(range(num_components), 2)
    ]
    return max(df.selectExpr(*errors).first()) if errors else 0.0


def best_fit_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in best-fit 1024-token sequences and its checksum."""
    tokenizer = Tokenizer(get_tokenizer_path(BEST_FIT_VOCABULARY, tokenizer_dir))
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), tokenizer, BEST_FIT_END
    )
    return pack_best_fit(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )
