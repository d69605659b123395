"""Document keys, plus partitioning and join helpers that handle data skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"
NUM_SALTS = 1024


def document_key(docs: DataFrame) -> Column:
    """Build a composite key from the document id and a content hash.

    The hash distinguishes documents with null or reused ids. Duplicate rows get the same key.
    """
    doc_id = docs["doc_id"].cast("bigint")
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64(doc_id, docs["text"]).alias("digest")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def repartition_by_id_range(df: DataFrame, tie_breaker: Column | str) -> DataFrame:
    """Range-partition by ``doc_id``. Rows with a null or reused id may span several partitions."""
    return df.repartitionByRange("doc_id", tie_breaker)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a possibly skewed DataFrame to a lookup table with one row per join key.

    Each key's rows are distributed over ``NUM_SALTS`` salts by hashing ``spread_by``. Lookup rows
    are replicated only for the salts that occur, which avoids needless copies for rare keys.
    ``df`` is read twice.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")
