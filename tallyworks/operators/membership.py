"""A Bloom filter predicate that approximates a semi join, to prune files before they are read.

Spark pushes filters on file name and modification time down to the directory listing, but applies
a join only after reading the files. The join keys are therefore encoded in a Bloom filter of
bounded size, which is embedded in the predicate as a literal.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BYTES = 4 << 20

_WORD_DTYPE = np.dtype(">u4")
_WORDS_PER_KEY = 2
# Offsets of the 5-bit hash fields that give a key's bit positions. The low bits select the word.
_SHIFTS = (34, 39, 44, 49, 54, 59)


def bloom_might_contain(
    keys: DataFrame, columns: Sequence[str], max_bytes: int = FILTER_BYTES
) -> Column:
    """Return a null-safe predicate that is true for rows whose ``columns`` match a row of ``keys``.

    The false positive rate is below 0.1% as long as ``max_bytes`` allows eight bytes per key, and
    rises gradually with more keys. ``keys`` is scanned twice.
    """
    num_words = max(
        min(keys.count() * _WORDS_PER_KEY, max_bytes // _WORD_DTYPE.itemsize), 1
    )
    key_hash = F.xxhash64(*columns)
    word_index = F.pmod(key_hash, F.lit(num_words)).cast("int")
    mask = reduce(
        lambda acc, shift: acc.bitwiseOR(_bit_mask(key_hash, shift)), _SHIFTS, F.lit(0)
    )

    word_masks = keys.groupBy(word_index).agg(F.bit_or(mask)).toArrow()
    words = np.zeros(num_words, _WORD_DTYPE)
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    word = F.substring(
        F.lit(words.tobytes()),
        word_index * _WORD_DTYPE.itemsize + 1,
        _WORD_DTYPE.itemsize,
    )
    return F.conv(F.hex(word), 16, 10).cast("bigint").bitwiseAND(mask) == mask


def _bit_mask(key_hash: Column, shift: int) -> Column:
    position = F.shiftright(key_hash, shift).bitwiseAND(31).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
