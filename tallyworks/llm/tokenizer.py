"""Wrapper for public subword tokenizers that encodes distinct pre-tokens instead of full texts.

A *pre-token* is roughly a word with its leading whitespace. Texts are split before every space or
newline that follows a non-whitespace character, and before punctuation that follows a letter. Most
tokenizers never merge across these boundaries, so a text's ids are the concatenated ids of its
pre-tokens. Split rules that conflict with the vocabulary or fail validation on the probe texts are
disabled. In the worst case each text is a single pre-token, which is slower but still exact.

Some tokenizers ignore case and whitespace. If validation confirms this, *plain* words (ASCII
letters only) are cached in lowercase and passed directly to the subword model.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tallyworks.llm.arrays import from_bytes, counts_to_offsets, to_bytes
from tallyworks.llm.hash_table import KEY_BYTES, MISSING, ShortKeyTable
from tallyworks.llm.long_texts import PART_BYTES, chunk_texts
from tallyworks.llm.workers import slices

CACHE_ENTRIES = 1 << 20

_ENCODE_BATCH_SIZE = 1024
# SentencePiece represents spaces with this character and treats it as a space in its input.
_SPACE_MARK = "▁"
_WHITESPACE_BYTES = [
    c.encode() for c in map(chr, range(0x3001)) if c.isspace() or c == _SPACE_MARK
]
_SEPARATORS = " \n"
_PROBE_TEXTS = [
    "One of the  two  isn't 12,345.\nÜber\n\n  naïve ́x;\r\n\t日本 語 ▁ <s> end ",
    " ".join(f"word{mark} Z{mark}{mark}s" for mark in string.punctuation),
    " led by a space\n",
    "\nA",
    "Plain words\nSHOUTED  unpronounceable",
    " ",
]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Tokenizer:
    """Tokenizer loaded from a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file.

    No special tokens are added. The file is read once on the driver, and the model is serialized
    to the executors with this object.
    """

    def __init__(self, path: str, cache_entries: int = CACHE_ENTRIES) -> None:
        self._cache_entries = cache_entries
        self._lead = ""
        self._guard = ""
        if path.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(
                model_proto=Path(path).read_bytes()
            )
            pieces = model.id_to_piece(list(range(model.get_piece_size())))
            vocab = [piece.replace(_SPACE_MARK, " ") for piece in pieces]
            # The model may add a dummy prefix space, which must appear only once per text. Encode
            # pre-tokens with a sentinel newline prefix instead, then strip the sentinel's ids.
            self._lead = " " * model.normalize("a").startswith(_SPACE_MARK)
            self._guard = "\n"
        else:
            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            vocab = [model.decode([i], False) for i in range(model.get_vocab_size())]
        self._model, vocab_text = model, "\t".join(vocab)
        self._gaps = "".join(
            set(_SEPARATORS) - set(re.findall(r"(?<=\S)\s", vocab_text))
        )
        self._marks = "".join(
            set(string.punctuation) - set(re.findall("(?<=[A-Za-z]).", vocab_text))
        )
        self._takes_plain_words = isinstance(model, tokenizers.Tokenizer) and not any(
            token.content.strip().isalpha()
            for token in model.get_added_tokens_decoder().values()
        )
        if not self._passes_trial():
            self._takes_plain_words = False
        if not self._passes_trial():
            self._marks = ""
        if not self._passes_trial():
            self._gaps = self._lead = self._guard = ""

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_cache"}

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a binary array of pre-tokens and per-text offsets. Null texts have no pre-tokens."""
        return self._cut(self._led(texts))

    def stretches(
        self, texts: pa.Array, part_bytes: int = PART_BYTES
    ) -> tuple[Iterator[tuple[pa.Array, np.ndarray]], np.ndarray]:
        """Return an iterator of pre-token batches and the index of each text's first chunk.

        Very long texts are chunked at existing pre-token boundaries, so the pre-tokens match those
        of ``pre_tokens``. Each batch holds its pre-tokens and per-chunk offsets into them.
        """
        not_after_whitespace = b"".join(
            b"(?<!%s)" % re.escape(character) for character in _WHITESPACE_BYTES
        )
        separator_pattern = (
            b"|".join(re.escape(sep.encode()) for sep in self._gaps) or b"(?!)"
        )
        boundary_pattern = re.compile(
            b"(?=%s)%s" % (separator_pattern, not_after_whitespace)
        )
        chunks, offsets = chunk_texts(self._led(texts), boundary_pattern, part_bytes)
        return (
            self._cut(chunks[batch_slice])
            for batch_slice in slices(chunks) or [slice(0)]
        ), offsets

    def encode_distinct(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Encode already deduplicated pre-tokens using this worker's bounded cache."""
        if not self._takes_plain_words:
            return self._through_cache(pre_tokens)
        words = pc.ascii_lower(
            pc.ascii_ltrim(pre_tokens.view(pa.large_string()), _SEPARATORS)
        )
        normalized = pc.if_else(
            pc.ascii_is_alpha(words), words.view(pre_tokens.type), pre_tokens
        )
        dict_encoded = normalized.dictionary_encode()
        return self._through_cache(dict_encoded.dictionary).take(dict_encoded.indices)

    def encode(
        self, texts: pa.Array, part_bytes: int = PART_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and per-text offsets into them."""
        batches, chunk_offsets = self.stretches(texts, part_bytes)
        ids, counts = [], []
        for pre_tokens, offsets in batches:
            dict_encoded = pre_tokens.dictionary_encode()
            id_lists = self.encode_distinct(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            ids.append(id_lists.flatten().to_numpy())
            counts.append(np.diff(id_lists.offsets.to_numpy()[offsets]))
        return (
            np.concatenate(ids),
            counts_to_offsets(np.concatenate(counts))[chunk_offsets],
        )

    def _led(self, texts: pa.Array) -> pa.Array:
        if not self._lead:
            return texts
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._lead)
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        sep_positions, punct_positions = (
            np.flatnonzero(_is_one_of(data, chars))
            for chars in (self._gaps, self._marks)
        )
        is_boundary[sep_positions[_follows_non_whitespace(data, sep_positions)]] = True
        is_boundary[
            punct_positions[_is_one_of(data[punct_positions - 1], string.ascii_letters)]
        ] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_bytes(data, boundaries), np.searchsorted(boundaries, text_offsets)

    @cached_property
    def _cache(self) -> _PreTokenCache:
        return _PreTokenCache(self._cache_entries)

    def _through_cache(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        cache = self._cache
        row_indices = cache.rows.lookup(pre_tokens)
        is_hit = row_indices != MISSING
        misses = pre_tokens.filter(~is_hit)
        cached_ids = cache.ids.take(row_indices[is_hit])
        new_ids = self._encode_anew(misses)
        cache.add(misses, new_ids)
        if not cache.rows.room:
            del self._cache
        return _interleave(is_hit, cached_ids, new_ids)

    def _encode_anew(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        words = pre_tokens.view(pa.large_string())
        is_plain = pc.ascii_is_alpha(words).to_numpy(False) & self._takes_plain_words
        tokenize_word = self._model.model.tokenize if self._takes_plain_words else None
        plain_tokens = map(tokenize_word, words.filter(is_plain).to_numpy(False))
        plain_ids = _to_list_array(
            [token.id for token in tokens] for tokens in plain_tokens
        )
        non_plain = pre_tokens.filter(~is_plain).to_numpy(False)
        prefixed_ids = self._library_ids(
            [self._guard + raw.decode(errors="replace") for raw in non_plain]
        )
        sentinel_length = len(self._library_ids([self._guard])[0])
        return _interleave(
            is_plain, plain_ids, pc.list_slice(prefixed_ids, sentinel_length)
        )

    def _library_ids(self, texts: list[str]) -> pa.LargeListArray:
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        batches = map(list, batched(texts, _ENCODE_BATCH_SIZE))
        if isinstance(self._model, tokenizers.Tokenizer):
            encode = partial(self._model.encode_batch_fast, add_special_tokens=False)
            return _to_list_array(
                encoding.ids for batch in batches for encoding in encode(batch)
            )
        return _to_list_array(
            ids for batch in batches for ids in self._model.encode(batch, num_threads=1)
        )

    def _passes_trial(self) -> bool:
        ids, offsets = self.encode(pa.array(_PROBE_TEXTS))
        vars(self).pop("_cache", None)
        return pa.LargeListArray.from_arrays(offsets, ids).equals(
            self._library_ids(_PROBE_TEXTS)
        )


class _PreTokenCache:
    """Cache of token ids for short pre-tokens, with a hash table from pre-token to row index."""

    def __init__(self, entries: int) -> None:
        self.rows = ShortKeyTable(entries)
        self.ids = _to_list_array([])

    def add(self, pre_tokens: pa.Array, ids: pa.LargeListArray) -> None:
        is_short = pc.less_equal(pc.binary_length(pre_tokens), KEY_BYTES)
        self.rows.add(pre_tokens.filter(is_short), len(self.ids) + np.arange(len(ids)))
        self.ids = pa.concat_arrays([self.ids, ids.filter(is_short)])


def _to_list_array(rows: Iterable[list[int]]) -> pa.LargeListArray:
    ids, offsets = [], [0]
    for row in rows:
        ids += row
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))


def _interleave(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Interleave two arrays, taking the next value from ``first`` where ``mask`` is true."""
    indices = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first, second]).take(indices)


def _is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions not preceded by a UTF-8 whitespace character."""
    padded = np.concatenate([np.zeros(4, np.uint8), data])
    preceding_bytes = np.ndarray(len(data) + 1, ">u4", padded, strides=1)[
        positions
    ].astype(np.uint32)
    is_whitespace = np.zeros(len(positions), bool)
    for size in (1, 2, 3):
        codes = [
            int.from_bytes(character)
            for character in _WHITESPACE_BYTES
            if len(character) == size
        ]
        suffixes = preceding_bytes & (256**size - 1)
        candidates = np.flatnonzero((suffixes >= min(codes)) & (suffixes <= max(codes)))
        is_whitespace[candidates] |= np.isin(suffixes[candidates], codes)
    return ~is_whitespace
