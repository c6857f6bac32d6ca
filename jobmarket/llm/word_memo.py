"""Tokenization with a per-worker word cache, so repeated words cost only a lookup."""

import os
import re
import string
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from jobmarket.llm.tasks import apply_arrow_udf, iter_chunks

TOKEN_IDS_TYPE = pa.list_(pa.int32())
MAX_CACHE_BYTES = 48 * 2**20
TEXT_CHUNK_BYTES = 8 * 2**20
UNCACHED_CHUNK_BYTES = 2**16
MAX_WHITESPACE_CODE_POINT = 0x3000
# Punctuation that ends a word. Excludes characters used in special tokens.
PUNCTUATION = b'!"#$%&()*+,-.:;=?'


class WordTokenCache:
    """Cache of token ids by word, bounded by ``max_bytes``. Evicted words are re-encoded.

    Results are exact for any tokenizer whose tokens never span a non-whitespace character and a
    following space, or a letter and following punctuation.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[Sequence[int]]],
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self.encode_words = encode_words
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text; null yields an empty list."""
        chunks = iter_chunks(texts, TEXT_CHUNK_BYTES)
        return pa.concat_arrays([self._encode_part(chunk) for chunk in chunks])

    def _encode_part(self, texts: pa.Array) -> pa.Array:
        words, text_starts = _split_into_words(texts.fill_null("").cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        ids_by_word = self.ids.take(cache_indices).take(dict_encoded.indices)
        self._forget_latest()
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_starts), ids_by_word.values
        )

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's index in the cache."""
        # Probe with the cached words so the hash table is only as large as the current chunk's.
        matches = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(new_words)) + len(self.words)
        new_ids = [
            pa.array(self.encode_words(chunk.to_pylist()), TOKEN_IDS_TYPE)
            for chunk in iter_chunks(new_words, UNCACHED_CHUNK_BYTES)
        ]
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = pa.concat_arrays([self.ids, *new_ids])
        return cache_indices

    def _forget_latest(self) -> None:
        """Evict the newest entries until the cache fits; earlier words tend to be more frequent."""
        while len(self.words) and self.words.nbytes + self.ids.nbytes > self.max_bytes:
            n_retained = len(self.words) * 3 // 4
            self.words, self.ids = self.words[:n_retained], self.ids[:n_retained]


def preserves_special_tokens(tokens: Iterable[str]) -> bool:
    """Return whether the cache's word splitting leaves all of these special tokens intact."""
    word_boundary = re.compile(f" |[A-Za-z][{re.escape(PUNCTUATION.decode())}]")
    return not any(map(word_boundary.search, tokens))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def pack_token_ids(ids: Column | str) -> Column:
    """Pack token ids as little-endian unsigned 32-bit integers; null yields empty bytes."""

    def pack(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy().astype("<i4", copy=False)
        end_offsets = (
            np.cumsum(lists.value_lengths().fill_null(0).to_numpy()) * values.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(np.r_[0, end_offsets].astype(np.int32)),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(lists), buffers)

    return apply_arrow_udf(pack, "binary", ids)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the two-byte UTF-8 suffixes that may end in whitespace."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(MAX_WHITESPACE_CODE_POINT + 1))):
        *prefix, last_byte = space.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


_ENDS_IN_WHITESPACE = _build_whitespace_suffix_table()
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_WORD_DELIMITER = np.isin(np.arange(256), list(b" " + PUNCTUATION))


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no token can span, without copying the string data.

    Returns the words and each text's start index among them, followed by the last text's end.
    """
    _, offsets, content = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(content, np.uint8)[text_offsets[0] : text_offsets[-1]]
    delim_pos = np.flatnonzero(_IS_WORD_DELIMITER[data[2:]]).astype(np.int32) + 2
    prev_bytes = data[delim_pos - 1]
    after_letter = _IS_LETTER[prev_bytes]
    is_first_space = (data[delim_pos] == ord(" ")) & ~_ENDS_IN_WHITESPACE[
        data[delim_pos - 2], prev_bytes
    ]
    word_offsets = delim_pos[after_letter | is_first_space] + text_offsets[0]
    insert_indices = np.searchsorted(word_offsets, text_offsets)
    word_offsets = np.insert(word_offsets, insert_indices, text_offsets)
    words = pa.Array.from_buffers(
        pa.string(), len(word_offsets) - 1, [None, pa.py_buffer(word_offsets), content]
    )
    return words, insert_indices + np.arange(len(text_offsets))
