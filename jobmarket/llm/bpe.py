"""Byte-level byte-pair encoding (BPE) and decoding that matches the ``tokenizers`` library.

That library is used only for pre-tokenization, so both implementations classify letters the same
way regardless of Unicode version. Merging and decoding are implemented in this module.
"""

import heapq
import json
import re
import sys
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from jobmarket.llm.tasks import (
    apply_arrow_udf,
    limit_arrow_batch_size,
    build_list_array,
    iter_chunks,
)
from jobmarket.llm.word_memo import WordTokenCache, preserves_special_tokens

NO_MERGE_RANK = sys.maxsize
# Scanning is quadratic in word length, so longer words use a heap of merge ranks.
MAX_SCAN_WORD_LENGTH = 128
TOKEN_ID_BATCH_SIZE = 2**20
# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BytePairCodec:
    """Encode and decode columns using a tokenizer JSON file, which only the driver needs.

    Null and empty strings produce no token ids. Special tokens map to their ids and round-trip.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self.definition = Path(tokenizer_path).read_bytes()
        _check_supported(json.loads(self.definition))

    def encode(self, text: Column | str) -> Column:
        limit_arrow_batch_size(SparkSession.active())
        return apply_arrow_udf(
            lambda texts: _load_vocabulary(self.definition).encode(texts),
            "array<int>",
            text,
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids, skipping unknown or null ids and replacing invalid UTF-8 with U+FFFD."""
        return apply_arrow_udf(
            lambda id_lists: _load_vocabulary(self.definition).decode(id_lists),
            "string",
            token_ids,
        )


class MergeTable:
    """Lookup tables from token id pair to merge rank, and from rank to merged token id."""

    def __init__(self, vocabulary: dict[str, int], pairs: list[list[str]]) -> None:
        self.ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)
        }
        self.results = [vocabulary[a + b] for a, b in pairs]

    def apply(self, token_ids: list[int]) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost on ties, until no merges remain."""
        return (
            self.by_scan(token_ids)
            if len(token_ids) <= MAX_SCAN_WORD_LENGTH
            else self.by_heap(token_ids)
        )

    def by_scan(self, token_ids: list[int]) -> list[int]:
        """Apply merges by repeatedly scanning a list of adjacent pair ranks for the minimum."""
        get_rank = self.ranks.get
        pair_ranks = [get_rank(pair, NO_MERGE_RANK) for pair in pairwise(token_ids)]
        while pair_ranks and (min_rank := min(pair_ranks)) != NO_MERGE_RANK:
            pos = pair_ranks.index(min_rank)
            token_ids[pos] = merged_id = self.results[min_rank]
            del token_ids[pos + 1], pair_ranks[pos]
            if pos > 0:
                pair_ranks[pos - 1] = get_rank(
                    (token_ids[pos - 1], merged_id), NO_MERGE_RANK
                )
            if pos < len(pair_ranks):
                pair_ranks[pos] = get_rank(
                    (merged_id, token_ids[pos + 1]), NO_MERGE_RANK
                )
        return token_ids

    def by_heap(self, token_ids: list[int]) -> list[int]:
        slots: list[int | None] = [None, *token_ids, None]
        prev_pos = list(range(-1, len(slots) - 1))
        next_pos = list(range(1, len(slots) + 1))

        def get_pair_rank(pos: int) -> int:
            return self.ranks.get((slots[pos], slots[next_pos[pos]]), NO_MERGE_RANK)

        heap = sorted((get_pair_rank(pos), pos) for pos in range(1, len(token_ids)))
        while heap and heap[0][0] != NO_MERGE_RANK:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                slots[pos], slots[next_pos[pos]] = self.results[rank], None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left in (prev_pos[pos], pos):
                    if (new_rank := get_pair_rank(left)) != NO_MERGE_RANK:
                        heapq.heappush(heap, (new_rank, left))
        return [token_id for token_id in slots if token_id is not None]


class _Vocabulary:
    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        self.ids = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(self.ids, pairs)
        self.special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.encode = WordTokenCache(
            lambda texts: list(map(self._encode_text, texts))
        ).encode
        self.contents = self._contents_by_id()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unknown_id, texts = len(self.contents) - 1, []
        for chunk in iter_chunks(id_lists, TOKEN_ID_BATCH_SIZE):
            token_ids = chunk.flatten().fill_null(unknown_id).to_numpy()
            token_bytes = self.contents.take(
                np.where(
                    (token_ids < 0) | (token_ids > unknown_id), unknown_id, token_ids
                )
            )
            lengths = chunk.value_lengths().fill_null(0).to_numpy()
            joined = pc.binary_join(
                build_list_array(token_bytes, lengths), b""
            ).to_pylist()
            texts.append(
                pa.array([raw.decode(errors="replace") for raw in joined], pa.string())
            )
        return pa.concat_arrays(texts)

    def _encode_text(self, text: str) -> list[int]:
        token_ids = []
        for segment in self.special.split(text):
            if segment in self.special_ids:
                token_ids.append(self.special_ids[segment])
                continue
            for word, _ in self.split(segment):
                token_ids += self.merges.apply([self.ids[char] for char in word])
        return token_ids

    def _contents_by_id(self) -> pa.Array:
        """Return token bytes indexed by id, with a trailing empty entry for unknown ids."""
        non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, 0x100))
        bytes_by_id = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in self.ids.items()
        }
        bytes_by_id |= {i: token.encode() for token, i in self.special_ids.items()}
        return pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)], pa.binary()
        )


@lru_cache(maxsize=1)
def _load_vocabulary(definition: bytes) -> _Vocabulary:
    """Load the vocabulary, cached per worker process so its word cache is reused across tasks."""
    return _Vocabulary(json.loads(definition))


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token.get(flag)
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
        or not preserves_special_tokens(
            token["content"] for token in definition["added_tokens"]
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
