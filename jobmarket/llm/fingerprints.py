"""Text fingerprints based on consistent weighted sampling (weighted MinHash).

A text is treated as a bag of lowercase words weighted by term frequency. Each sample selects a word
and a quantized weight level. Two texts produce the same sample with probability equal to their
generalized Jaccard similarity: the sum of minimum weights over the sum of maximum weights. See
Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmarket.llm.hashing import MULTIPLIERS, hash_words, mix_bits
from jobmarket.llm.tasks import apply_arrow_udf, build_list_array, iter_chunks

# With 16 bits, two different samples collide with probability 1/65,536.
SAMPLE_DTYPE = np.dtype("<u2")
TEXT_BATCH_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Fingerprinter:
    """Computes weighted MinHash fingerprints with ``samples`` values each.

    Fingerprints are only comparable when built with the same settings. Each depends only on its own
    text. Nulls and texts without words produce an all-zero fingerprint.
    """

    samples: int = 128
    seed: int = 0

    def of_text(self, text: Column | str) -> Column:
        """Return the fingerprint of a text as a binary column."""
        return apply_arrow_udf(self._of_texts, "binary", text)

    def of_each(self, texts: Column | str) -> Column:
        """Return a fingerprint for each text in an array, such as the versions of a document.

        Content shared between texts is hashed only once. A null array produces an empty array.
        """

        def fingerprint_lists(text_lists: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(text_lists).fill_null(0).to_numpy()
            return build_list_array(self._of_texts(text_lists.flatten()), lengths)

        return apply_arrow_udf(fingerprint_lists, "array<binary>", texts)

    def _of_texts(self, texts: pa.Array) -> pa.Array:
        fingerprints = []
        for chunk in iter_chunks(texts, TEXT_BATCH_BYTES):
            encoded = chunk.fill_null("").dictionary_encode()
            samples = self._sample(encoded.dictionary)[encoded.indices.to_numpy()]
            fingerprints.extend(row.tobytes() for row in samples)
        return pa.array(fingerprints, pa.binary())

    def _sample(self, texts: pa.Array) -> np.ndarray:
        """Return a row of samples per text, reusing hashes for repeated (word, weight) pairs."""
        tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        n_words = max(len(words.dictionary), 1)

        entries, counts = np.unique(
            text_indices * n_words + words.indices.to_numpy(), return_counts=True
        )
        nonempty_rows, offsets = np.unique(entries // n_words, return_index=True)
        terms, term_indices = np.unique(
            counts * n_words + entries % n_words, return_inverse=True
        )
        hashes = hash_words(words.dictionary.cast(pa.large_binary()).to_pylist())
        keys = mix_bits(hashes, self.seed)[terms % n_words]
        log_weights = np.log(terms // n_words).astype(np.float32)

        samples = np.zeros((len(texts), self.samples), SAMPLE_DTYPE)
        for sample_index in range(self.samples):
            weighted_hashes = _compute_weighted_hashes(keys, log_weights, sample_index)
            samples[nonempty_rows, sample_index] = np.minimum.reduceat(
                weighted_hashes.take(term_indices), offsets
            )
        return samples


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""
    offsets = F.sequence(F.lit(1), F.length(left), F.lit(SAMPLE_DTYPE.itemsize))

    def samples_match(offset: Column) -> Column:
        width = SAMPLE_DTYPE.itemsize
        return F.substring(left, offset, width) == F.substring(right, offset, width)

    return F.array_size(F.filter(offsets, samples_match)) / F.array_size(offsets)


def _compute_weighted_hashes(
    keys: np.ndarray, log_weights: np.ndarray, sample_index: int
) -> np.ndarray:
    """Hash each weighted word for one sample. The low bits of the minimum hash become the sample.

    The random variates depend only on the word and the sample index, never on the weight.
    """
    bits = mix_bits(keys, sample_index)
    uniform = (bits.view(np.uint16) + np.float32(0.5)) * np.float32(2**-16)
    # The negative logarithm of the product of two uniform variates is a Gamma(2, 1) variate.
    spacing, scale = (
        -np.log(uniform[offset::4] * uniform[offset + 1 :: 4]) for offset in (0, 2)
    )
    bits ^= bits >> 32
    bits *= MULTIPLIERS[0]
    high_bits = (bits >> 32).astype(np.uint32)
    shift = (high_bits >> 8).astype(np.float32) * np.float32(2**-24)
    level = np.floor(log_weights / spacing + shift)

    # Positive floats sort like their bit patterns, so the score can be a uint64's upper 32 bits.
    packed = np.empty(len(keys), [("name", "<u4"), ("bid", "<f4")])
    packed["bid"] = scale * np.exp(spacing * (shift - level - 1))
    packed["name"] = high_bits + level.astype(np.uint32)
    return packed.view("<u8")
