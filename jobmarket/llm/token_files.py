"""Store token ids as Parquet list columns, laid out for selective reads.

Each folder contains ``tokens.parquet``, with one file per shard sorted by document id, and
``shards.parquet``, which records each shard's offset in the global token stream. The latter is
written last and serves as the completion marker.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobmarket.llm.tasks import Batches, build_list_array, map_batches, iter_chunks
from jobmarket.llm.word_memo import (
    TOKEN_IDS_TYPE,
    TEXT_CHUNK_BYTES,
    WordTokenCache,
    preserves_special_tokens,
)
from jobmarket.operators.partitions import get_shuffle_partitions
from jobmarket.sources.tables import table_path, write_table

# Unicode normalization never composes two letters below this code point into one.
END_OF_CYRILLIC = 0x530


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, row group and page settings for token files.

    Dictionary encoding suits natural text, where a few ids dominate; delta encoding suits evenly
    distributed ids. Row groups are the unit of read parallelism. The page index stores min/max
    statistics for every page, so filters on ``doc_id`` can skip irrelevant pages.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 64 * 2**20
    page_bytes: int = 2**18
    page_rows: int = 256

    def options(self) -> dict[str, str | int | bool]:
        return {
            "compression": "zstd",
            # The v2 writer delta-encodes integers that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    layout: TokenFileLayout = TokenFileLayout(),
    shards: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each document with ``tokenizers``, append ``end_id``, and write to a new folder.

    ``by_word`` caches the encoding of each distinct word, which is much faster. Use it if the
    tokenizer splits on spaces and punctuation. ``shards`` defaults to the number of shuffle
    partitions. Null or empty text yields only ``end_id``. Null document ids sort first, and rows
    with duplicate ids are all written, ordered by text. Other columns are ignored.
    """
    sorted_docs = (
        documents.select(
            documents[id_column].cast("long").alias("doc_id"),
            documents[text_column].alias("text"),
        )
        .repartitionByRange(shards or get_shuffle_partitions(documents), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    encode = partial(_encode_shard, Path(tokenizer_path).read_bytes(), by_word, end_id)
    tokens = map_batches(
        sorted_docs, encode, "doc_id long, offset long, n_tokens long, ids array<int>"
    )
    tokens = tokens.withColumn("shard", F.spark_partition_id())
    path = table_path(folder, "tokens")
    tokens.write.options(**layout.options()).parquet(path)

    written_tokens = documents.sparkSession.read.schema(tokens.schema).parquet(path)
    shard_sizes = written_tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("shard_tokens")
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    write_table(shard_sizes.withColumn("shard_start", shard_start), folder, "shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)``, where ``start`` is the global token offset.

    Column pruning skips ``ids`` for queries that do not use it.
    """
    return _with_global_offsets(*_open(spark, folder))


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the range ``[start, stop)`` of the global token stream.

    Returns the same columns as ``read_token_files`` and reads only the overlapping shards.
    """
    tokens, shards = _open(spark, folder)
    shard_stop = F.col("shard_start") + F.col("shard_tokens")
    shards = shards.where((F.col("shard_start") < stop) & (shard_stop > start))
    min_shard, max_shard = shards.agg(F.min("shard"), F.max("shard")).first()
    slice_start = F.greatest("start", F.lit(start))
    n_tokens = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
    ids = F.slice(
        "ids", (slice_start - F.col("start") + 1).cast("int"), n_tokens.cast("int")
    )
    return (
        _with_global_offsets(
            tokens.where(F.col("shard").between(min_shard, max_shard)), shards
        )
        .where(n_tokens > 0)
        .select(
            "doc_id",
            slice_start.alias("start"),
            n_tokens.alias("n_tokens"),
            ids.alias("ids"),
        )
    )


def _open(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        spark.read.parquet(table_path(folder, name)) for name in ("tokens", "shards")
    ]


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    # Safe to broadcast: the shard index holds only two numbers per file.
    return tokens.join(
        F.broadcast(shards.select("shard", "shard_start")), "shard"
    ).select(
        "doc_id",
        (F.col("shard_start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def _encode_shard(
    definition: bytes, by_word: bool, end_id: int, batches: Batches
) -> Batches:
    encode = _load_encoder(definition, by_word)
    offset = 0
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_chunks(batch["text"], TEXT_CHUNK_BYTES):
            encoded = encode(texts)
            n_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(n_tokens - 1), end_id
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[: len(texts)],
                    "offset": offset + np.cumsum(n_tokens) - n_tokens,
                    "n_tokens": n_tokens,
                    "ids": build_list_array(ids, n_tokens),
                }
            )
            doc_ids = doc_ids[len(texts) :]
            offset = offset + len(ids)


@lru_cache(maxsize=1)
def _load_encoder(definition: bytes, by_word: bool) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder, cached per worker process so that tasks reuse its word cache."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str | None) -> list[int]:
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not (
        by_word and tokenizer.pre_tokenizer and preserves_special_tokens(added_tokens)
    ):
        return lambda texts: pa.array(
            [np.int32(encode(text)) for text in texts.to_pylist()], TOKEN_IDS_TYPE
        )

    # Normalization and pre-tokenization cost several times as much as the model. Their output is
    # predictable for plain alphabetic words, so those take a fast path straight to the model.
    char_mapping = (
        {} if any(map(str.isalpha, added_tokens)) else _build_char_mapping(tokenizer)
    )
    letters = re.escape("".join(filter(str.isalpha, char_mapping)))
    is_plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
    translation_table = str.maketrans(char_mapping)
    model = tokenizer.model

    def encode_word(word: str) -> list[int]:
        if is_plain_word(word):
            return [
                token.id for token in model.tokenize(word.translate(translation_table))
            ]
        return encode(word)

    return WordTokenCache(lambda words: list(map(encode_word, words))).encode


def _build_char_mapping(tokenizer: Tokenizer) -> dict[str, str]:
    """Map a leading space and each context-independent letter to its pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    space = "".join(pre_tokenize(" a")).removesuffix("a")
    letters = filter(str.isalpha, map(chr, range(END_OF_CYRILLIC)))
    char_mapping = {letter: "".join(pre_tokenize(letter)) for letter in letters}
    return {" ": space} | {
        letter: mapped
        for letter, mapped in char_mapping.items()
        if pre_tokenize(f" {letter}a{letter}{letter}")
        == [f"{space}{mapped}a{mapped}{mapped}"]
    }
