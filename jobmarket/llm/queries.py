"""Queries that run the corpus operators on a directory of Parquet tables with verifiable output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import identifiers, mixing, pii, secret_scan, token_files
from jobmarket.llm.bpe import BytePairCodec
from jobmarket.llm.capture_index import build_index
from jobmarket.llm.embedding_dedup import find_near_duplicate_vectors
from jobmarket.llm.ngram_join import jaccard_join
from jobmarket.llm.quality import QualityClassifier, train_classifier
from jobmarket.llm.spans import filter_spans_by_kind, format_spans
from jobmarket.llm.warc import write_archives
from jobmarket.llm.word_memo import pack_token_ids, get_tokenizer_path
from jobmarket.sources.storage import checkpoint, new_temp_path
from jobmarket.sources.tables import find_table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(find_table_path(spark, data_dir, name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the classifier."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_classifier(documents: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a quality classifier, excluding the holdout set."""
    return train_classifier(documents, labels.where(~is_held_out(F.col("doc_id"))))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.8 over 5-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"), count_links=True)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, quality score and predicted label."""
    documents = read_table(spark, data_dir, "documents")
    classifier = quality_classifier(documents, read_table(spark, data_dir, "labels"))
    return documents.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        classifier.score("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = BytePairCodec(get_tokenizer_path(BYTE_TOKENIZER))
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(pack_token_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in shared storage and return their merged index entries."""
    output_dir = new_temp_path(spark, "warc")
    index = build_index(
        write_archives(read_table(spark, data_dir, "pages"), output_dir), output_dir
    )
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized source mix."""
    doc_sizes = checkpoint(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", mixing.word_count("text").alias("size")
        )
    )
    plan = mixing.plan_mix(
        doc_sizes,
        mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        F.col("size"),
    )
    n_sampled_words = F.col("row.size") * F.col("repeats")
    return plan.select(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "repeats",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII identifiers and of the terms that could reveal them."""
    findings = pii.sanitize(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return findings.select(
        "row.doc_id", *_span_summary_columns(F.col("spans"), identifiers.KINDS)
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to shared storage and return each document's offset, length and checksum."""
    output_dir = new_temp_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32(pack_token_ids("ids")).alias("ids_crc32")
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans that match a credential pattern or parse as a credential."""
    documents = read_table(spark, data_dir, "documents")
    findings = documents.select(
        "doc_id", secret_scan.find_secrets("text").alias("spans")
    )
    return findings.select(
        "doc_id", *_span_summary_columns(F.col("spans"), secret_scan.PATTERN_KINDS)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label by cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), group_column="label"
    )


def _span_summary_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    return [
        *(
            F.size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    ]
