"""Pipeline from raw documents to token ids: filter, deduplicate, sanitize, mix and encode.

Each stage takes a session, the previous stage's output and the table directory.
All but the last preserve the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import mixing, pii
from jobmarket.llm.bpe import BytePairCodec
from jobmarket.llm.ngram_join import drop_near_duplicates
from jobmarket.llm.queries import (
    BYTE_TOKENIZER,
    SOURCE_WEIGHTS,
    quality_classifier,
    read_table,
)
from jobmarket.llm.word_memo import get_tokenizer_path
from jobmarket.sources.storage import new_temp_path
from jobmarket.sources.tables import write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table.

    Null text is treated as empty. If no documents are labelled, all rows are kept.
    """
    classifier = quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(classifier.accepts("text"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (lowest id). Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII in ``text`` and recompute ``n_chars``. Rows without PII are unchanged."""
    n_chars = F.when(F.size("spans") > 0, F.length("sanitized")).otherwise(
        F.col("row.n_chars")
    )
    row = (
        F.col("row").withField("text", F.col("sanitized")).withField("n_chars", n_chars)
    )
    return pii.sanitize(docs).select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep their id.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.apply_mix_plan(
        mixing.plan_mix(docs, weights, mixing.word_count("text"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, language, source and token ``ids``. Null text has no tokens."""
    token_ids = BytePairCodec(get_tokenizer_path(BYTE_TOKENIZER)).encode("text")
    encoded = docs.select("doc_id", "lang", "source", token_ids.alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", deduplicate),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to shared temp storage."""
    output_dir = new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
