"""An interpretable, rule-based quality classifier over document-level text statistics.

Scoring is a single column expression, so it needs no shuffle and no Python on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.arrays import let
from jobmarket.llm.rule_ensemble import RuleEnsemble, fit_rules

MAX_TRAINING_ROWS = 30_000


@dataclass(frozen=True)
class QualityClassifier:
    rules: RuleEnsemble

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string."""
        return let(text_statistics(text), self.rules.probability)

    def accepts(self, text: Column | str, min_score: float = 0.5) -> Column:
        return self.score(text) >= min_score


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on documents joined by id to ``labels`` of 1 (high quality) or 0.

    Samples at most ``max_training_rows`` documents by a seeded hash of the id and collects only
    their features to the driver. Null ids, non-binary labels and ids with conflicting labels are
    ignored, and duplicate ids count once. With no training data, every text scores 0.5.
    """
    texts = documents.select(
        documents[id_column].alias("id"), documents[text_column].alias("text")
    )
    sampled_labels = (
        labels.select(
            labels[id_column].alias("id"),
            labels[label_column].cast("int").alias("mark"),
        )
        .where(F.col("mark").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("mark").alias("label"))
        .where(F.col("label").isin(0, 1))
        .join(texts.select("id"), "id", "semi")
        .orderBy(F.xxhash64(F.lit(seed), "id"), "id")
        .limit(max_training_rows)
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "id")
        .select("id", "label", text_statistics("text").alias("statistics"))
        .groupBy("id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .select("id", "label", "statistics.*")
        .toArrow()
        .sort_by("id")
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names[2:]}
    return QualityClassifier(fit_rules(features, sample["label"].to_numpy(), seed=seed))


def text_statistics(text: Column | str) -> Column:
    """Return a struct of language-agnostic length, repetition and character-class features.

    Features are never null: ratios over empty input are 0.
    """
    text = F.coalesce(text, F.lit(""))
    parts = F.struct(
        F.length(text).alias("n_chars"),
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        # This strips most of the text, which keeps the character-class counts cheap.
        F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("unusual"),
    )
    return let(parts, _statistics_of)


def _statistics_of(parts: Column) -> Column:
    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def count_chars(pattern: str) -> Column:
        return F.length(F.regexp_replace(parts["unusual"], f"[^{pattern}]+", ""))

    def duplicate_ratio(items: Column) -> Column:
        return safe_ratio(
            F.size(items) - F.size(F.array_distinct(items)), F.size(items)
        )

    n_chars = parts["n_chars"]
    words = parts["words"]
    lines = parts["lines"]
    n_words, n_lines = F.size(words), F.size(lines)
    short_words = F.filter(words, lambda word: F.length(word) <= 3)
    punctuated_lines = F.filter(
        lines, lambda line: F.substring(line, -1, 1).isin(".", "!", "?")
    )
    features = {
        "words": n_words,
        "chars_per_word": safe_ratio(n_chars, n_words),
        "words_per_line": safe_ratio(n_words, n_lines),
        "short_word_share": safe_ratio(F.size(short_words), n_words),
        "repeated_word_share": duplicate_ratio(words),
        "repeated_line_share": duplicate_ratio(lines),
        "closed_line_share": safe_ratio(F.size(punctuated_lines), n_lines),
        "capital_share": safe_ratio(count_chars(r"\p{Lu}"), n_chars),
        "digit_share": safe_ratio(count_chars(r"\p{N}"), n_chars),
        "symbol_share": safe_ratio(
            F.length(parts["unusual"]) - count_chars(r"\p{L}\p{N}.,"), n_chars
        ),
        "stops_per_word": safe_ratio(count_chars("."), n_words),
        "commas_per_word": safe_ratio(count_chars(","), n_words),
    }
    return F.struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )
