"""Map free-text job titles in any language to standard positions.

Titles for the same job share no words across languages, but employers assign them the same
category, so the model learns which phrases predict each category. Seniority, team names and other
modifiers occur across categories and fall below the confidence threshold. Each category's standard
position is its most frequent title. The model is a rules table that can be reviewed and edited.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.models import features
from jobmarket.operators.joins import broadcast_if_small
from jobmarket.operators.ranking import most_frequent, first_per_key
from jobmarket.sources.storage import checkpoint

MAX_PHRASE_WORDS = 3
# Above 0.5, a phrase's category is more likely than all other categories combined.
MIN_CONFIDENCE = 0.5
# Z-score for a one-sided 95% confidence bound.
Z = 1.645


def learn_rules(
    train_df: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Learn ``(phrase, confidence, standard_category, standard_position)`` from labeled titles."""
    title_counts = checkpoint(
        train_df.dropna(subset=["title", "category"])
        .groupBy("title", F.col("category").alias("standard_category"))
        .agg(F.count("*").alias("n"))
    )
    rules = checkpoint(
        _with_phrases(title_counts)
        .groupBy("phrase", "standard_category")
        .agg(F.sum("n").alias("n"))
        .groupBy("phrase")
        .agg(
            _wilson_lower_bound(F.max("n"), F.sum("n")).alias("confidence"),
            most_frequent("standard_category", "n").alias("standard_category"),
        )
        .where(F.col("confidence") > min_confidence)
    )
    position_names = (
        _match_best_rules(title_counts, rules)
        .join(title_counts, ["title", "standard_category"])
        .groupBy("standard_category")
        .agg(most_frequent("title", "n").alias("standard_position"))
    )
    return rules.join(broadcast_if_small(position_names), "standard_category")


def apply_rules(vacancies: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the columns of each title's highest-confidence rule, or nulls if no rule matches."""
    return vacancies.join(
        broadcast_if_small(_match_best_rules(vacancies, rules)), "title", "left"
    )


def standardize_positions(vacancies: DataFrame, test_every: int = 5) -> DataFrame:
    """Learn rules on the training split and add each vacancy's position and matched phrase."""
    split_df = vacancies.withColumn(
        "split", features.split(F.col("category").isNotNull(), "h_id", test_every)
    )
    return apply_rules(
        split_df, learn_rules(features.filter_training_rows(split_df))
    ).select(
        "h_id",
        "split",
        "title",
        "category",
        "standard_position",
        "standard_category",
        "phrase",
        "confidence",
    )


def _match_best_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-confidence rule per title, matching each distinct title only once."""
    phrases = _with_phrases(df.select("title").distinct())
    matches = phrases.join(broadcast_if_small(rules), "phrase")
    return first_per_key(matches, ["title"], [F.desc("confidence"), "phrase"])


def _with_phrases(titles: DataFrame) -> DataFrame:
    phrases = F.array_distinct(features.word_ngrams("words", MAX_PHRASE_WORDS))
    tokenized_df = titles.withColumn("words", features.words("title"))
    return tokenized_df.withColumn("phrase", F.explode(phrases)).drop("words")


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the Wilson score lower bound, which avoids overconfidence in rare phrases."""
    margin = Z * F.sqrt(successes * (1 - successes / trials) + Z**2 / 4)
    return (successes + Z**2 / 2 - margin) / (trials + Z**2)
