"""Train/test splits and text features shared by the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.text import LIST_SEPARATOR

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def split(is_labelled: Column, key_column: str, test_every: int) -> Column:
    """Assign each row's split by key rather than at random, so it is stable across runs."""
    is_test = F.col(key_column) % test_every == 0
    return F.when(is_labelled, F.when(is_test, TEST).otherwise(TRAIN)).otherwise(
        UNLABELLED
    )


def filter_training_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == TRAIN)


def words(text: Column | str) -> Column:
    """Normalize text in any script to lowercase, space-separated words, preserving C++ and C#."""
    return F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}+#]+", " "
    )


def word_ngrams(words_column: str, max_words: int) -> Column:
    """Return all n-grams of up to ``max_words`` words from a column of space-separated words."""
    patterns = (
        rf"(?<![^ ])(?=([^ ]++(?: [^ ]++){{{n_extra}}}))[^ ]+"
        for n_extra in range(max_words)
    )
    return F.concat(
        *(F.regexp_extract_all(words_column, F.lit(pattern), 1) for pattern in patterns)
    )


def char_ngrams(text: Column, length: int) -> Column:
    """Return all character n-grams of the given ``length``."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)


def with_job_terms(vacancies: DataFrame) -> DataFrame:
    """Add a ``terms`` column of lowercase title unigrams, title bigrams and skills.

    Skills keep their leading separator to distinguish them from the same word in a title.
    """
    skill_list = F.concat_ws(LIST_SEPARATOR, F.lit(""), F.lower("skills"))
    skills = F.regexp_extract_all(
        skill_list, F.lit(f"{LIST_SEPARATOR}[^{LIST_SEPARATOR}]+"), 0
    )
    terms = F.concat(word_ngrams("title_words", 2), skills)
    return vacancies.withColumn("title_words", words("title")).withColumn(
        "terms", terms
    )
