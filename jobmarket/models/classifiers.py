"""Naive Bayes classifiers for vacancy category, standard position and skill type."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.curation.skills import TECHNICAL, classify
from jobmarket.functions import fields
from jobmarket.models import features
from jobmarket.operators.joins import broadcast_if_small
from jobmarket.operators.ordering import number_rows
from jobmarket.operators.partitions import num_partitions_for_rows
from jobmarket.operators.ranking import most_frequent
from jobmarket.sources.storage import checkpoint

# Jelinek-Mercer smoothing: weight of a term's per-label probability against its overall one.
OWN_SHARE = 0.8
# Scores are fixed-point integers (millionths), so summation order cannot affect ties.
SCORE_UNIT = 1e-6
ROWS_PER_BLOCK = 100_000
# Approximate number of (row, label) pairs scored per batch within a block.
SCORES_AT_ONCE = 2**13


def predict_categories(vacancies: DataFrame, test_every: int = 5) -> DataFrame:
    """Predict each vacancy's category from its title and skills only.

    Returns ``(h_id, split, category, predicted_category)``.
    """
    split = features.split(F.col("category").isNotNull(), "h_id", test_every)
    rows = features.with_job_terms(vacancies.withColumn("split", split)).select(
        "h_id", "split", "category", "terms"
    )
    return predict_labels(rows, "category", "predicted_category").select(
        "h_id", "split", "category", "predicted_category"
    )


def predict_skill_types(
    skills: DataFrame, taxonomy: DataFrame, test_every: int = 4
) -> DataFrame:
    """Predict each skill's type from its name, using the taxonomy for training labels.

    Names are short and mostly unseen in training, so the features are character 3- to 5-grams.
    Returns ``(id, name, split, skill_type, predicted_type)``.
    """
    padded_name = F.concat(F.lit("^"), F.lower("name"), F.lit("$"))
    terms = F.concat(
        *(features.char_ngrams(padded_name, length) for length in (3, 4, 5))
    )
    rows = (
        classify(skills, taxonomy, default=None)
        .withColumn(
            "split", features.split(F.col("skill_type").isNotNull(), "id", test_every)
        )
        .withColumn("terms", terms)
    )
    return predict_labels(
        rows, "skill_type", "predicted_type", fallback=TECHNICAL
    ).select("id", "name", "split", "skill_type", "predicted_type")


def predict_positions(vacancies: DataFrame, title_labels: DataFrame) -> DataFrame:
    """Predict each vacancy's standard position, training on manually labelled titles.

    Bracketed text is ignored, and the position is null if the remaining words give too little
    evidence. Returns ``(h_id, title, standard_position)``.
    """
    examples = title_labels.dropna(subset="standard_position").select(
        "title",
        F.col("standard_position").alias("filed"),
        F.lit(features.TRAIN).alias("split"),
    )
    rows = (
        vacancies.select("h_id", "title")
        .unionByName(examples, allowMissingColumns=True)
        .withColumn("words", features.words(fields.position(F.col("title"))))
        .withColumn("terms", features.word_ngrams("words", 1))
    )
    predictions = predict_labels(rows, "filed", "standard_position", guess=False)
    return predictions.where(F.isnull("split")).select(
        "h_id", "title", "standard_position"
    )


def predict_labels(
    rows: DataFrame,
    label_column: str,
    into: str,
    fallback: str | None = None,
    guess: bool = True,
) -> DataFrame:
    """Predict each row's most likely label from its ``terms`` and add it as column ``into``.

    Uses naive Bayes with counts stored in DataFrames and applied through joins, so it scales to any
    number of labels and terms. A term contributes only to labels it co-occurred with in training.
    Among labels that share no term with a row, only the majority class can be predicted.
    ``fallback`` is used if there are no training rows. If ``guess`` is false, rows that would
    default to the majority class or ``fallback`` get null instead.

    Rows are scored in blocks. A term's weights are shuffled once to each block containing the term,
    and the sums per row and label are computed within the task, without a shuffle.
    """
    rows = rows.withColumn("terms", F.sort_array(F.array_distinct("terms")))
    examples = features.filter_training_rows(rows).select(
        F.col(label_column).alias(into), "terms"
    )
    labels = checkpoint(
        examples.groupBy(into).agg(
            F.count("*").alias("n"), F.sum(F.size("terms")).alias("n_terms")
        )
    )
    summary = labels.agg(most_frequent(into, "n"), F.max("n"), F.sum("n_terms"))
    default, n_default, n_terms = summary.first()
    default = F.lit((fallback if default is None else default) if guess else None).cast(
        "string"
    )
    if not n_terms:
        return rows.withColumn(into, default)

    indexed_labels = broadcast_if_small(number_rows(labels, [into], "label_id"))
    n_blocks = num_partitions_for_rows(rows.sparkSession, rows.count(), ROWS_PER_BLOCK)
    block_id = F.pmod(F.xxhash64(*rows.columns), n_blocks)
    blocks = rows.withColumn("block", block_id).repartition(n_blocks, "block")
    block_weights = (
        blocks.select(
            F.col("block").alias("needed_in"), F.explode_outer("terms").alias("term")
        )
        .distinct()
        .join(
            _compute_term_evidence(examples, indexed_labels, into, n_terms).hint(
                "merge"
            ),
            "term",
        )
        .repartition(n_blocks, "needed_in")
    )
    scored = _with_best_labels(blocks, block_weights).join(
        indexed_labels.select("label_id", into), "label_id", "left"
    )
    prediction = F.when(
        F.col("score") > _quantize_log_odds(F.lit(n_default)), F.col(into)
    ).otherwise(default)
    return scored.select(*rows.columns, prediction.alias(into))


def _compute_term_evidence(
    examples: DataFrame, labels: DataFrame, label_column: str, n_terms: int
) -> DataFrame:
    """Return parallel arrays of ``label_ids``, ``priors`` and ``evidence`` weights per term."""
    by_term_label = examples.select(
        label_column, F.explode("terms").alias("term")
    ).groupBy("term", label_column)
    label_stats = F.struct(
        "label_id",
        _quantize_log_odds(F.col("n")).cast("int").alias("prior"),
        (F.col("count") / F.col("n_terms")).alias("share"),
    )

    def compute_evidence(stats: Column) -> Column:
        lift = stats["share"] / F.col("overall")
        return _quantize_log_odds(1 + lift * OWN_SHARE / (1 - OWN_SHARE)).cast("int")

    return (
        by_term_label.count()
        .join(labels, label_column)
        .groupBy("term")
        .agg(
            F.collect_list(label_stats).alias("seen"),
            (F.sum("count") / n_terms).alias("overall"),
        )
        .select(
            "term",
            F.col("seen.label_id").alias("label_ids"),
            F.col("seen.prior").alias("priors"),
            F.transform("seen", compute_evidence).alias("evidence"),
        )
    )


def _with_best_labels(blocks: DataFrame, block_weights: DataFrame) -> DataFrame:
    """Add each row's top ``score`` and its ``label_id``, breaking ties by the lowest id.

    Both are 0 for rows with no in-vocabulary terms.
    """

    def score_block(rows: pa.Table, weights: pa.Table) -> pa.Table:
        label_ids, priors, evidence = (
            pc.list_flatten(weights[name]).to_numpy()
            for name in ("label_ids", "priors", "evidence")
        )
        # Out-of-vocabulary terms map to a trailing sentinel entry with no labels.
        label_counts = np.append(
            pc.list_value_length(weights["label_ids"]).to_numpy(), 0
        )
        end_offsets = np.cumsum(label_counts)
        n_ids = label_ids.max(initial=0) + 1
        matches = pc.index_in(
            pc.list_flatten(rows["terms"]), weights["term"].combine_chunks()
        )
        term_ids = matches.fill_null(weights.num_rows).to_numpy()
        term_row_ids = np.repeat(
            np.arange(rows.num_rows),
            pc.list_value_length(rows["terms"]).fill_null(0).to_numpy(),
        )
        best_ids, best_scores = np.zeros((2, rows.num_rows), np.int64)
        batch_size = max(SCORES_AT_ONCE // label_counts.max(initial=1), 1)
        for batch_start in range(0, rows.num_rows, batch_size):
            batch = slice(
                *np.searchsorted(term_row_ids, [batch_start, batch_start + batch_size])
            )
            counts = label_counts[term_ids[batch]]
            entries = np.repeat(
                end_offsets[term_ids[batch]] - counts.cumsum(), counts
            ) + np.arange(counts.sum())
            pair_keys = (
                np.repeat(term_row_ids[batch], counts) * n_ids + label_ids[entries]
            )
            order = np.argsort(pair_keys)
            pair_keys = pair_keys[order]
            entries = entries[order]
            group_starts = np.flatnonzero(np.diff(pair_keys, prepend=-1))
            scores = np.add.reduceat(evidence[entries], group_starts, dtype=np.int64)
            scores += priors[entries[group_starts]]
            row_ids, candidate_ids = np.divmod(pair_keys[group_starts], n_ids)
            np.maximum.at(best_scores, row_ids, scores)
            is_best = scores == best_scores[row_ids]
            scored_row_ids, first_indices = np.unique(
                row_ids[is_best], return_index=True
            )
            best_ids[scored_row_ids] = candidate_ids[is_best][first_indices]
        return rows.append_column("label_id", [best_ids]).append_column(
            "score", [best_scores]
        )

    cogrouped = blocks.groupBy("block").cogroup(block_weights.groupBy("needed_in"))
    return cogrouped.applyInArrow(
        score_block, f"{blocks.schema.toDDL()}, label_id LONG, score LONG"
    )


def _quantize_log_odds(odds: Column) -> Column:
    return F.floor(F.log(odds) / SCORE_UNIT)
