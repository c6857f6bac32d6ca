"""Estimate the minimum salary of vacancies that do not disclose one."""

import logging
import math

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.money import CURATED_POLICY, CurrencyPolicy
from jobmarket.models import features
from jobmarket.sources.storage import checkpoint

log = logging.getLogger(__name__)

# Regularization strength: a term seen in about this many vacancies has its effect shrunk by half.
PRIOR_VACANCIES = 4
# A salary that is off by 3x gets half weight, and one in the wrong unit gets near-zero weight.
OUTLIER_SCALE = math.log(3)
# Common terms are hashed into one coefficient vector, which the driver receives on every iteration.
# Terms beyond its capacity are stored one per row in a DataFrame, which stays on the executors.
WEIGHTS_PER_TERM, MAX_WEIGHTS = 8, 2**15
EXAMPLES_PER_TASK = 500_000
CONVERGENCE_TOLERANCE = 0.02
MAX_FITS, MAX_ITERATIONS = 10, 1000
# Approximate magnitude of the log of the largest and smallest positive doubles.
LOG_RANGE = 700.0


def estimate_min_salaries(
    vacancies: DataFrame, policy: CurrencyPolicy = CURATED_POLICY, test_every: int = 5
) -> DataFrame:
    """Return ``(h_id, split, min_salary_usd, estimated_usd)`` for each vacancy.

    Fits a robust ridge regression of log salary on title, skills, category, company and location,
    so each feature has a multiplicative effect. All training rows and terms are used. The estimate
    is null if the training set is empty.
    """
    context_terms = [
        F.concat_ws(":", F.lit(name), name)
        for name in ("category", "company", "location")
    ]
    features_df = (
        features.with_job_terms(vacancies)
        .withColumn("terms", F.concat("terms", F.array(*context_terms)))
        .withColumn("min_salary_usd", policy.to_usd("min_salary").cast("double"))
        .withColumn(
            "split", features.split(F.col("min_salary_usd") > 0, "h_id", test_every)
        )
    )
    output_cols = ["h_id", "split", "min_salary_usd"]
    train_df = checkpoint(
        features.filter_training_rows(features_df).select(
            F.log("min_salary_usd").alias("label"), "terms"
        )
    )
    n_train, median = train_df.agg(
        F.count("*"), F.percentile_approx("label", 0.5, 100)
    ).first()
    if n_train == 0:
        return features_df.select(
            *output_cols, F.lit(None).cast("double").alias("estimated_usd")
        )

    n_terms = (
        train_df.select(F.explode("terms"))
        .agg(F.approx_count_distinct("col"))
        .first()[0]
    )
    n_features = min(2 ** (WEIGHTS_PER_TERM * n_terms + 1024).bit_length(), MAX_WEIGHTS)
    hashing_tf = HashingTF(
        numFeatures=n_features, binary=True, inputCol="terms", outputCol="features"
    )
    common_terms = _select_common_terms(train_df, MAX_WEIGHTS // WEIGHTS_PER_TERM)

    def encode(df: DataFrame) -> DataFrame:
        return hashing_tf.transform(
            _split_rare_terms(df, common_terms) if common_terms else df
        ).drop("terms")

    encoded_df = checkpoint(
        encode(train_df.repartition(n_train // EXAMPLES_PER_TASK + 1))
    )
    model, rare_effects = _fit_robust_regression(encoded_df, median)
    predictions = model.transform(encode(features_df))
    log_salary = F.col("prediction")
    if rare_effects is not None:
        indexed_df = checkpoint(
            predictions.select(*output_cols, "prediction", "row", "rare")
        )
        predictions = _with_rare_term_sum(indexed_df, rare_effects, "effect")
        log_salary = log_salary + F.col("effect")
    clipped_log_salary = F.greatest(
        F.lit(-LOG_RANGE), F.least(log_salary, F.lit(LOG_RANGE))
    )
    return predictions.select(
        *output_cols, F.exp(clipped_log_salary).alias("estimated_usd")
    )


def _select_common_terms(train_df: DataFrame, max_terms: int) -> list[str] | None:
    """Return the ``max_terms`` most frequent terms, or None if the whole vocabulary fits."""
    term_counts = (
        train_df.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    top_terms = [
        row.term
        for row in term_counts.orderBy(F.desc("count"), "term").take(max_terms + 1)
    ]
    return top_terms[:max_terms] if len(top_terms) > max_terms else None


def _split_rare_terms(df: DataFrame, common_terms: list[str]) -> DataFrame:
    """Move terms not in ``common_terms`` from ``terms`` to ``rare``, as hashes.

    The generated ``row`` id is nondeterministic, so checkpoint the result before using it.
    """
    remover = StopWordsRemover(
        inputCol="terms", outputCol="rare", stopWords=common_terms, caseSensitive=True
    )
    return remover.transform(df).withColumns(
        {
            "terms": F.array_except("terms", "rare"),
            "rare": F.array_distinct(
                F.transform("rare", lambda term: F.xxhash64(term))
            ),
            "row": F.monotonically_increasing_id(),
        }
    )


def _with_rare_term_sum(
    df: DataFrame, term_values: DataFrame, value_col: str
) -> DataFrame:
    """Add the sum of ``term_values[value_col]`` over each row's rare terms."""
    row_sums = (
        df.select("row", F.explode("rare").alias("term"))
        .join(term_values.select("term", value_col).hint("merge"), "term")
        .repartition("row")
        .groupBy("row")
        .agg(F.sum(value_col).alias(value_col))
    )
    return df.join(row_sums.hint("merge"), "row", "left").fillna(0.0, [value_col])


def _fit_robust_regression(
    train_df: DataFrame, median: float
) -> tuple[LinearRegressionModel, DataFrame | None]:
    """Minimize the Cauchy loss with iteratively reweighted least squares (IRLS).

    Alternates between common and rare terms, fitting each to the other's residuals. Returns the
    common-term model and the rare terms' ``(term, effect)`` table, or None without rare terms.
    """

    def cauchy_weight(prediction: Column) -> Column:
        return 1 / (1 + ((F.col("label") - prediction) / OUTLIER_SCALE) ** 2)

    weighted_df = train_df.withColumn("weight", cauchy_weight(F.lit(median)))
    rare_effects = None
    rms_update = 0.0
    for _ in range(MAX_FITS):
        model = LinearRegression(
            weightCol="weight",
            regParam=_compute_reg_param(weighted_df),
            standardization=False,
            solver="l-bfgs",
            tol=1e-3,
            maxIter=MAX_ITERATIONS,
        ).fit(weighted_df)
        predictions = model.transform(weighted_df)
        new_weight = cauchy_weight(F.col("prediction"))
        if "rare" in train_df.columns:
            predictions, rare_effects, rms_update = _update_rare_effects(
                predictions, rare_effects
            )
        weight_change = predictions.agg(
            F.avg(F.abs(new_weight - F.col("weight")))
        ).first()[0]
        if (
            max(weight_change, rms_update) < CONVERGENCE_TOLERANCE
            and model.summary.totalIterations < MAX_ITERATIONS
        ):
            return model, rare_effects
        weighted_df = predictions.withColumn("weight", new_weight).drop("prediction")
        if rare_effects is None:
            weighted_df = checkpoint(weighted_df)
    log.warning("The salary model had not converged after %d fits", MAX_FITS)
    return model, rare_effects


def _update_rare_effects(
    predictions: DataFrame, rare_effects: DataFrame | None
) -> tuple[DataFrame, DataFrame, float]:
    """Update the rare-term effects with one Jacobi step, scaled by an exact line search.

    Returns the rows with the update subtracted from their labels, the new effects, and the
    weighted root mean square of the update.
    """
    weighted_residual = F.col("weight") * (F.col("label") - F.col("prediction"))
    occurrences = predictions.select(
        F.explode("rare").alias("term"),
        "weight",
        weighted_residual.alias("pull"),
        F.lit(0.0).alias("effect"),
    )
    if rare_effects is not None:
        occurrences = occurrences.unionByName(rare_effects, allowMissingColumns=True)
    neg_gradient = F.sum("pull") - PRIOR_VACANCIES * F.sum("effect")
    term_steps = checkpoint(
        occurrences.groupBy("term").agg(
            F.sum("effect").alias("effect"),
            neg_gradient.alias("slope"),
            (neg_gradient / (F.sum("weight") + PRIOR_VACANCIES)).alias("step"),
        )
    )
    # Each partition sends a gradient in the next fit, so the join must not add partitions.
    row_steps = checkpoint(
        _with_rare_term_sum(predictions, term_steps, "step").repartition(
            predictions.rdd.getNumPartitions(), F.hash("row")
        )
    )
    step = F.col("step")
    weighted_sq_step = F.col("step") ** 2 * F.col("weight")
    descent_rate, term_sum_sq = term_steps.agg(
        F.sum(step * F.col("slope")), F.sum(step**2)
    ).first()
    row_sum_sq, total_weight = row_steps.agg(
        F.sum(weighted_sq_step), F.sum("weight")
    ).first()
    step_size = (
        descent_rate / (row_sum_sq + PRIOR_VACANCIES * term_sum_sq)
        if term_sum_sq
        else 0.0
    )
    return (
        row_steps.withColumn("label", F.col("label") - step_size * step).drop("step"),
        term_steps.select("term", (F.col("effect") + step_size * step).alias("effect")),
        step_size * math.sqrt(row_sum_sq / total_weight),
    )


def _compute_reg_param(weighted_df: DataFrame) -> float:
    """Compute ``regParam``, offsetting Spark's penalty scaling of total weight / label stddev."""
    moments = (F.sum(F.col("weight") * F.col("label") ** power) for power in range(3))
    total_weight, label_sum, label_sum_sq = weighted_df.agg(*moments).first()
    return (
        PRIOR_VACANCIES
        / total_weight
        * math.sqrt(
            max(label_sum_sq / total_weight - (label_sum / total_weight) ** 2, 0)
        )
    )
