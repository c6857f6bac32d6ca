"""Tests for model holdout accuracy, data leakage, and small or empty training sets."""

import math

import numpy as np
import pytest

from jobmarket.models import classifiers, positions, queries, salary
from jobmarket.schemas import SKILL_TAXONOMY, SKILLS, VACANCIES
from jobmarket.sources.tables import open_folder
from tests.builders import make_df, collect_sorted, vacancy

TRAIN_IDS = [h_id for h_id in range(1, 200) if h_id % 5]


def split_train_test(df):
    pdf = df.toPandas()
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def test_category_model_beats_majority_class_baseline(spark, medium_dir):
    train, test = split_train_test(queries.predict_category(spark, medium_dir))
    baseline_accuracy = (test.category == train.category.mode()[0]).mean()
    assert (test.category == test.predicted_category).mean() >= baseline_accuracy + 0.6


def test_skill_type_model_beats_all_technical_baseline(spark, medium_dir):
    _, test = split_train_test(queries.predict_skill_type(spark, medium_dir))
    baseline_accuracy = (test.skill_type == "Technical").mean()
    assert (test.skill_type == test.predicted_type).mean() >= baseline_accuracy + 0.3


def test_salary_model_beats_median_baseline(spark, medium_dir):
    train, test = split_train_test(queries.estimate_salary(spark, medium_dir))

    def compute_error(estimate):
        return np.median(np.abs(np.log(estimate / test.min_salary_usd)))

    assert compute_error(test.estimated_usd) <= 0.7 * compute_error(
        train.min_salary_usd.median()
    )


def test_learned_positions_match_category_for_most_holdout_titles(spark, medium_dir):
    _, test = split_train_test(queries.learn_positions(spark, medium_dir))
    matched = test[test.standard_position.notna()]
    assert len(matched) >= 0.8 * len(test)
    assert (matched.category == matched.standard_category).mean() >= 0.85


def test_predicted_positions_match_manual_labels_for_most_holdout_titles(
    spark, medium_dir
):
    labels = open_folder(spark, medium_dir).title_labels.dropna()
    holdout = labels.where("label_id % 5 = 0").withColumnRenamed("label_id", "h_id")
    unknown = make_df(spark, VACANCIES, [vacancy(-1, title="zzzz"), vacancy(-2)])
    vacancies = holdout.unionByName(unknown, allowMissingColumns=True)
    result = classifiers.predict_positions(vacancies, labels.where("label_id % 5 != 0"))
    predicted, expected = (
        collect_sorted(df, "h_id", "standard_position") for df in (result, holdout)
    )
    assert predicted[:2] == [(-2, None), (-1, None)]
    assert len(set(predicted) & set(expected)) >= 0.7 * len(expected)


def test_standardizes_titles_across_languages_and_maps_ambiguous_titles_to_null(spark):
    examples = [
        *[("Data Analyst", "data")] * 12,
        *[("Senior Аналитик данных", "data"), ("Senior Cook", "food"), ("Cook", "food")]
        * 6,
        *[("Specialist", "data"), ("Specialist", "food")] * 20,
    ]
    unseen = ["Lead АНАЛИТИК (remote)", "cook [nights]", "Senior Specialist", None]
    rows = [vacancy(n, title=t, category=c) for n, (t, c) in zip(TRAIN_IDS, examples)]
    rows += [vacancy(1000 + n, title=title) for n, title in enumerate(unseen)]

    result = positions.standardize_positions(make_df(spark, VACANCIES, rows))
    assert result.count() == len(rows)
    assert collect_sorted(
        result.where("h_id >= 1000"), "h_id", "standard_position"
    ) == [
        (1000, "Data Analyst"),
        (1001, "Cook"),
        (1002, None),
        (1003, None),
    ]


def test_category_model_is_case_insensitive_and_does_not_train_on_holdout(spark):
    rows = [
        vacancy(1, title="Cook", skills="soup", category="food"),
        vacancy(2, title="Cook", category="food"),
        vacancy(3, title="Analyst", skills="sql", category="data"),
        *(vacancy(h_id, title="Pilot", category="held out") for h_id in (5, 10, 15)),
        vacancy(20, skills="SQL"),
        vacancy(21),
    ]
    predicted = classifiers.predict_categories(make_df(spark, VACANCIES, rows))
    assert collect_sorted(
        predicted.where("h_id >= 15"), "h_id", "split", "predicted_category"
    ) == [
        (15, "test", "food"),
        (20, "unlabelled", "data"),
        (21, "unlabelled", "food"),
    ]


def test_category_model_does_not_truncate_labels_or_vocabulary(spark):
    common_skills = ";".join(f"skill {i}" for i in range(40_000))
    rows = [vacancy(h_id, skills=common_skills, category="common") for h_id in (-1, -2)]
    for i in range(601):
        job = {"title": f"job{i}", "category": f"category {i}"}
        rows += [vacancy(5 * i, **job), vacancy(5 * i + 1, **job)]
    _, test = split_train_test(
        classifiers.predict_categories(make_df(spark, VACANCIES, rows))
    )
    assert len(test) == 601 and (test.category == test.predicted_category).all()


@pytest.mark.parametrize("labels", [[], ["only"], ["a", "b"]])
def test_category_model_handles_rows_without_text(spark, labels):
    rows = [vacancy(h_id, category=label) for h_id, label in enumerate(labels, 1)] + [
        vacancy(9)
    ]
    predicted = classifiers.predict_categories(
        make_df(spark, VACANCIES, rows)
    ).collect()
    assert len(predicted) == len(rows)
    assert {row.predicted_category for row in predicted} <= set(labels or [None])


def test_skill_type_defaults_to_technical_with_empty_taxonomy(spark):
    skills = make_df(spark, SKILLS, [(1, ""), (2, "ўқ")])
    predicted = classifiers.predict_skill_types(
        skills, make_df(spark, SKILL_TAXONOMY, [])
    )
    assert (
        collect_sorted(predicted, "split", "predicted_type")
        == [("unlabelled", "Technical")] * 2
    )


def test_salary_model_is_robust_to_wrong_unit_outlier(spark):
    pay = [("Junior", 500), ("Senior", 2000)] * 60 + [("Junior", 5_000_000_000)]
    rows = [
        vacancy(n, (usd, None, "USD"), title=title)
        for n, (title, usd) in zip(TRAIN_IDS, pay)
    ]
    rows += [
        vacancy(1001, title="JUNIOR"),
        vacancy(1002, title="senior"),
        vacancy(1003),
    ]
    estimated = salary.estimate_min_salaries(make_df(spark, VACANCIES, rows)).where(
        "h_id > 1000"
    )
    estimates = [usd for _, usd in collect_sorted(estimated, "h_id", "estimated_usd")]
    assert estimates == pytest.approx([500, 2000, 1000], rel=0.2)


def test_high_salary_minority_is_not_treated_as_outliers(spark):
    pay = ([("Junior", 500)] * 6 + [("Senior", 2000)]) * 22
    rows = [
        vacancy(n, (usd, None, "USD"), title=title)
        for n, (title, usd) in zip(TRAIN_IDS, pay)
    ]
    estimated = salary.estimate_min_salaries(make_df(spark, VACANCIES, rows))
    actuals, estimates = zip(
        *collect_sorted(estimated, "min_salary_usd", "estimated_usd")
    )
    assert estimates == pytest.approx(actuals, rel=0.15)


def test_rare_terms_affect_estimates_while_driver_model_size_stays_bounded(
    spark, monkeypatch
):
    original_fit = salary.LinearRegression.fit
    feature_counts = []

    def spy_fit(regression, examples):
        model = original_fit(regression, examples)
        feature_counts.append(model.numFeatures)
        return model

    monkeypatch.setattr(salary.LinearRegression, "fit", spy_fit)
    common_skills = ";".join(f"skill {i}" for i in range(9000))
    jobs = [(500, "Plain", common_skills)] * 9 + [(500, "Plain", None)] * 60
    jobs += [(800, "Rich", None), (320, "Poor", None)] * 8
    rows = [
        vacancy(h_id, (usd, None, "USD"), company=company, skills=skills)
        for h_id, (usd, company, skills) in zip(TRAIN_IDS, jobs)
    ]
    rows += [
        vacancy(1001, company=company) for company in ("Poor", "Unseen", "Rich", "Rich")
    ]
    estimated = salary.estimate_min_salaries(make_df(spark, VACANCIES, rows)).where(
        "h_id > 1000"
    )
    # With 8 vacancies and a prior weight of 4, the company effect shrinks to 8 / (8 + 4) = 2/3.
    expected = [500 * (usd / 500) ** (2 / 3) for usd in (320, 500, 800, 800)]
    assert [
        usd for (usd,) in collect_sorted(estimated, "estimated_usd")
    ] == pytest.approx(expected, 0.03)
    assert max(feature_counts) <= 2**15


@pytest.mark.parametrize("amounts", [[], [0], [700], [700, 700], [1, 10**15]])
def test_estimates_are_positive_with_valid_training_rows_and_null_otherwise(
    spark, amounts
):
    rows = [vacancy(h_id, (usd, None, "USD")) for h_id, usd in enumerate(amounts, 1)]
    rows.append(vacancy(5, (123, None, "USD")))
    for row in salary.estimate_min_salaries(make_df(spark, VACANCIES, rows)).collect():
        assert (
            0 < row.estimated_usd < math.inf
            if any(amounts)
            else row.estimated_usd is None
        )
