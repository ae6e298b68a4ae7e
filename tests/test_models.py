"""Tests for held-out accuracy, data leakage, model persistence, and small or edge-case inputs."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from milekeeper.models import churn, clusters, clv, forecast, queries, salary, uplift
from milekeeper.sources.store import Store
from milekeeper.sources.tables import read_loaded
from tests.support import (
    get_expected_rows,
    create_input_df,
    make_member,
    month,
    run_duckdb_query,
    make_raw_member,
    collect_sorted_rows,
)


def test_clusters_are_compact_and_reproducible_from_saved_model(
    spark, sample, tmp_path
):
    scores_df = queries.member_clusters(spark, sample, str(tmp_path))
    scores_pdf = scores_df.toPandas()
    features = scores_pdf[["log_flights", "log_distance", "log_redeemed"]].to_numpy()
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[scores_pdf.segment == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)

    assert (squared_distances.argmin(1) == scores_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(features)), scores_pdf.segment].sum()
        <= 0.35 * (features**2).sum()
    )
    log_distance_query = (
        "SELECT loyalty_number, ln(1 + avg(distance)) FROM loaded_activity GROUP BY ALL"
    )
    assert dict(
        zip(scores_pdf.loyalty_number, scores_pdf.log_distance)
    ) == pytest.approx(dict(run_duckdb_query(sample, log_distance_query).fetchall()))

    model = Store(spark, str(tmp_path)).read_model("model")
    segments_df = clusters.assign_segments(model, *read_loaded(spark, sample))
    assert collect_sorted_rows(segments_df) == collect_sorted_rows(
        scores_df, "loyalty_number", "segment"
    )


@pytest.mark.parametrize(("kinds", "alike"), [(1, 1), (2, 1), (3, 200), (5, 200)])
def test_up_to_k_distinct_feature_vectors_get_separate_segments(spark, kinds, alike):
    distances = [1000] * alike + [1001, 1002, 5, 90_000][: kinds - 1]
    members_df = create_input_df(
        spark, "loaded_members", [make_member(n) for n in range(len(distances))]
    )
    activity_rows = [
        month(n, date(2021, 1, 1), distance=km) for n, km in enumerate(distances)
    ]
    scores_df = clusters.fit_clusters(
        members_df, create_input_df(spark, "loaded_activity", activity_rows)
    ).scores
    pairs = set(collect_sorted_rows(scores_df, "log_distance", "segment"))
    assert len(pairs) == len({segment for _, segment in pairs}) == kinds


def test_churn_scores_meet_auc_and_calibration_thresholds(
    spark, large_sample, tmp_path
):
    scores_df = queries.churn_risk_model(spark, large_sample, str(tmp_path))
    scores_pdf = scores_df.toPandas()
    num_churned = scores_pdf.cancelled.sum()
    num_retained = (~scores_pdf.cancelled).sum()
    rank_sum = scores_pdf.churn_probability.rank()[scores_pdf.cancelled].sum()
    auc = (rank_sum - num_churned * (num_churned + 1) / 2) / (
        num_churned * num_retained
    )
    assert auc >= 0.68
    assert (
        1 / 1.2
        <= scores_pdf.churn_probability.mean() / scores_pdf.cancelled.mean()
        <= 1.2
    )

    store = Store(spark, str(tmp_path))
    assert store.read("metrics").first().roc_auc == pytest.approx(auc, abs=0.002)
    input_dfs = read_loaded(spark, large_sample)
    rescored_df = churn.score_churn(
        store.read_model("model"), *input_dfs, queries.CHURN_CUTOFF
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        scores_df, "loyalty_number", "churn_probability"
    )


def perturb_data_after_cutoff(members_df, activity_df, cutoff):
    """Alter CLV and post-cutoff cancellations, enrollments and flights, keeping earlier history."""
    cancellation_expr = when(
        col("cancellation_date") < cutoff, col("cancellation_date")
    )
    members_df = members_df.withColumns(
        {"clv": col("salary"), "cancellation_date": cancellation_expr}
    )
    flights_expr = when(col("activity_date") < cutoff, col("total_flights")).otherwise(
        9
    )
    members_df = members_df.where(col("enrollment_date") < cutoff)
    return members_df, activity_df.withColumn("total_flights", flights_expr), cutoff


def test_churn_scores_have_no_temporal_leakage(spark, sample):
    inputs = (*read_loaded(spark, sample), queries.CHURN_CUTOFF)
    original = churn.fit_churn(*inputs)
    perturbed = churn.fit_churn(*perturb_data_after_cutoff(*inputs))
    assert collect_sorted_rows(
        original.scores.drop("cancelled")
    ) == collect_sorted_rows(perturbed.scores.drop("cancelled"))


@pytest.mark.parametrize("year", [2020, 2022], ids=["nobody has left", "no history"])
def test_churn_probability_is_near_zero_without_training_signal(spark, year):
    member_rows = [make_member(n, enrollment_date=date(year, 6, 1)) for n in range(3)]
    input_dfs = create_input_df(spark, "loaded_members", member_rows), create_input_df(
        spark, "loaded_activity", []
    )
    scores = churn.fit_churn(*input_dfs, queries.CHURN_CUTOFF).scores.collect()
    assert [0 <= row.churn_probability < 0.01 for row in scores] == [True] * 3


def test_churn_high_cardinality_fallback_matches_newton_solver(
    spark, sample, monkeypatch
):
    inputs = (*read_loaded(spark, sample), queries.CHURN_CUTOFF)
    newton_scores = dict(
        collect_sorted_rows(churn.fit_churn(*inputs).scores.drop("cancelled"))
    )
    monkeypatch.setattr(churn, "_NEWTON_FEATURES", 0)
    fallback_scores = dict(
        collect_sorted_rows(churn.fit_churn(*inputs).scores.drop("cancelled"))
    )
    assert fallback_scores == pytest.approx(newton_scores, abs=0.02)


def test_clv_beats_median_baseline_and_matches_saved_model(spark, sample, tmp_path):
    scores_pdf = (
        queries.clv_model(spark, sample, str(tmp_path))
        .toPandas()
        .set_index("loyalty_number")
    )
    actual_clv = scores_pdf.clv.astype(float)
    mae = (actual_clv - scores_pdf.predicted_clv).abs().mean()
    assert mae <= 0.4 * (actual_clv - actual_clv.median()).abs().mean()

    store = Store(spark, str(tmp_path))
    assert store.read("metrics").first().held_out_error == pytest.approx(mae)
    rescored_pdf = clv.score_clv(
        store.read_model("model"), *read_loaded(spark, sample)
    ).toPandas()
    assert (
        rescored_pdf.set_index("loyalty_number").predicted_clv.corr(
            scores_pdf.predicted_clv
        )
        > 0.99
    )


def test_clv_prediction_has_no_target_leakage(spark, sample):
    members_df, activity_df = read_loaded(spark, sample)
    is_test_member = col("loyalty_number") == members_df.first().loyalty_number
    perturbed_df = members_df.withColumn(
        "clv", when(is_test_member, 9_000_000).otherwise(col("clv"))
    )
    before_df, after_df = (
        clv.fit_clv(df, activity_df).scores.where(is_test_member)
        for df in (members_df, perturbed_df)
    )
    assert after_df.first().predicted_clv == pytest.approx(
        before_df.first().predicted_clv, rel=1e-9
    )


def test_clv_predicts_zero_for_single_member_input(spark):
    input_dfs = create_input_df(
        spark, "loaded_members", [make_member(1)]
    ), create_input_df(spark, "loaded_activity", [])
    assert collect_sorted_rows(clv.fit_clv(*input_dfs).scores, "predicted_clv") == [
        (0.0,)
    ]


def test_salary_model_beats_education_median_baseline(spark, sample, tmp_path):
    scores_pdf = queries.salary_model(spark, sample, str(tmp_path)).toPandas()
    assert np.isfinite(scores_pdf.predicted_salary).all()
    labelled_pdf = scores_pdf.dropna().merge(
        get_expected_rows(sample, "member_records").df(), on="row_id"
    )
    baseline = labelled_pdf.groupby("education", dropna=False).salary.transform(
        "median"
    )
    median_abs_error = (
        (labelled_pdf.salary - labelled_pdf.predicted_salary).abs().median()
    )
    assert median_abs_error <= 0.75 * (labelled_pdf.salary - baseline).abs().median()

    model = Store(spark, str(tmp_path)).read_model("model")
    unseen_member_df = create_input_df(
        spark, "raw_members", [make_raw_member(1, 1, education=None)]
    )
    assert (
        20_000
        < salary.score_salary(model, unseen_member_df).first().predicted_salary
        < 200_000
    )


def test_salary_has_no_target_leakage_across_duplicate_member_records(spark):
    def predict_salaries(*records):
        rows = [
            make_raw_member(i, key, salary=amount)
            for i, (key, amount) in enumerate(records)
        ]
        scores_df = salary.fit_salary(
            create_input_df(spark, "raw_members", rows)
        ).scores
        return [
            value
            for _, value in collect_sorted_rows(scores_df, "row_id", "predicted_salary")
        ]

    other_members = [(member_id, "50000") for member_id in range(2, 30)]
    assert predict_salaries((1, "90000"), ("1.0", "80000"), *other_members)[
        :2
    ] == pytest.approx([50000] * 2)
    single_label_predictions = predict_salaries(
        (1, "90000"), ("1e0", None), *[(member_id, None) for member_id in range(2, 9)]
    )
    assert single_label_predictions == [None, None, *[pytest.approx(90000)] * 7]


def test_salary_model_is_robust_to_duplicates_and_outliers(spark):
    records = [(member_id, "70000") for member_id in range(300)]
    records += [(1000, "30000")] * 300 + [
        (member_id, "1e15") for member_id in range(2000, 2100)
    ]
    rows = [
        make_raw_member(i, key, salary=amount)
        for i, (key, amount) in enumerate(records)
    ]
    scores_df = salary.fit_salary(create_input_df(spark, "raw_members", rows)).scores
    assert all(
        row.predicted_salary == pytest.approx(70000, rel=0.01)
        for row in scores_df.collect()
    )


def test_rare_high_salary_category_is_learned_across_spelling_variants(spark):
    rows = [
        make_raw_member(n, n, province=f"Province {n % 600}") for n in range(12_000)
    ]
    spellings = ["Côte d'Or", "COTE D'OR", "co\u0302te d'or"] * 4
    rows += [
        make_raw_member(-n, -n, province=p, salary="5e6")
        for n, p in enumerate(spellings, 1)
    ]
    fitted = salary.fit_salary(create_input_df(spark, "raw_members", rows))
    assert (
        sum(
            feature.startswith("province")
            for feature in fitted.model.stages[0].vocabulary
        )
        == 601
    )
    for row in fitted.scores.where("row_id < 5").collect():
        assert row.predicted_salary == pytest.approx(float(row.known_salary), rel=0.1)


def test_forecast_beats_prior_year_baseline(spark, large_sample):
    forecast_pdf = queries.flight_forecast(spark, large_sample).toPandas()
    total_abs_error = (
        (forecast_pdf.forecast_flights - forecast_pdf.actual_flights).abs().sum()
    )
    assert (
        total_abs_error
        < 0.5
        * (forecast_pdf.baseline_flights - forecast_pdf.actual_flights).abs().sum()
    )

    monthly_totals = get_expected_rows(
        large_sample, "year_over_year_flights"
    ).fetchall()
    flights = Counter(
        {
            (province, month_start): total
            for province, month_start, total, *_ in monthly_totals
        }
    )
    assert sorted(row[:4] for row in forecast_pdf.itertuples(index=False)) == [
        (
            province,
            date(2023, m, 1),
            flights[province, date(2023, m, 1)],
            flights[province, date(2022, m, 1)],
        )
        for province in sorted(
            {
                province
                for province, month_start in flights
                if month_start < queries.FORECAST_CUTOFF
            }
        )
        for m in range(7, 13)
    ]


def test_forecast_has_no_temporal_leakage(spark, sample):
    inputs = (*read_loaded(spark, sample), queries.FORECAST_CUTOFF)
    original, perturbed = (
        forecast.fit_forecast(*args)
        for args in (inputs, perturb_data_after_cutoff(*inputs))
    )
    columns = ("month_start", "forecast_flights")
    assert collect_sorted_rows(original.scores, *columns) == collect_sorted_rows(
        perturbed.scores, *columns
    )


def test_uplift_recovers_simulated_treatment_effect(spark):
    rng = random.Random(5)
    member_rows, activity_rows = [], []
    for member_id in range(1200):
        card = rng.choice(["Blue", "Gold"])
        enrollment_type = rng.choice(["Regular", "Regular", "Offer"])
        education = rng.choice(["College", "Master"])
        flights = rng.randrange(3) + 5 * (education == "Master")
        flights += 4 * (card == "Gold" and enrollment_type == "Offer")
        attributes = {"loyalty_card": card, "education": education}
        member_rows.append(
            make_member(member_id, enrollment_type=enrollment_type, **attributes)
        )
        activity_rows.append(month(member_id, date(2021, 1, 1), flights))

    fitted = uplift.fit_uplift(
        create_input_df(spark, "loaded_members", member_rows),
        create_input_df(spark, "loaded_activity", activity_rows),
    )
    segments = fitted.scores.collect()
    assert len(segments) == 4
    for segment in segments:
        assert segment.predicted_uplift == pytest.approx(
            4 * (segment.loyalty_card == "Gold"), abs=0.6
        )
        assert segment.recommended == (segment.loyalty_card == "Gold")
    unseen_member_df = create_input_df(
        spark, "loaded_members", [make_member(1, loyalty_card="GOLD")]
    )
    assert (
        uplift.score_uplift(fitted.model, unseen_member_df).first().predicted_uplift > 3
    )
    observed_uplift = dict(
        collect_sorted_rows(
            fitted.evaluate(fitted.scores), "targeted", "observed_uplift"
        )
    )
    assert observed_uplift[True] > observed_uplift[False] + 3


def test_high_activity_cohort_without_uplift_yields_no_recommendations(spark):
    rng = random.Random(6)
    member_rows, activity_rows = [], []
    for member_id in range(1500):
        cohort = rng.choice([1, 2, 3])
        enrollment_type = (
            "Offer" if rng.random() < (0.05, 0.7, 1)[cohort - 1] else "Regular"
        )
        attributes = {
            "loyalty_card": rng.choice(["Blue", "Gold"]),
            "enrollment_date": date(2020, cohort, 1),
        }
        member_rows.append(
            make_member(member_id, enrollment_type=enrollment_type, **attributes)
        )
        activity_rows.append(
            month(member_id, date(2021, 1, 1), int(rng.expovariate(0.5)) + 3 * cohort)
        )
    member_rows.append(make_member(-1, enrollment_type="Offer", loyalty_card="Gold"))
    activity_rows.append(month(-1, date(2021, 1, 1), 20_000))

    input_dfs = create_input_df(spark, "loaded_members", member_rows), create_input_df(
        spark, "loaded_activity", activity_rows
    )
    blue, gold = uplift.fit_uplift(*input_dfs).scores.orderBy("loyalty_card").collect()
    assert not blue.recommended and not gold.recommended
    assert abs(gold.predicted_uplift) < 3 * gold.standard_error < 1
    assert gold.observed_uplift > 50


@pytest.mark.parametrize(
    ("job", "score"),
    [
        (queries.member_clusters, "segment"),
        (queries.churn_risk_model, "churn_probability"),
        (queries.clv_model, "predicted_clv"),
        (queries.salary_model, "predicted_salary"),
        (queries.flight_forecast, "forecast_flights"),
        (queries.campaign_uplift_model, "campaign_members"),
    ],
)
def test_edge_case_rows_get_finite_non_negative_scores(spark, awkward, job, score):
    values = [value for (value,) in collect_sorted_rows(job(spark, awkward), score)]
    assert values and all(math.isfinite(value) and value >= 0 for value in values)
