"""Test the models against simple baselines on held-out data and check for data leakage."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from tantiem import models
from tantiem.models import forecast, registry, segments, settlement, usage_value
from tantiem.sources import Sources
from tests.ledger import make_source_tables, payment, report_work, reservation
from tests.support import assert_same_table, read_source, sorted_rows, run_sql

USAGE_KEYS = ["processkey", "reportkey", "reportrowkey", "workkey"]


def _is_held_out(key):
    return key is not None and key % 5 == 0


def _mean_squared_error(predicted, actual):
    return np.mean((np.asarray(predicted, float) - np.asarray(actual, float)) ** 2)


def _assert_same_estimates(result_df, expected_pdf, column):
    assert sorted(result_df.toPandas()[column]) == pytest.approx(
        sorted(expected_pdf[column]), rel=1e-9
    )


def test_settlement_model_beats_rate_per_reason_baseline(
    spark, rough_sources, sources_of, warehouse
):
    result_df = models.predict_settlement(spark, rough_sources, warehouse.root)
    labels_sql = """
        SELECT processkey, usagekey, approvedfordistribution, reservedamount,
            coalesce(usagekey % 5 = 0, false) AS held_out,
            coalesce(settledtimestp <> '0001-01-01', false) AS settled
        FROM reservations"""
    assert_same_table(result_df.drop("probability"), run_sql(labels_sql, rough_sources))

    result_pdf = result_df.toPandas().fillna({"approvedfordistribution": -1})
    train_pdf = result_pdf[~result_pdf.held_out]
    test_pdf = result_pdf[result_pdf.held_out]
    rates = train_pdf.groupby("approvedfordistribution").settled.mean()
    mse = _mean_squared_error(test_pdf.probability, test_pdf.settled)
    assert result_pdf.probability.between(0, 1).all()
    assert mse < _mean_squared_error(
        test_pdf.approvedfordistribution.map(rates), test_pdf.settled
    )
    metrics = warehouse.table(settlement.SETTLEMENT_MODEL_NAME).read().first()
    assert (metrics.rows_tested, metrics.model_error) == (
        len(test_pdf),
        pytest.approx(mse),
    )

    loaded_model = settlement.load_settlement_model(warehouse)
    reservations_df = Sources(spark, rough_sources).read("reservations")
    unlabelled_df = reservations_df.drop("settledtimestp", "resstatus")
    _assert_same_estimates(
        settlement.score_settlement(loaded_model, unlabelled_df),
        result_pdf,
        "probability",
    )

    relabelled = [
        (
            {**line, "settledtimestp": datetime(2017, 1, 1)}
            if _is_held_out(line["usagekey"])
            else line
        )
        for line in read_source(rough_sources, "reservations")
    ]
    retrained_df = models.predict_settlement(spark, sources_of(reservations=relabelled))
    _assert_same_estimates(retrained_df, result_pdf, "probability")


def test_usage_value_model_beats_mean_per_area_baseline(
    spark, rough_sources, sources_of, warehouse
):
    result_df = models.predict_usage_value(spark, rough_sources, warehouse.root)
    labels_sql = f"""
        SELECT {", ".join(USAGE_KEYS)}, reportrowkey % 5 = 0 AS held_out, sum(amount) AS paid
        FROM (SELECT DISTINCT COLUMNS('key$') FROM report_works WHERE COLUMNS('key$') IS NOT NULL)
        LEFT JOIN payments USING ({", ".join(USAGE_KEYS)})
        GROUP BY ALL"""
    assert_same_table(result_df.drop("predicted"), run_sql(labels_sql, rough_sources))

    areas_sql = """
        SELECT processkey, max(rtrim(distributionareacode, ' ')) AS area
        FROM process_records WHERE kind = 'process' AND processkey IS NOT NULL GROUP BY 1"""
    usages_pdf = result_df.toPandas().merge(
        run_sql(areas_sql, rough_sources).to_pandas(), how="left"
    )
    usages_pdf = usages_pdf.fillna({"area": "none"}).astype({"paid": float})
    labelled_pdf = usages_pdf[usages_pdf.paid > 0].assign(
        log_paid=lambda pdf: np.log(pdf.paid)
    )
    train_pdf = labelled_pdf[~labelled_pdf.held_out]
    test_pdf = labelled_pdf[labelled_pdf.held_out]
    baseline = test_pdf.area.map(train_pdf.groupby("area").log_paid.mean())
    mse = _mean_squared_error(np.log(test_pdf.predicted), test_pdf.log_paid)
    assert (usages_pdf.predicted > 0).all() and np.isfinite(usages_pdf.predicted).all()
    assert mse < 0.8 * _mean_squared_error(baseline, test_pdf.log_paid)
    metrics = warehouse.table(usage_value.USAGE_VALUE_MODEL_NAME).read().first()
    assert metrics.model_error == pytest.approx(mse)

    unlabelled_df = usage_value.get_reported_usages(Sources(spark, rough_sources))
    loaded_model = usage_value.UsageValueModel.load(warehouse)
    _assert_same_estimates(loaded_model.value(unlabelled_df), usages_pdf, "predicted")

    table_names = ("report_works", "process_records", "payments")
    tables = {name: read_source(rough_sources, name) for name in table_names}
    train_payments = [
        line
        for line in tables.pop("payments")
        if not _is_held_out(line["reportrowkey"])
    ]
    retrained_df = models.predict_usage_value(
        spark, sources_of(**tables, payments=train_payments)
    )
    _assert_same_estimates(retrained_df, usages_pdf, "predicted")


def test_forecast_beats_previous_year_baseline(
    spark, rough_sources, sources_of, warehouse
):
    result_df = models.forecast_work_earnings(spark, rough_sources, warehouse.root)
    totals_sql = """
        SELECT iceworkkey,
            greatest(sum(amount) FILTER (load_year = 2016), 0) AS previous,
            greatest(sum(amount) FILTER (load_year = 2017), 0) AS actual
        FROM payments WHERE iceworkkey IS NOT NULL GROUP BY 1 HAVING min(load_year) < 2017"""
    assert_same_table(result_df.drop("forecast"), run_sql(totals_sql, rough_sources))

    works_pdf = result_df.toPandas().astype(float)
    log_pdf = np.log1p(works_pdf)
    errors = [
        _mean_squared_error(log_pdf[column], log_pdf.actual)
        for column in ("forecast", "previous")
    ]
    assert (works_pdf.forecast >= 0).all() and errors[0] < 0.8 * errors[1]
    metrics = warehouse.table(forecast.FORECAST_QUALITY_TABLE).read().first()
    assert [metrics.model_error, metrics.previous_year_error] == pytest.approx(errors)

    train_payments = [
        line
        for line in read_source(rough_sources, "payments")
        if line["load_year"] < 2017
    ]
    retrained_df = models.forecast_work_earnings(
        spark, sources_of(payments=train_payments)
    )
    _assert_same_estimates(retrained_df, works_pdf, "forecast")


def test_forecast_beats_baseline_with_one_year_of_history(
    spark, regular_sources, sources_of, warehouse
):
    lines = [
        line
        for line in read_source(regular_sources, "payments")
        if line["load_year"] >= 2016
    ]
    models.forecast_work_earnings(spark, sources_of(payments=lines), warehouse.root)
    metrics = warehouse.table(forecast.FORECAST_QUALITY_TABLE).read().first()
    assert metrics.model_error < 0.9 * metrics.previous_year_error


@pytest.mark.parametrize("holders", [1, 3])
def test_identical_holders_persist_a_single_centroid(
    spark, sources_of, warehouse, holders
):
    folder = sources_of(payments=[payment(iceipbasekey=key) for key in range(holders)])
    assert (
        sorted_rows(models.segment_holders(spark, folder, warehouse.root), "segment")
        == [(0,)] * holders
    )
    centroid = segments.load_segment_model(warehouse).stages[1].mean
    assert list(centroid) == pytest.approx([np.log1p(70), 0, 0, 0])


def test_segments_are_compact_and_converged(spark, rough_sources, warehouse):
    result_df = models.segment_holders(spark, rough_sources, warehouse.root)
    profiles_sql = """
        SELECT iceipbasekey, coalesce(sum(amount), 0) AS paid, count(DISTINCT iceworkkey) AS works,
            count(DISTINCT distributionkey) AS runs,
            count(*) FILTER (rtrim(typeofright, ' ') = 'MR') / count(*) AS mechanical_share
        FROM payments WHERE iceipbasekey IS NOT NULL GROUP BY iceipbasekey"""
    assert_same_table(result_df.drop("segment"), run_sql(profiles_sql, rough_sources))

    holders_pdf = result_df.toPandas()
    totals_pdf = holders_pdf[["paid", "works", "runs"]].astype(float).clip(lower=0)
    features = np.column_stack([np.log1p(totals_pdf), holders_pdf.mechanical_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(holders_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[holders_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == holders_pdf.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(features)), holders_pdf.segment].sum()
        <= 0.5 * (features**2).sum()
    )

    loaded_model = segments.load_segment_model(warehouse)
    assert sorted_rows(
        segments.assign_segments(loaded_model, result_df.drop("segment"))
    ) == sorted_rows(result_df)


@pytest.mark.parametrize(
    ("job", "in_range"),
    [
        (models.predict_settlement, "probability BETWEEN 0 AND 1"),
        (models.predict_usage_value, "predicted > 0 AND predicted < 1e30"),
        (models.forecast_work_earnings, "forecast >= 0 AND forecast < 1e40"),
        (models.segment_holders, "segment BETWEEN 0 AND 4"),
    ],
)
def test_predictions_stay_in_range_on_scrambled_data(
    spark, scrambled_sources, job, in_range
):
    assert sorted_rows(
        job(spark, scrambled_sources).selectExpr(in_range).distinct()
    ) == [(True,)]


def test_models_return_fallback_predictions_without_training_data(spark, sources_of):
    folder = sources_of(
        **make_source_tables(
            reservations=[reservation(usagekey=5, reservedamount=None)],
            report_works=[report_work(reportrowkey=5, duration=None)],
            payments=[payment(iceworkkey=1, iceipbasekey=1, load_year=2016)],
        )
    )
    assert models.predict_settlement(
        spark, folder
    ).first().probability == pytest.approx(0.5)
    assert models.predict_usage_value(spark, folder).first().predicted == pytest.approx(
        1
    )
    # A single payment is as likely to recur as not, so expect the log-scale midpoint, sqrt(71) - 1.
    assert sorted_rows(models.forecast_work_earnings(spark, folder)) == [
        (1, 70, 0, 7.4261)
    ]
    assert sorted_rows(models.forecast_work_earnings(spark, folder, year=2018)) == [
        (1, 0, 0, 0)
    ]
    assert sorted_rows(models.segment_holders(spark, folder), "segment") == [(0,)]


@pytest.mark.parametrize("job", [models.forecast_work_earnings, models.segment_holders])
def test_empty_payments_return_no_rows(spark, empty_sources, job):
    assert job(spark, empty_sources).isEmpty()


def test_publishing_model_marks_previous_version_unused(spark, warehouse):
    folders = [registry.new_model_folder(warehouse, "model") for _ in range(2)]
    for folder in folders:
        Path(folder).mkdir(parents=True)
        registry.publish_model(warehouse, "model", folder, spark.range(1))
    assert registry.get_current_model_folder(warehouse, "model") == folders[1]
    assert registry.list_unused_model_folders(warehouse, "model") == folders[:1]
