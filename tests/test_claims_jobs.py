"""Test the claims model jobs: full outputs, held-out accuracy and stored artifacts."""

import math
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pytest

from tablecast.plans import claims, clients, inventory, streams
from tablecast.plans.clients_sql import encode_categories_sql
from tests.helpers import (
    assert_tables_equal,
    run_duckdb,
    run_job_per_input,
    to_sorted_tuples,
)

PREDICTION = claims.PREDICTION_COL
CLIENTS_SQL = encode_categories_sql("policyholders", "policyholders")
LABELLED_CLIENTS_SQL = f"(SELECT * FROM {CLIENTS_SQL} WHERE isfinite(total_claims))"

# The default grid takes about a minute to search; this faster one has the same shape.
SMALL_PARAM_GRID = {"n_estimators": (4, 12), "learning_rate": (0.1, 0.2)}


@pytest.fixture
def run(spark, small_data, medium_data):
    """Provide a job runner that returns (data_dir, result) for the small and medium datasets."""

    def run_on_samples(job, **options):
        return run_job_per_input(
            spark, job, [small_data, medium_data], **options
        ).items()

    return run_on_samples


def mape(pdf, predicted):
    errors = (pdf.total_claims - predicted).abs() / pdf.total_claims.abs()
    return errors[np.isfinite(pdf.total_claims) & (pdf.total_claims != 0)].mean()


def compute_mean_claim(data_dir):
    return run_duckdb(
        data_dir, f"SELECT avg(total_claims) FROM {LABELLED_CLIENTS_SQL}"
    )[0][0].as_py()


def assert_halves_baseline_mape(pdf, data_dir):
    assert np.isfinite(pdf[PREDICTION]).all()
    assert mape(pdf, pdf[PREDICTION]) <= 0.5 * mape(pdf, compute_mean_claim(data_dir))


def assert_ten_percent_test_split(pdf):
    assert set(pdf.split) == {"train", "test"}
    assert abs((pdf.split == "test").sum() - len(pdf) / 10) <= 1.5 * math.sqrt(len(pdf))


def test_split_ratio_is_consistent_across_subsets(spark, sample_data):
    result = claims.policyholder_random_split(spark, sample_data).toArrow()
    assert_tables_equal(
        result.drop("split"),
        run_duckdb(sample_data, "SELECT id, smoker FROM policyholders"),
    )
    pdf = result.to_pandas().sort_values("id")
    large_groups = [
        group for _, group in pdf.groupby("smoker", dropna=False) if len(group) >= 100
    ]
    for subset in [pdf, pdf[: len(pdf) // 2], pdf[len(pdf) // 2 :], *large_groups]:
        assert_ten_percent_test_split(subset)


def test_boosted_regression_predicts_for_every_labelled_client(run):
    for data_dir, result in run(claims.claims_boosted_regression):
        expected = run_duckdb(
            data_dir, f"SELECT id, total_claims FROM {LABELLED_CLIENTS_SQL}"
        )
        assert_tables_equal(result.select(["id", "total_claims"]), expected)
        pdf = result.to_pandas()
        assert_ten_percent_test_split(pdf)
        assert_halves_baseline_mape(pdf[pdf.split == "test"], data_dir)


def test_training_rmse_decreases_with_tree_count(run):
    tree_params = replace(claims.CLAIMS_TREES, n_estimators=15)
    for data_dir, result in run(claims.claims_boosting_curve, trees=tree_params):
        curve = result.to_pandas()
        stats_sql = f"SELECT count(*), stddev(total_claims) FROM {LABELLED_CLIENTS_SQL}"
        ((count, stddev),) = to_sorted_tuples(run_duckdb(data_dir, stats_sql))
        assert list(curve.tree_count) == list(range(1, 16))
        assert set(curve.labelled_rows) == {count}
        assert (
            curve.train_rmse.is_monotonic_decreasing
            and curve.train_rmse.min() <= 0.7 * stddev
        )
        assert list(curve.index[curve.is_best]) == [curve.test_rmse.idxmin()]


def test_age_and_smoking_have_highest_feature_importance(run):
    for data_dir, result in run(claims.claims_feature_importance):
        ranked = result.to_pandas().sort_values("feature_rank")
        assert list(ranked.feature_rank) == [1, 2, 3, 4, 5]
        assert set(ranked.feature[:2]) == {"age", "smoker_encoded"}
        assert (
            ranked.mape_increase.is_monotonic_decreasing
            and ranked.base_mape.nunique() == 1
        )


def test_grid_search_ranks_candidates_and_registers_best_model(
    spark, small_data, store, store_dir
):
    scores = claims.claims_grid_search(spark, small_data, store_dir=store_dir)
    assert dict(scores.dtypes)["learning_rate"] == "decimal(2,1)"
    scores = scores.toPandas().sort_values("score_rank")
    assert set(zip(scores.n_estimators, scores.learning_rate)) == {
        (count, Decimal(rate)) for count in (100, 200) for rate in ("0.1", "0.2")
    }
    assert scores.mean_score.is_monotonic_decreasing
    assert list(scores.is_best) == [True, False, False, False]
    labelled_pdf = run_duckdb(small_data, f"FROM {LABELLED_CLIENTS_SQL}").to_pandas()
    assert -scores.mean_score.max() <= 0.5 * mape(
        labelled_pdf, compute_mean_claim(small_data)
    )
    best_model = store.models.load("tuned_total_claims").stages[-2]
    assert best_model.getNumTrees == scores.n_estimators.iloc[0]


def test_trains_and_registers_model_from_raw_client_data(
    spark, small_data, store, store_dir
):
    result = claims.claims_model_training(
        spark, small_data, store_dir=store_dir, grid=SMALL_PARAM_GRID
    )
    result = result.toArrow()
    columns = [*claims.MODEL_INPUTS, claims.LABEL_COL]
    assert_tables_equal(
        result.select(columns),
        run_duckdb(small_data, f"FROM {LABELLED_CLIENTS_SQL}").select(columns),
    )
    pdf = result.to_pandas()
    assert_ten_percent_test_split(pdf)
    assert_halves_baseline_mape(pdf[pdf.split == "test"], small_data)
    assert store.table(clients.FEATURE_TABLE).exists()
    assert "id" not in store.datasets.read("client_features").columns
    assert "cross-validated" in store.models.find(claims.MODEL_NAME).remark


def test_batch_prediction_scores_each_change_once(run):
    for data_dir, result in run(claims.claims_batch_predict):
        columns = (*claims.MODEL_INPUTS, claims.LABEL_COL)
        casts_sql = ", ".join(f"{name}::DOUBLE AS {name}" for name in columns)
        feed_sql = encode_categories_sql("policyholder_feed", "policyholders")
        expected = run_duckdb(
            data_dir, f"SELECT DISTINCT change_id, {casts_sql} FROM {feed_sql}"
        )
        assert_tables_equal(result.drop(PREDICTION), expected)
        assert_halves_baseline_mape(result.to_pandas(), data_dir)


def test_predictions_are_finite_for_missing_unseen_and_infinite_inputs(
    spark, awkward_data
):
    pdf = claims.claims_batch_predict(spark, awkward_data).toPandas()
    assert len(pdf) == 6 and np.isfinite(pdf[PREDICTION]).all()


def test_scoring_loads_model_and_dataset_from_store_by_name(
    spark, sample_data, store, store_dir
):
    result = claims.score_by_version(spark, sample_data, store_dir=store_dir).toArrow()
    expected = run_duckdb(
        sample_data, f"SELECT age, smoker_encoded, total_claims FROM {CLIENTS_SQL}"
    )
    assert_tables_equal(result.drop(PREDICTION), expected)
    assert_halves_baseline_mape(result.to_pandas(), sample_data)

    store.datasets.save("no_bmi", store.datasets.read("client_features").drop("bmi"))
    with pytest.raises(ValueError, match="bmi"):
        claims.score_dataset(store, claims.MODEL_NAME, None, "no_bmi", "v1")
    for invalid_args in [
        ("other", "v1", "no_bmi", "v1"),
        (claims.MODEL_NAME, None, "no_bmi", "v9"),
    ]:
        with pytest.raises(LookupError):
            claims.score_dataset(store, *invalid_args)


def test_saved_model_versions_round_trip(spark, small_data, store_dir):
    claims.score_by_version(spark, small_data, store_dir=store_dir)
    result = claims.model_save_versions(
        spark, small_data, store_dir=store_dir
    ).toArrow()
    client_count = run_duckdb(small_data, "FROM policyholders").num_rows
    assert to_sorted_tuples(result.drop("mean_prediction")) == [
        (1, "predict_claims", "v1", "first", False, client_count, 0),
        (2, "predict_claims", "v2", "second", True, client_count, 0),
        (3, "predict_claims", "v4", "third", False, client_count, 0),
    ]
    means = result["mean_prediction"].to_pylist()
    assert means == pytest.approx([compute_mean_claim(small_data)] * 3, rel=0.15)


def test_boosted_trees_outperform_mean_baseline_on_new_clients(run):
    baseline_sql = """
        WITH newest AS (
            SELECT * FROM policyholder_feed WHERE id NOT IN (SELECT id FROM policyholders)
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
        )
        SELECT segment, count(*) AS client_count, avg(abs(1 - {mean} / total_claims)) AS v1_mape
        FROM (SELECT *, unnest(['all', if(smoker = 'yes', 'smoker', 'other')]) AS segment
              FROM newest)
        WHERE isfinite(total_claims) AND total_claims <> 0 GROUP BY ALL"""
    for data_dir, result in run(claims.model_version_comparison):
        expected = run_duckdb(
            data_dir, baseline_sql.format(mean=compute_mean_claim(data_dir))
        )
        assert_tables_equal(result.select(range(3)), expected)
        overall = result.to_pandas().set_index("segment").loc["all"]
        assert overall.winner == "v2" and overall.v2_mape <= 0.6 * overall.v1_mape


def test_streaming_predictions_match_batch_predictions(
    spark, small_data, store, store_dir
):
    streamed_df = streams.stream_claims_scoring(spark, small_data, store_dir=store_dir)
    feed_df = spark.read.parquet(f"{small_data}/policyholder_feed.parquet").distinct()
    batch_df = store.models.apply(feed_df, "predict_claims_from_records").selectExpr(
        "change_id", "id", "'v1' AS model_version", claims.LABEL_COL, PREDICTION
    )
    assert_tables_equal(streamed_df, batch_df)
    assert_halves_baseline_mape(streamed_df.toPandas(), small_data)


def test_sql_predictions_match_direct_predictions(
    spark, any_data, small_data, store_dir
):
    outlook = claims.sql_claims_outlook(spark, any_data, store_dir=store_dir).toArrow()
    actual_claims_sql = """
        SELECT coalesce(county, '(missing)') AS county, coalesce(smoker, '(missing)') AS smoker,
               count(*) AS client_count,
               count(*) FILTER (isfinite(total_claims)) AS labelled_count,
               sum(total_claims) FILTER (isfinite(total_claims)) AS actual_claims
        FROM policyholders GROUP BY 1, 2"""
    assert_tables_equal(
        outlook.select(range(5)), run_duckdb(any_data, actual_claims_sql)
    )
    pdf = outlook.to_pandas()
    assert list(pdf.expected_claims) == pytest.approx(
        list(pdf.direct_claims), rel=1e-12
    )
    if any_data == small_data:
        error = (pdf.expected_labelled - pdf.actual_claims).abs().sum()
        assert error <= 0.2 * pdf.actual_claims.sum()
    for invalid_options in ({"model_name": "other"}, {"version_name": "v9"}):
        with pytest.raises(LookupError):
            claims.sql_claims_outlook(
                spark, any_data, store_dir=store_dir, **invalid_options
            )


def test_version_listing_matches_stored_artifacts(spark, small_data, store, store_dir):
    def count_rows(relation):
        return run_duckdb(small_data, f"FROM {relation}").num_rows

    def count_series(keys):
        return count_rows(
            f"""(SELECT {keys} FROM ticket_sales
                 WHERE qty IS NOT NULL AND ticket_type IN ('Adult', 'Child', 'Senior')
                   AND ticket_date BETWEEN '2020-01-01' AND '2024-06-01'
                 GROUP BY ALL HAVING count(DISTINCT ticket_date) >= 28) WHERE COLUMNS(*) NOTNULL"""
        )

    expected_versions = [
        ("dataset", "client_features", "v1", True, count_rows("policyholders")),
        ("dataset", "client_features", "v2", False, count_rows(LABELLED_CLIENTS_SQL)),
        ("model", "predict_claims", "v1", False, count_rows(LABELLED_CLIENTS_SQL)),
        ("model", "predict_claims", "v2", True, count_rows(LABELLED_CLIENTS_SQL)),
        ("forecast", "chain_tickets", "v1", True, count_series("ticket_type")),
        (
            "forecast",
            "cinema_tickets",
            "v1",
            True,
            count_series("cinema_id, ticket_type"),
        ),
    ]
    versions_df = inventory.stored_version_listing(
        spark, small_data, store_dir=store_dir
    )
    assert to_sorted_tuples(versions_df) == sorted(
        (*entry[:3], f"2024-07-01 00:0{minute}:00 - {entry[2]}", *entry[3:])
        for minute, entry in enumerate(expected_versions, start=1)
    )
    models_df = inventory.stored_version_listing(
        spark, "/nowhere", store_dir=store_dir, kind="model"
    )
    assert_tables_equal(models_df, versions_df.where("kind = 'model'"))
    assert store.versions(name="chain_tickets").count() == 1
