"""Test encoding, boosting, tuning and statistics against brute force on synthetic data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tablecast.functions.draws import uniform_int
from tablecast.operators import boosting, statistics, tuning
from tablecast.operators.boosting import BoostedTrees
from tablecast.operators.encoding import OrdinalEncoder, fit_pipeline_steps
from tests.helpers import assert_tables_equal, make_df, to_sorted_tuples

TREES = BoostedTrees(("a", "b", "dice"), "y", n_estimators=4, max_depth=2)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(0, [10, 2, 4], (2_000, 3)), columns=["a", "b", "dice"]
    )
    pdf["y"] = (5 + pdf.a**2) * (1 + pdf.b / 2) * np.exp(rng.normal(0, 0.1, len(pdf)))
    return spark.createDataFrame(pdf.reset_index(names="id")).cache()


def make_encoder(**options):
    return OrdinalEncoder(inputCols=["text"], outputCols=["code"], **options)


def test_ordinal_codes_follow_sort_order_for_any_type(spark):
    df = make_df(
        spark, "text string, size int", ("b", 10), ("B", 9), ("", None), (None, 10)
    )
    model = OrdinalEncoder(
        inputCols=["text", "size"], outputCols=["text", "size_code"]
    ).fit(df)
    assert model.getCategories() == {"text": ["", "B", "b"], "size": [9, 10]}
    assert to_sorted_tuples(model.transform(df)) == [(0, 999), (1, 0), (2, 1), (999, 1)]


def test_unseen_category_raises_unless_unseen_code_is_set(spark):
    train_df = make_df(spark, "text string", ("a",))
    new_df = make_df(spark, "text string", ("z",), (None,))
    with pytest.raises(Exception, match="unseen value in text: z"):
        make_encoder().fit(train_df).transform(new_df).collect()
    assert to_sorted_tuples(
        make_encoder(unseenCode=-1).fit(train_df).transform(new_df)
    ) == [(-1,), (999,)]


def test_category_codes_cannot_collide_with_reserved_codes(spark):
    def make_categories(count):
        return spark.range(count).select(F.col("id").cast("string").alias("text"))

    assert len(make_encoder().fit(make_categories(999)).getCategories()["text"]) == 999
    for options, count in [
        ({}, 1_000),
        ({"unseenCode": 5}, 6),
        ({"missingCode": -1}, 50_000),
    ]:
        with pytest.raises(ValueError, match="more distinct values"):
            make_encoder(**options).fit(make_categories(count))


def test_pipeline_steps_are_fitted_in_order_and_can_be_reloaded(spark, tmp_path):
    df = make_df(spark, "raw string", ("B",), ("a",), ("b",))
    lower = SQLTransformer(statement="SELECT raw, lower(raw) AS text FROM __THIS__")
    fit_pipeline_steps(df, {"lower": lower, "encode": make_encoder()}).save(
        str(tmp_path / "steps")
    )
    reloaded = PipelineModel.load(str(tmp_path / "steps"))
    assert to_sorted_tuples(reloaded.transform(df)) == [("B", 1), ("a", 0), ("b", 1)]
    with pytest.raises(ValueError, match="while fitting step 'encode'"):
        fit_pipeline_steps(df, {"lower": lower, "encode": make_encoder(missingCode=1)})


def test_boosting_on_aggregated_cells_matches_boosting_on_rows(planted):
    assembler = VectorAssembler(inputCols=list(TREES.inputs), outputCol="features")
    assembled_df = assembler.transform(planted)
    reference_model = GBTRegressor(
        labelCol="y", maxIter=4, maxDepth=2, stepSize=0.1
    ).fit(assembled_df)
    expected = reference_model.transform(assembled_df).drop("features")
    assert_tables_equal(TREES.fit(planted).transform(planted), expected)


def test_missing_feature_values_are_learned_as_separate_group(spark):
    rows = [
        (None, 100.0),
        (float("nan"), 100.0),
        (-5.0, 1.0),
        (5.0, 1.0),
        (0.0, float("nan")),
    ]
    df = make_df(spark, "a double, y double", *rows)
    predictions = (
        replace(TREES, inputs=("a",)).fit(df).transform(df).select("prediction")
    )
    assert to_sorted_tuples(predictions) == [(1,), (1,), (1,), (100,), (100,)]
    with pytest.raises(ValueError, match="no row has a finite y"):
        replace(TREES, inputs=("a",)).fit(df.where(F.isnan("y")))


@pytest.mark.parametrize(
    "value, is_high",
    [
        ("if(id % 20 = 0, (id + 1) / 7, 0)", "a > 0"),
        ("if(id % 2000 = 0, (id + 1) / 7, 0)", "a > 0"),
        ("if(id % 2000 = 0, 58, if(id % 59 = 58, 59, id % 59))", "a = 58"),
    ],
    ids=["95% zeros", "99.95% zeros", "rare category"],
)
def test_boosting_learns_skewed_features(spark, value, is_high):
    df = spark.range(40_000).selectExpr(
        f"{value} AS a", f"if({is_high}, 1010D, 10D) AS y"
    )
    model = replace(TREES, inputs=("a",), n_estimators=1, max_bins=16).fit(df)
    predictions = model.transform(df).select("y", F.round("prediction", 6)).distinct()
    assert to_sorted_tuples(predictions) == [(10, 10), (1_010, 1_010)]


def test_grid_search_reads_its_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(300).selectExpr("id", "id % 9 AS a", "double(1 + id % 9) AS y")
    estimator = replace(TREES, inputs=("a",))
    instrumented_df = df.mapInArrow(count_rows, df.schema)
    tuning.grid_search(estimator, {"n_estimators": (1, 2)}, instrumented_df, ["id"])
    assert rows_read.value == 300


def test_grid_search_matches_brute_force_cross_validation(planted):
    grid = {"n_estimators": (2, 4), "learning_rate": (0.3,)}
    search = tuning.grid_search(TREES, grid, planted, ["id"])
    fold = uniform_int(0, 2, ["id"], 0, "fold")
    evaluator = tuning.NegatedMapeEvaluator("y")
    folds = [(planted.where(fold != n), planted.where(fold == n)) for n in range(3)]
    for row in search.scores.collect():
        estimator = replace(
            TREES, n_estimators=row.n_estimators, learning_rate=row.learning_rate
        )
        scores = [
            evaluator.evaluate(estimator.fit(train).transform(test))
            for train, test in folds
        ]
        assert (row.mean_score, row.std_score) == pytest.approx(
            (np.mean(scores), np.std(scores))
        )
    assert search.best.n_estimators == 4
    assert_tables_equal(
        search.model.transform(planted), search.best.fit(planted).transform(planted)
    )


def test_grid_search_breaks_ties_by_lower_learning_rate_then_fewer_trees(planted):
    grid = {"n_estimators": (3, 2), "learning_rate": (0.2, 0.1)}
    search = tuning.grid_search(
        TREES, grid, planted.withColumn("y", F.lit(4.0)), ["id"]
    )
    ranked_df = search.scores.select("score_rank", "learning_rate", "n_estimators")
    assert to_sorted_tuples(ranked_df) == [
        (1, 0.1, 2),
        (2, 0.1, 3),
        (3, 0.2, 2),
        (4, 0.2, 3),
    ]
    with pytest.raises(ValueError, match="max_bins"):
        tuning.grid_search(TREES, {"max_bins": (8, 16)}, planted, ["id"])


def test_boosting_curve_matches_rmse_of_smaller_model(planted):
    train = planted.where("id < 1500")
    test = planted.where("id >= 1500")
    point = (
        tuning.compute_boosting_curve(TREES.fit(train), train, test)
        .where("tree_count = 2")
        .first()
    )
    smaller_model = replace(TREES, n_estimators=2).fit(train)
    rmse = F.expr("sqrt(avg(pow(y - prediction, 2)))")
    expected = [
        smaller_model.transform(df).agg(rmse).first()[0] for df in (train, test)
    ]
    assert [point.train_rmse, point.test_rmse] == pytest.approx(expected)


@pytest.mark.parametrize("loss", ["squared", "absolute"])
def test_staged_errors_include_all_rows_but_traverse_trees_once_per_cell(
    spark, planted, monkeypatch, loss
):
    model, weight = TREES.fit(planted), 1 / F.col("y")
    features = PipelineModel(model.stages[:2]).transform(
        planted.withColumn("_weight", weight)
    )
    expected = list(model.stages[2].evaluateEachIteration(features, loss))
    assert boosting.compute_staged_errors(
        model, planted, loss, weight
    ) == pytest.approx(expected, 1e-12)

    traversals = spark.sparkContext.accumulator(0)

    def count_traversals(nodes, cells):
        traversals.add(cells.shape[1])
        return 0.0

    monkeypatch.setattr(boosting, "_leaf_values", count_traversals)
    boosting.compute_staged_errors(model, planted.coalesce(1), loss, weight)
    assert (
        traversals.value
        == TREES.n_estimators * planted.select(*TREES.inputs).distinct().count()
    )


def test_permutation_importance_ranks_noise_last_regardless_of_partitioning(planted):
    model = TREES.fit(planted)
    ranked_df = tuning.permutation_importance(TREES, model, planted, ["id"])
    assert to_sorted_tuples(ranked_df.select("feature_rank", "feature")) == [
        (1, "a"),
        (2, "b"),
        (3, "dice"),
    ]
    assert_tables_equal(
        tuning.permutation_importance(TREES, model, planted.repartition(3), ["id"]),
        ranked_df,
    )


def test_correlations_use_pairwise_complete_rows(spark, planted):
    pdf = planted.toPandas().assign(constant=0.1)
    pdf.loc[::3, "y"] = np.nan
    pdf["shifted"] = pdf.a + 1e9
    columns = ["a", "y", "constant", "shifted"]
    actual = statistics.correlation_matrix(
        spark.createDataFrame(pdf), columns
    ).toPandas()
    matrix = actual.pivot(index="col_a", columns="col_b", values="corr").loc[
        columns, columns
    ]
    expected = pdf[["a", "y", "shifted"]].corr().reindex(index=columns, columns=columns)
    np.testing.assert_allclose(matrix, expected, atol=1e-6)


def test_approximate_distinct_is_accurate_and_ignores_duplicates_and_order(spark):
    def estimate_distinct_counts(df):
        keyed_df = df.withColumn("key", F.col("id") % 2)
        counts = statistics.approximate_distinct(keyed_df, "key", F.col("id"))
        return dict(to_sorted_tuples(counts.select("key", "distinct_count")))

    df = spark.range(200_000, numPartitions=1)
    assert estimate_distinct_counts(df) == pytest.approx(
        {0: 100_000, 1: 100_000, None: 200_000}, rel=0.03
    )
    assert estimate_distinct_counts(
        df.union(df.where("id % 3 = 0")).repartition(7)
    ) == estimate_distinct_counts(df)
