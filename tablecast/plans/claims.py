"""Train, tune, register and apply models that predict a client's total claims."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.functions.numbers import is_finite, mape
from tablecast.operators import tuning
from tablecast.operators.boosting import BoostedTrees, TrainingSet, fit_mean_baseline
from tablecast.operators.changes import get_latest_per_key
from tablecast.operators.halving import successive_halving
from tablecast.operators.ordering import with_stored_position
from tablecast.plans.clients import (
    CHANGE_ORDER_COLUMNS,
    FEATURE_TABLE,
    UNSEEN_CODE,
    encode_table,
    read_encoded_clients,
    fit_encoder,
)
from tablecast.plans.versions import FEATURE_DATASET, snapshot_features
from tablecast.session import materialize, run_concurrently
from tablecast.sources.inputs import read_input
from tablecast.sources.registry import Version
from tablecast.sources.store import Store
from tablecast.sql import register_model

# Registry names of the model for encoded features and the pipeline for raw client records.
MODEL_NAME = "predict_claims"
RECORD_MODEL_NAME = "predict_claims_from_records"

LABEL_COL = "total_claims"
PREDICTION_COL = "total_claims_prediction"
MODEL_INPUTS = ("age", "gender_encoded", "children", "bmi", "smoker_encoded")
RAW_INPUTS = ("age", "gender", "children", "bmi", "smoker")

CLAIMS_TREES = BoostedTrees(
    MODEL_INPUTS,
    LABEL_COL,
    PREDICTION_COL,
    n_estimators=100,
    learning_rate=0.1,
    max_depth=3,
    max_bins=16,
    amounts=("age",),
)

# Nearly as accurate as the full model, and several times faster for training and inference.
COMPACT_TREES = replace(CLAIMS_TREES, n_estimators=10, learning_rate=0.3, max_depth=4)

PARAM_GRID = {"n_estimators": (100, 200), "learning_rate": (0.1, 0.2)}
SPLIT_WEIGHTS = {"train": 0.9, "test": 0.1}

HALVING_CANDIDATES = tuple(
    {"learning_rate": rate, "max_depth": depth}
    for rate in (0.1, 0.2)
    for depth in (3, 4, 5, 6)
)
VALIDATION_SPLIT_WEIGHTS = {"train": 0.7, "validation": 0.2, "test": 0.1}

_CATEGORICAL_INPUTS = ("gender", "smoker")


def fit_claims_pipeline(
    clients: DataFrame, trees: BoostedTrees = COMPACT_TREES
) -> PipelineModel:
    """Fit a pipeline of an encoder and boosted trees that can score any raw client record."""
    encoder = fit_encoder(clients, _CATEGORICAL_INPUTS, UNSEEN_CODE)
    return PipelineModel(
        [*encoder.stages, *trees.fit(encoder.transform(clients)).stages]
    )


def register_claims_pipeline(
    store: Store,
    data_dir: str,
    model_name: str,
    version_name: str | None = None,
    remark: str | None = None,
) -> Version:
    """Run :func:`fit_claims_pipeline` on the raw clients and register a model version."""
    clients = read_input(store.spark, data_dir, "policyholders")
    model = fit_claims_pipeline(clients)
    return store.models.save(
        model_name,
        model,
        RAW_INPUTS,
        version_name,
        remark,
        _count_labelled_rows(clients),
    )


def score_dataset(
    store: Store,
    model: str,
    model_version: str | None,
    dataset: str,
    dataset_version: str | None,
) -> DataFrame:
    """Score a stored dataset with a stored model; a version of ``None`` means the default."""
    return store.models.apply(
        store.datasets.read(dataset, dataset_version), model, model_version
    )


def policyholder_random_split(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Assign clients to a reproducible random train/test split."""
    clients = read_input(spark, data_dir, "policyholders")
    return tuning.random_split(clients, ["id"], weights, seed).select(
        "id", "smoker", "split"
    )


def claims_boosted_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: BoostedTrees = CLAIMS_TREES,
    seed: int = 0,
) -> DataFrame:
    """Fit a boosted-tree regressor for total claims and score the train and test splits."""
    clients = _split_clients(spark, data_dir, seed)
    model = trees.fit(_part(clients, "train"))
    return model.transform(clients).select("id", "split", trees.label, trees.output)


def claims_boosting_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: BoostedTrees = CLAIMS_TREES,
    seed: int = 0,
) -> DataFrame:
    """Compute train and test RMSE by tree count to show how many trees the claims model needs."""
    clients = _split_clients(spark, data_dir, seed)
    train = _part(clients, "train")
    test = _part(clients, "test")
    labelled_count = F.lit(clients.count()).cast("long").alias("labelled_rows")
    curve = tuning.compute_boosting_curve(trees.fit(train), train, test)
    return curve.select(
        "tree_count", labelled_count, "train_rmse", "test_rmse", "is_best"
    )


def claims_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: BoostedTrees = COMPACT_TREES,
    seed: int = 0,
) -> DataFrame:
    """Rank the claims model's features by permutation importance on the test split."""
    clients = _split_clients(spark, data_dir, seed)
    model = trees.fit(_part(clients, "train"))
    return tuning.permutation_importance(
        trees, model, _part(clients, "test"), ["id"], seed
    )


def claims_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    grid: Mapping[str, Sequence[float]] = PARAM_GRID,
    inputs: Sequence[str] = MODEL_INPUTS,
    label: str = LABEL_COL,
    seed: int = 0,
) -> DataFrame:
    """Cross-validate a parameter grid, refit the best model on all train rows and register it."""
    train = _part(
        _split(read_encoded_clients(spark, data_dir), "id", seed, label), "train"
    )
    trees = replace(
        CLAIMS_TREES, inputs=tuple(inputs), label=label, output=f"{label}_prediction"
    )
    search = tuning.grid_search(trees, grid, train, ["id"], seed=seed)
    registry = Store(spark, store_dir).models
    registry.save(
        f"tuned_{label}",
        search.model,
        inputs,
        None,
        _format_search_remark(search),
        search.training_rows,
    )
    param_types = {
        "n_estimators": "int",
        "learning_rate": _infer_decimal_type(grid.get("learning_rate", ())),
    }
    return search.scores.withColumns(
        {
            name: F.col(name).cast(data_type)
            for name, data_type in param_types.items()
            if name in grid
        }
    )


def claims_adaptive_search(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    candidates: Sequence[Mapping[str, float]] = HALVING_CANDIDATES,
    budgets: Sequence[int] = (25, 50, 100, 200),
    patience: int = 10,
    inputs: Sequence[str] = MODEL_INPUTS,
    label: str = LABEL_COL,
    seed: int = 0,
) -> DataFrame:
    """Tune the claims model using successive halving and early stopping to reduce training cost.

    The best model is registered as ``adaptive_<label>`` with its hyperparameters. Only then is it
    evaluated on the test split to compute ``test_mape``.
    """
    clients = read_encoded_clients(spark, data_dir).filter(is_finite(F.col(label)))
    clients = tuning.random_split(clients, ["id"], VALIDATION_SPLIT_WEIGHTS, seed)
    train, validation, test = (
        _part(clients, split) for split in VALIDATION_SPLIT_WEIGHTS
    )
    trees = replace(
        CLAIMS_TREES, inputs=tuple(inputs), label=label, output=f"{label}_prediction"
    )
    search = successive_halving(trees, candidates, train, validation, budgets, patience)

    registry = Store(spark, store_dir).models
    model_name = f"adaptive_{label}"
    param_names = "n_estimators", "learning_rate", "max_depth"
    best_params = {name: getattr(search.best, name) for name in param_names}
    remark = "{n_estimators} trees of depth {max_depth} at rate {learning_rate}".format(
        **best_params
    )
    version = registry.save(
        model_name,
        search.model,
        inputs,
        None,
        remark,
        search.training_rows,
        **best_params,
    )
    scored = registry.apply(test, model_name, version.version_name)
    test_mape = F.lit(
        scored.agg(mape(F.col(label), F.col(trees.output))).first()[0]
    ).cast("double")

    is_best = (F.col("tree_budget") == budgets[-1]) & (F.col("score_rank") == 1)
    learning_rates = [
        params.get("learning_rate", trees.learning_rate) for params in candidates
    ]
    rate_col = F.col("learning_rate").cast(_infer_decimal_type(learning_rates))
    return search.scores.withColumns(
        {"learning_rate": rate_col, "test_mape": F.when(is_best, test_mape)}
    )


def claims_model_training(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    grid: Mapping[str, Sequence[float]] = PARAM_GRID,
    seed: int = 0,
) -> DataFrame:
    """Train end to end from raw clients: encode, snapshot, split, tune, register and predict.

    For reproducibility, the model is trained on an immutable dataset version and shares its
    version name. Returns that version's labelled rows, scored by the registered model.
    """
    store = Store(spark, store_dir)
    snapshot = _create_feature_snapshot(store, data_dir)
    # A dataset version has no ids, but it is immutable, so row position is a stable key.
    features = with_stored_position(
        store.datasets.read(snapshot.name, snapshot.version_name), "row"
    )
    features = _split(features, "row", seed)
    search = tuning.grid_search(
        CLAIMS_TREES, grid, _part(features, "train"), ["row"], seed=seed
    )

    remark = (
        f"{_format_search_remark(search)} on {snapshot.name} {snapshot.version_name}"
    )
    version = store.models.save(
        MODEL_NAME,
        search.model,
        MODEL_INPUTS,
        snapshot.version_name,
        remark,
        search.training_rows,
    )
    store.record_versions("model")
    registered_model = store.models.load(MODEL_NAME, version.version_name)
    if (
        _compare_reloaded_predictions(
            search.model, registered_model, _part(features, "test")
        )
        .first()
        .changed_predictions
    ):
        raise RuntimeError(
            f"version {version.version_name} does not predict as it did when fitted"
        )
    return registered_model.transform(features).select(
        *MODEL_INPUTS, LABEL_COL, "split", PREDICTION_COL
    )


def claims_batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict claims for each change feed record and return the model inputs as doubles.

    The model is trained on existing clients only. Records with missing or unseen values still get
    a prediction.
    """
    model = fit_claims_pipeline(read_input(spark, data_dir, "policyholders"))
    feed = read_input(spark, data_dir, "policyholder_feed")
    changes = feed.select("change_id", *RAW_INPUTS, LABEL_COL).distinct()
    double_cols = [F.col(name).cast("double") for name in (*MODEL_INPUTS, LABEL_COL)]
    return model.transform(changes).select("change_id", *double_cols, PREDICTION_COL)


def score_by_version(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Register dataset and model versions, then load both by name and score the dataset."""
    store = Store(spark, store_dir)
    version_name = _create_feature_snapshot(store, data_dir).version_name
    features = store.datasets.read(FEATURE_DATASET, version_name)
    model = COMPACT_TREES.fit(features)
    store.models.save(
        MODEL_NAME,
        model,
        MODEL_INPUTS,
        version_name,
        training_rows=_count_labelled_rows(features),
    )
    scored = score_dataset(
        store, MODEL_NAME, version_name, FEATURE_DATASET, version_name
    )
    return scored.select("age", "smoker_encoded", LABEL_COL, PREDICTION_COL)


def model_save_versions(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Register and reload three models with different tree counts; set the second as default."""
    registry = Store(spark, store_dir).models
    clients = read_encoded_clients(spark, data_dir, _CATEGORICAL_INPUTS)
    tree_configs = [replace(COMPACT_TREES, n_estimators=count) for count in (4, 7, 10)]
    examples = materialize(COMPACT_TREES.examples(clients))
    fitted_models = run_concurrently(
        spark, TrainingSet.prepare(COMPACT_TREES, examples).fit, tree_configs
    )
    save_model = partial(registry.save, MODEL_NAME, training_rows=examples.count())

    checks = []
    version_specs = zip(fitted_models, ("v1", "v2", None), ("first", "second", "third"))
    for save_order, (model, version_name, remark) in enumerate(version_specs, start=1):
        saved_version = save_model(
            model, MODEL_INPUTS, version_name, remark
        ).version_name
        check = _compare_reloaded_predictions(
            model, registry.load(MODEL_NAME, saved_version), clients
        )
        checks.append(
            check.withColumns(
                {"save_order": F.lit(save_order), "version_name": F.lit(saved_version)}
            )
        )
    registry.set_default(MODEL_NAME, "v2")

    return (
        registry.listing(MODEL_NAME)
        .join(reduce(DataFrame.union, checks), "version_name")
        .select(
            "save_order",
            F.col("name").alias("model_name"),
            "version_name",
            "remark",
            "is_default",
            "rows_scored",
            "changed_predictions",
            "mean_prediction",
        )
    )


def model_version_comparison(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Compare a mean baseline (``v1``) with boosted trees (``v2``) on new clients in the feed."""
    store = Store(spark, store_dir)
    model_name = "claims_candidates"
    registry = store.models
    clients = read_input(spark, data_dir, "policyholders")
    if "v1" not in registry.version_names(model_name):
        baseline = fit_mean_baseline(clients, LABEL_COL, PREDICTION_COL)
        registry.save(
            model_name, baseline, [], "v1", "mean claim", _count_labelled_rows(clients)
        )
    if "v2" not in registry.version_names(model_name):
        register_claims_pipeline(store, data_dir, model_name, "v2", "boosted trees")

    feed = read_input(spark, data_dir, "policyholder_feed").filter(
        F.col("id").isNotNull()
    )
    claims = F.col(LABEL_COL)
    scored = (
        get_latest_per_key(
            feed.select("id", *CHANGE_ORDER_COLUMNS, *RAW_INPUTS, LABEL_COL),
            ["id"],
            CHANGE_ORDER_COLUMNS,
        )
        .filter(is_finite(claims) & (claims != 0))
        .join(clients, "id", "anti")
    )
    mape_exprs = []
    for version in ("v1", "v2"):
        scored = registry.apply(scored, model_name, version).withColumnRenamed(
            PREDICTION_COL, version
        )
        mape_exprs.append(mape(claims, F.col(version)).alias(f"{version}_mape"))
    segments = F.array(
        F.lit("all"), F.when(F.col("smoker") == "yes", "smoker").otherwise("other")
    )
    return (
        scored.withColumn("segment", F.explode(segments))
        .groupBy("segment")
        .agg(F.count("*").alias("client_count"), *mape_exprs)
        .withColumn(
            "winner", F.when(F.col("v2_mape") < F.col("v1_mape"), "v2").otherwise("v1")
        )
    )


def sql_claims_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    model_name: str = RECORD_MODEL_NAME,
    version_name: str | None = None,
) -> DataFrame:
    """Compare expected and actual claims by county and smoker status, calling the model from SQL.

    The default model is trained and registered if missing; any other model or version must exist.
    As a cross-check, ``direct_claims`` sums predictions from the same model applied outside SQL.
    """
    store = Store(spark, store_dir)
    if model_name == RECORD_MODEL_NAME and model_name not in store.models.names():
        register_claims_pipeline(store, data_dir, model_name)
    register_model(
        store.models, model_name, version_name, function_name="expected_claims_of"
    )
    clients = read_input(spark, data_dir, "policyholders", spread=True)
    return spark.sql(
        """
        WITH scored AS (
            SELECT county, smoker, total_claims, total_claims_prediction,
                   expected_claims_of(age, gender, children, bmi, smoker) AS expected,
                   abs(total_claims) < double('infinity') AS is_labelled
            FROM {clients}
        )
        SELECT coalesce(county, '(missing)') AS county, coalesce(smoker, '(missing)') AS smoker,
               count(*) AS client_count,
               count_if(is_labelled) AS labelled_count,
               sum(total_claims) FILTER (WHERE is_labelled) AS actual_claims,
               sum(expected) FILTER (WHERE is_labelled) AS expected_labelled,
               sum(expected) AS expected_claims,
               sum(total_claims_prediction) AS direct_claims
        FROM scored
        GROUP BY 1, 2
        """,
        clients=store.models.apply(clients, model_name, version_name),
    )


def _count_labelled_rows(df: DataFrame) -> int:
    return df.filter(is_finite(F.col(LABEL_COL))).count()


def _create_feature_snapshot(store: Store, data_dir: str) -> Version:
    encode_table(
        store, read_input(store.spark, data_dir, "policyholders"), FEATURE_TABLE
    )
    return snapshot_features(store)


def _compare_reloaded_predictions(
    fitted_model: PipelineModel, reloaded_model: PipelineModel, df: DataFrame
) -> DataFrame:
    """Return a one-row summary comparing predictions before saving and after reloading a model."""
    scored = fitted_model.transform(df).withColumnRenamed(
        PREDICTION_COL, "before_saving"
    )
    reloaded_prediction = F.col(PREDICTION_COL)
    return reloaded_model.transform(scored).agg(
        F.count_if(is_finite(reloaded_prediction)).alias("rows_scored"),
        F.count_if(reloaded_prediction != F.col("before_saving")).alias(
            "changed_predictions"
        ),
        F.avg(reloaded_prediction).alias("mean_prediction"),
    )


def _split(df: DataFrame, key: str, seed: int, label: str = LABEL_COL) -> DataFrame:
    return tuning.random_split(
        df.filter(is_finite(F.col(label))), [key], SPLIT_WEIGHTS, seed
    )


def _split_clients(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return _split(
        read_encoded_clients(spark, data_dir, _CATEGORICAL_INPUTS), "id", seed
    )


def _part(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split") == split)


def _format_search_remark(search: tuning.SearchResult) -> str:
    return f"{search.best.n_estimators} trees at rate {search.best.learning_rate}, cross-validated"


def _infer_decimal_type(rates: Sequence[float]) -> str:
    """Return the narrowest decimal type that represents all ``rates``, assumed to be at most 1."""
    scale = next(
        places for places in range(1, 18) if all(round(r, places) == r for r in rates)
    )
    return f"decimal({scale + 1},{scale})"
