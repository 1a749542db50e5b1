"""Register stored models as SQL functions. Spark inlines them, so inference runs in the JVM."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel

from tablecast.functions.literals import quoted
from tablecast.operators.boosting import TreeNode, parse_tree_nodes
from tablecast.operators.encoding import OrdinalEncoderModel
from tablecast.sources.registry import ModelRegistry

_SQL_TYPES = {str: "string", bool: "boolean", int: "bigint", float: "double"}


def register_model(
    registry: ModelRegistry,
    name: str,
    version_name: str | None = None,
    function_name: str | None = None,
) -> None:
    """Register the given or default model version as a SQL function of the model's inputs::

        SELECT id, predict_claims(age, gender, children, bmi, smoker) FROM clients

    Raises ``TypeError`` unless the pipeline consists of optional encoder and SQL stages followed
    by boosted trees, and ``LookupError`` for an unknown name or version.
    """
    version = registry.find(name, version_name)
    stages = registry.load(name, version.version_name).stages
    match stages:
        case [
            *feature_stages,
            VectorAssembler() as assembler,
            GBTRegressionModel() as booster,
            _,
        ]:
            input_types = dict.fromkeys(
                version.details["inputs"], "double"
            ) | _infer_category_types(feature_stages)
        case _:
            raise TypeError(f"model {name!r} does not end in boosted trees")

    inputs = ", ".join(map(quoted, input_types))
    query = f"SELECT {', '.join(f'{column} AS {column}' for column in map(quoted, input_types))}"
    for stage in feature_stages:
        query = _step_to_sql(stage, input_types).replace("__THIS__", f"({query})")
    features = ", ".join(
        f"double({quoted(column)})" for column in assembler.getInputCols()
    )

    predict_fn = function_name or name
    features_fn = quoted(f"{predict_fn}_features")
    trees_fn = quoted(f"{predict_fn}_trees")
    parameters = ", ".join(
        f"{quoted(column)} {data_type}" for column, data_type in input_types.items()
    )
    for definition in (
        f"{features_fn}({parameters}) RETURN SELECT array({features}) FROM ({query})",
        f"{trees_fn}(features array<double>) RETURN {_ensemble_sql(booster)}",
        f"{quoted(predict_fn)}({parameters}) RETURN {trees_fn}({features_fn}({inputs}))",
    ):
        registry.folder.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def _infer_category_types(stages: Sequence[Transformer]) -> dict[str, str]:
    encoders = [stage for stage in stages if isinstance(stage, OrdinalEncoderModel)]
    return {
        column: _SQL_TYPES[type(next(iter(categories), ""))]
        for encoder in encoders
        for column, categories in encoder.getCategories().items()
    }


def _step_to_sql(stage: Transformer, input_types: dict[str, str]) -> str:
    if isinstance(stage, SQLTransformer):
        return stage.getStatement()
    if isinstance(stage, OrdinalEncoderModel):
        encoded_cols = [
            f"{sql} AS {quoted(column)}"
            for column, sql in stage.code_sql(input_types).items()
        ]
        return f"SELECT *, {', '.join(encoded_cols)} FROM __THIS__"
    raise TypeError(f"a {type(stage).__name__} has no SQL form")


def _ensemble_sql(booster: GBTRegressionModel) -> str:
    nodes = iter(parse_tree_nodes(booster))
    return " + ".join(
        f"{_tree_sql(nodes)} * {weight!r}D" for weight in booster.treeWeights
    )


def _tree_sql(nodes: Iterator[TreeNode]) -> str:
    feature, threshold, prediction = next(nodes)
    if prediction:
        return f"{prediction}D"
    return f"if(features[{feature}] <= {threshold}D, {_tree_sql(nodes)}, {_tree_sql(nodes)})"
