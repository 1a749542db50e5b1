"""Expose fitted forecast models as SQL functions.

The functions use the same expressions as :class:`ForecastModel`, and Spark inlines them. The results
are therefore identical, model lookups become joins, and filters are pushed down to the stored models.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, SelectedColumn

from tablecast.functions.literals import quoted
from tablecast.functions.normal import validate_level, normal_width_sql
from tablecast.operators.forecast.model import (
    STEPS_AHEAD_COL,
    MODEL_COL,
    FeatureExpressions,
    ForecastModel,
    steps_ahead_sql,
    forecast_sql,
)
from tablecast.operators.forecast.spec import SeriesSpec
from tablecast.sources.registry import DatasetRegistry

_LEVEL_PARAM_SQL = "level DOUBLE DEFAULT 0.95"
_Z_SCORE_SQL = normal_width_sql("level")
_RESULT_COLUMNS = ("forecast", "lower_bound", "upper_bound")
_TABLE_OPTIONS = ("series_cols", "time_col", "level")

# Buffer rows because Spark builds an Arrow batch from each call's output, which is slow per row.
_ROWS_PER_BATCH = 1_000


def register_stored_forecast(
    registry: DatasetRegistry, name: str, version_name: str | None = None
) -> ForecastModel:
    """Load the models stored as ``name`` and call :func:`register_forecast_model` with that name."""
    model = ForecastModel.load(registry, name, version_name)
    register_forecast_model(model, name)
    return model


def register_forecast_model(
    model: ForecastModel, name: str, feature_exprs: FeatureExpressions | None = None
) -> None:
    """Register :meth:`ForecastModel.forecast` and :meth:`ForecastModel.predict` as SQL functions::

        SELECT * FROM shops(periods => 60, level => 0.25) WHERE shop = 7

        SELECT *, shops_at(shop => shop, day => day, promo => promo).forecast FROM plans

        SELECT * FROM shops_predict(
            input_data => TABLE(plans),
            series_cols => array('site'), time_col => 'due', level => 0.8
        )

    ``<name>`` is registered only if the model has no features or ``feature_exprs`` derives them.
    ``<name>_at`` takes the model's series, time and feature columns and returns a struct of the
    forecast and its bounds. ``<name>_predict`` appends the forecast and its bounds to every row of a
    table. It resolves features by name, never reads the target, and needs ``series_cols`` and
    ``time_col`` only if the column names differ from the model's. ``level`` defaults to 0.95.
    """
    spec = model.spec
    models_view = quoted(f"{name}_models")
    key_aliases = {column: f"_key{index}" for index, column in enumerate(spec.series)}
    packed_df = model.packed()
    packed_df.withColumnsRenamed(key_aliases).createOrReplaceTempView(models_view)
    definitions = _build_row_function_definitions(
        name, spec, models_view, dict(packed_df.dtypes)
    )
    if set(spec.exogenous) <= set(feature_exprs or {}):
        periods_query = _periods_sql(
            spec,
            models_view,
            {**(feature_exprs or {}), STEPS_AHEAD_COL: "step", "_width": _Z_SCORE_SQL},
        )
        select_list = _named(
            {**key_aliases, spec.time: quoted(spec.time), "step": "step"}
        )
        definitions.append(
            f"""{quoted(name)}(periods INT, {_LEVEL_PARAM_SQL}) RETURNS TABLE
                RETURN SELECT {select_list}, {_results_sql(spec)} FROM ({periods_query})"""
        )
    for definition in definitions:
        packed_df.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    packed_df.sparkSession.udtf.register(
        f"{name}_predict", _build_table_function(name, spec)
    )


def predictions_sql(
    name: str,
    spec: SeriesSpec,
    *,
    input_data: str,
    series_cols: Sequence[str] | None = None,
    time_col: str | None = None,
    level: float = 0.95,
) -> str:
    """Build a ``FROM`` subquery that adds a registered model's forecast to the view ``input_data``.

    The view's series and time column names may differ from those in the model's ``spec``. Features
    are resolved by name, and the target column, if present, is not read. The subquery returns the
    same rows as ``<name>_predict`` but runs entirely in the JVM.
    """
    call_expr = _call_sql(name, spec, series_cols, time_col, level)
    subquery = f"SELECT *, {call_expr} AS _result FROM {quoted(input_data)}"
    return f"(SELECT * EXCEPT (_result), _result.* FROM ({subquery}))"


def _build_row_function_definitions(
    name: str, spec: SeriesSpec, models_view: str, dtypes: dict[str, str]
) -> list[str]:
    """Return the SQL definitions of ``<name>_at`` and its helper functions, in dependency order.

    The helpers use generated parameter names because Spark cannot optimise a call over a union that
    passes a column to a parameter of the same name.
    """
    dtypes = dtypes | {
        spec.time: "timestamp_ntz" if spec.step.unit == "minute" else "date"
    }
    dtypes |= dict.fromkeys(spec.features, "double") | dict.fromkeys(
        spec.categories, "string"
    )
    input_cols = (*spec.series, spec.time, *spec.exogenous)
    predictor_cols = (spec.time, *spec.exogenous)
    aliases = {column: f"_given{index}" for index, column in enumerate(input_cols)}
    aliased_spec = replace(
        spec,
        time=aliases[spec.time],
        features=tuple(map(aliases.get, spec.features)),
        categories=tuple(map(aliases.get, spec.categories)),
    )

    def declare_params(
        columns: Sequence[str], name_fn: Callable[[str], str] = aliases.get
    ) -> str:
        return ", ".join(f"{name_fn(column)} {dtypes[column]}" for column in columns)

    join_conditions = [
        f"_key{index} <=> {aliases[column]}" for index, column in enumerate(spec.series)
    ]
    lookup_query = f"SELECT any_value({MODEL_COL}) FROM {models_view} WHERE {' AND '.join(join_conditions) or 'true'}"
    params = f"{MODEL_COL} {dtypes[MODEL_COL]}, {declare_params(predictor_cols)}"
    args = ", ".join(map(aliases.get, predictor_cols))
    bounds_fn, apply_fn, find_fn, at_fn = (
        quoted(f"{name}_{suffix}") for suffix in ("bounds", "apply", "find", "at")
    )
    return [
        f"{bounds_fn}({params}, {STEPS_AHEAD_COL} BIGINT, _width DOUBLE) RETURN struct({_results_sql(aliased_spec)})",
        f"""{apply_fn}({params}, {_LEVEL_PARAM_SQL})
            RETURN {bounds_fn}({MODEL_COL}, {args}, {steps_ahead_sql(aliased_spec)}, {_Z_SCORE_SQL})""",
        f"{find_fn}({declare_params(input_cols)}, {_LEVEL_PARAM_SQL}) RETURN {apply_fn}(({lookup_query}), {args}, level)",
        f"""{at_fn}({declare_params(input_cols, quoted)}, {_LEVEL_PARAM_SQL})
            RETURN {find_fn}({", ".join(map(quoted, input_cols))}, level)""",
    ]


def _results_sql(spec: SeriesSpec) -> str:
    return _named(forecast_sql(spec, {"bound": "_width"}))


def _build_table_function(name: str, spec: SeriesSpec):
    """Build a polymorphic UDTF that appends forecast columns to its input table.

    A UDTF cannot join, but it can select SQL expressions over its input. This one selects the
    model's scalar function, which Spark plans as a join, so the UDTF only passes rows through.
    """

    class Predictions:
        def __init__(self) -> None:
            self.waiting = []

        @staticmethod
        def analyze(
            input_data: AnalyzeArgument, **options: AnalyzeArgument
        ) -> AnalyzeResult:
            if not input_data.isTable or not set(options) <= set(_TABLE_OPTIONS):
                raise ValueError(
                    f"give input_data => TABLE(...), and any of {_TABLE_OPTIONS}"
                )
            if any(option.value is None for option in options.values()):
                raise ValueError(f"{_TABLE_OPTIONS} must be constants other than null")
            call_expr = _call_sql(
                name, spec, **{key: option.value for key, option in options.items()}
            )
            input_fields = [
                field
                for field in input_data.dataType
                if field.name.lower() not in _RESULT_COLUMNS
            ]
            result_fields = [
                StructField(column, DoubleType()) for column in _RESULT_COLUMNS
            ]
            select_exprs = [*(quoted(field.name) for field in input_fields), call_expr]
            return AnalyzeResult(
                StructType(input_fields + result_fields),
                select=[
                    SelectedColumn(sql, f"_{index}")
                    for index, sql in enumerate(select_exprs)
                ],
            )

        def eval(self, input_data: Row, **options: object) -> Iterator[tuple]:
            *input_values, result = input_data
            self.waiting.append((*input_values, *result))
            if len(self.waiting) == _ROWS_PER_BATCH:
                yield from self.terminate()

        def terminate(self) -> Iterator[tuple]:
            rows, self.waiting = self.waiting, []
            yield from rows

    return F.udtf(Predictions, useArrow=True)


def _call_sql(
    name: str,
    spec: SeriesSpec,
    series_cols: Sequence[str] | None = None,
    time_col: str | None = None,
    level: float = 0.95,
) -> str:
    if isinstance(series_cols, str):
        series_cols = [series_cols]
    if series_cols is not None and len(series_cols) != len(spec.series):
        raise ValueError(f"series_cols must match the model's {list(spec.series)}")
    key_cols = [
        *(spec.series if series_cols is None else series_cols),
        time_col or spec.time,
    ]
    arguments = list(map(quoted, key_cols))
    for dtype, columns in (("double", spec.features), ("string", spec.categories)):
        arguments += [f"{dtype}({quoted(column)})" for column in columns]
    return (
        f"{quoted(f'{name}_find')}({', '.join(arguments)}, {validate_level(level)!r}D)"
    )


def _periods_sql(
    spec: SeriesSpec, models_view: str, feature_exprs: FeatureExpressions
) -> str:
    last_step = "if(periods < 1, raise_error('periods must be at least 1'), periods)"
    column_exprs = {
        spec.time: spec.step.after(f"{MODEL_COL}.last_time", "step"),
        **feature_exprs,
    }
    steps_query = (
        f"SELECT *, explode(sequence(1, {last_step})) AS step FROM {models_view}"
    )
    return f"SELECT *, {_named(column_exprs)} FROM ({steps_query})"


def _named(column_exprs: dict[str, str]) -> str:
    return ", ".join(f"{sql} AS {quoted(name)}" for name, sql in column_exprs.items())
