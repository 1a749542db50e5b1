"""Per-series forecast models stored as a table, with methods to fit, predict and inspect them.

Only fitting runs a Python UDF. Predictions are column expressions over the model table, so filters
are pushed down to the stored models and no series has to be collected into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecast.functions.normal import validate_level, normal_width_sql
from tablecast.operators.forecast.calibration import margin_sql
from tablecast.operators.forecast.fitting import FITTED, fit_each_series
from tablecast.operators.forecast.spec import SeriesSpec
from tablecast.session import materialize
from tablecast.sources.registry import DatasetRegistry

# One confidence level (for lower_bound and upper_bound), or a mapping of column suffix to level.
ConfidenceLevels = float | Mapping[str, float]

# Exogenous columns for future periods, as SQL expressions over the time column.
FeatureExpressions = Mapping[str, str]

# Struct column holding each series' holdout metrics in an evaluated model table.
METRICS = "metrics"

# Struct column holding the series' model table row on each row to predict.
MODEL_COL = "_model"

# Column holding the number of steps from the series' last training period to the row's period.
STEPS_AHEAD_COL = "_ahead"

# Maximum interval half-width on the transformed scale, which keeps the bounds finite.
_MAX_MARGIN = 30

# Effects with a standard deviation below this are treated as rounding noise.
_MIN_SPREAD = 1e-9

# The trend is damped over about this many days, so a long-inactive series cannot grow unbounded.
_TREND_DAYS = 365

_MAX_BROADCAST_SERIES = 500_000


class SeriesError(ValueError):
    """Raised when a series cannot be fitted and skipping is not allowed."""


@dataclass(frozen=True)
class ForecastModel:
    """A table of forecast models, one per series.

    Besides the series columns and the parameters, ``table`` has each series' ``status`` and
    ``reason``, and its ``train_points``, ``train_total``, ``train_rmse``, ``first_date``,
    ``last_date`` and the ``fingerprint`` of its history.
    """

    spec: SeriesSpec
    table: DataFrame

    @classmethod
    def fit(
        cls,
        history_df: DataFrame,
        spec: SeriesSpec,
        on_error: Literal["abort", "skip"] = "abort",
    ) -> ForecastModel:
        """Fit every series. Depending on ``on_error``, failures raise or are marked as skipped."""
        if on_error not in ("abort", "skip"):
            raise ValueError(f"on_error must be 'abort' or 'skip', not {on_error!r}")
        spec = spec.with_step(history_df)
        models_df = fit_each_series(spec.gather(spec.totals(history_df)), spec)
        if on_error == "skip":
            return cls(spec, models_df)
        model = cls(spec, materialize(models_df))
        failure = model.skipped().orderBy(*spec.series, "reason").first()
        if failure:
            key = {name: failure[name] for name in spec.series}
            raise SeriesError(
                f"series {key or spec.target} cannot be fitted: {failure.reason}"
            )
        return model

    @classmethod
    def load(
        cls, registry: DatasetRegistry, name: str, version_name: str | None = None
    ) -> ForecastModel:
        """Load the models stored under ``name``."""
        version = registry.find(name, version_name)
        spec = SeriesSpec.from_stored(version.details["spec"])
        return cls(spec, registry.read(name, version.version_name))

    def save(
        self, registry: DatasetRegistry, name: str, remark: str | None = None
    ) -> ForecastModel:
        """Save the models as the new default version of ``name`` and return the saved copy."""
        is_fitted = F.col("status") == FITTED
        version = registry.save(
            name, self.table, None, remark, is_fitted, spec=asdict(self.spec)
        )
        registry.set_default(name, version.version_name)
        return self.load(registry, name, version.version_name)

    def fitted(self) -> DataFrame:
        """Return the model table rows of successfully fitted series."""
        return self.table.filter(F.col("status") == FITTED)

    def skipped(self) -> DataFrame:
        """Return the skipped series with the reason for each."""
        skipped_df = self.table.filter(F.col("status") != FITTED)
        return skipped_df.select(*self.spec.series, "train_points", "reason")

    def metrics(self) -> DataFrame:
        """Return each fitted series' training error and, if evaluated, its holdout metrics."""
        holdout_cols = [f"{METRICS}.*"] if METRICS in self.table.columns else []
        return self.fitted().select(
            *self.spec.series, "train_points", "train_rmse", *holdout_cols
        )

    def outdated(self, history_df: DataFrame) -> DataFrame:
        """Return the keys of series added, removed or changed in ``history_df`` since fitting."""
        totals_df = self.spec.totals(history_df)
        series_cols = self.spec.series
        current_df = totals_df.groupBy(*series_cols).agg(
            F.bit_xor(self.spec.row_hash()).alias("fingerprint")
        )
        grouped = current_df.union(self.table.select(current_df.columns)).groupBy(
            *series_cols
        )
        changes_df = grouped.agg(F.bit_xor("fingerprint").alias("_change"))
        return changes_df.filter(F.col("_change") != 0).drop("_change")

    def refit(self, history_df: DataFrame, changed_df: DataFrame) -> ForecastModel:
        """Refit the series listed in ``changed_df`` on ``history_df``, keeping all other models."""
        keys_df = materialize(
            changed_df.select(self._key().alias("_series")).distinct()
        )
        if keys_df.count() <= _MAX_BROADCAST_SERIES:
            # Spark pushes a broadcast semi join down to the scan, so no other series is shuffled.
            keys_df = F.broadcast(keys_df)
        join_condition = self._key() == F.col("_series")
        totals_df = self.spec.gather(
            self.spec.totals(history_df).join(keys_df, join_condition, "semi")
        )
        unchanged_df = self.table.join(keys_df, join_condition, "anti")
        refitted_df = fit_each_series(totals_df, self.spec)
        return ForecastModel(
            self.spec, unchanged_df.unionByName(refitted_df, allowMissingColumns=True)
        )

    def predict(
        self, df: DataFrame, level: ConfidenceLevels = 0.95, how: str = "left"
    ) -> DataFrame:
        """Add ``forecast`` and its bounds to a DataFrame with series, time and feature columns.

        A target column in ``df`` is passed through and never read. A null feature gives a null
        forecast. So does a series without a model, unless ``how="inner"`` drops its rows.
        """
        return self._with_forecast(self.matched(df, how), level)

    def forecast(
        self,
        periods: int,
        level: ConfidenceLevels = 0.95,
        features: FeatureExpressions | None = None,
    ) -> DataFrame:
        """Forecast each ``step`` from 1 to ``periods`` after each series' last training period."""
        if periods < 1:
            raise ValueError(f"periods must be at least 1, not {periods}")
        steps_df = self.packed().withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(periods)))
        )
        time_col = F.expr(self.spec.step.after(f"{MODEL_COL}.last_time", "step")).alias(
            self.spec.time
        )
        periods_df = steps_df.select(*self.spec.series, time_col, "step", MODEL_COL)
        return self._forecast_own(periods_df, level, features)

    def forecast_between(
        self,
        start_date: date,
        end_date: date,
        level: ConfidenceLevels = 0.95,
        features: FeatureExpressions | None = None,
    ) -> DataFrame:
        """Forecast every series for the periods covering ``start_date`` through ``end_date``."""
        step = self.spec.step
        start, end = (
            step.start(f"TIMESTAMP_NTZ '{boundary}'")
            for boundary in (start_date, end_date)
        )
        time_col = F.expr(
            f"explode(sequence({start}, {end}, INTERVAL {step.count} {step.unit}))"
        )
        periods_df = self.packed().withColumn(self.spec.time, time_col)
        return self._forecast_own(periods_df, level, features)

    def packed(self) -> DataFrame:
        """Return each fitted series with its model in the struct column :data:`MODEL_COL`."""
        model_cols = [
            name for name in self.table.columns if name not in self.spec.series
        ]
        return self.fitted().select(
            *self.spec.series, F.struct(*model_cols).alias(MODEL_COL)
        )

    def matched(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the fitted models on the series key, adding :data:`MODEL_COL`."""
        self._require_features(df)
        models_df = self.packed().select(self._key().alias("_series"), MODEL_COL)
        return df.join(models_df, self._key() == F.col("_series"), how).drop("_series")

    def importance(self, by_column: bool = False) -> DataFrame:
        """Return the importance ``score`` and ``feature_rank`` per series and ``feature``.

        A score is the standard deviation of the feature's effect over the training periods,
        normalized to sum to 1 per series. Ties are broken by feature name. The scores of a constant
        series are all 0.

        ``by_column`` lists only the spec's features and categories. A column that is collinear with
        the built-in weekday, seasonal or trend component is attributed that component's effect, and
        columns that are collinear with each other split their importance evenly.
        """
        effect_stddevs = {} if by_column else {"trend": F.col("trend_spread")}
        for index, term in enumerate(self.spec.terms()):
            if not by_column or term.name in self.spec.exogenous:
                effect_stddevs[term.name] = F.col("terms")[index][
                    "credit" if by_column else "spread"
                ]
        map_args = [
            item
            for name, stddev in effect_stddevs.items()
            for item in (F.lit(name), stddev)
        ]
        scores_df = self.fitted().select(
            *self.spec.series,
            F.explode(F.create_map(*map_args)).alias("feature", "score"),
        )
        series_window = Window.partitionBy(self._key())
        stddev = F.when(F.col("score") > _MIN_SPREAD, F.col("score")).otherwise(0.0)
        normalized_score = F.coalesce(
            F.try_divide(stddev, F.sum(stddev).over(series_window)), F.lit(0.0)
        )
        rank = F.row_number().over(series_window.orderBy(F.desc("score"), "feature"))
        return scores_df.withColumn("score", normalized_score).withColumn(
            "feature_rank", rank
        )

    def _key(self) -> Column:
        """Return the series columns as a struct, for use as a null-safe key."""
        return F.struct(*self.spec.series)

    def _forecast_own(
        self,
        df: DataFrame,
        level: ConfidenceLevels,
        features: FeatureExpressions | None,
    ) -> DataFrame:
        df = df.withColumns(
            {name: F.expr(sql) for name, sql in (features or {}).items()}
        )
        self._require_features(df)
        return self._with_forecast(df, level).drop(*self.spec.exogenous)

    def _require_features(self, df: DataFrame) -> None:
        missing_cols = [name for name in self.spec.exogenous if name not in df.columns]
        if missing_cols:
            raise ValueError(
                f"the models need values of {missing_cols} for the periods to predict"
            )

    def _with_forecast(self, df: DataFrame, level: ConfidenceLevels) -> DataFrame:
        return with_forecast(df, self.spec, level).drop(MODEL_COL)


def forecast_sql(spec: SeriesSpec, z_scores: Mapping[str, str]) -> dict[str, str]:
    """Build SQL for the forecast and its bounds from :data:`MODEL_COL` and :data:`STEPS_AHEAD_COL`.

    ``z_scores`` maps each column suffix to the SQL for the z-score of its confidence level.
    """
    days_ahead = spec.step.days_between(f"{MODEL_COL}.last_time", spec.period)
    point_forecast = f"{MODEL_COL}.level + {MODEL_COL}.slope * {_TREND_DAYS} * tanh({days_ahead} / {_TREND_DAYS})"
    path = f"{MODEL_COL}.path"
    cycle = f"(size({MODEL_COL}.path) - 1)"
    point_forecast += f" + floor({STEPS_AHEAD_COL} / {cycle}) * {path}[{cycle}] + {path}[int(pmod({STEPS_AHEAD_COL}, {cycle}))]"
    variance = "0D"
    for index, term in enumerate(spec.terms()):
        fitted_term = f"{MODEL_COL}.terms[{index}]"
        group = f"bigint({term.group})"
        if term.value is None:
            value = f"if({group} IS NULL, NULL, 1D)"
        else:
            value = f"coalesce(asinh({term.value} / {fitted_term}.unit), {term.value})"
            value = f"({value} - {fitted_term}.center)"
        point_forecast += f" + {value} * coalesce({fitted_term}.effect[{group}], 0D)"
        effect_variance = (
            f"coalesce({fitted_term}.variance[{group}], {fitted_term}.unseen_variance)"
        )
        variance += f" + pow({value}, 2) * {effect_variance}"

    scaled_exprs = {"forecast": point_forecast}
    for suffix, z_score in z_scores.items():
        # Backtest errors omit uncertainty in the effects, which were fitted on the same periods.
        backtest_margin = margin_sql(f"{MODEL_COL}.margins", STEPS_AHEAD_COL, z_score)
        margin = f"least(hypot({backtest_margin}, {z_score} * sqrt({variance})), {_MAX_MARGIN})"
        scaled_exprs[f"lower_{suffix}"] = f"{point_forecast} - {margin}"
        scaled_exprs[f"upper_{suffix}"] = f"{point_forecast} + {margin}"
    return {
        name: f"{MODEL_COL}.unit * sinh({value})"
        for name, value in scaled_exprs.items()
    }


def steps_ahead_sql(spec: SeriesSpec) -> str:
    """Build SQL for :data:`STEPS_AHEAD_COL` on a row that has :data:`MODEL_COL`."""
    return spec.step.steps_between(f"{MODEL_COL}.last_time", spec.period)


def with_forecast(
    df: DataFrame, spec: SeriesSpec, level: ConfidenceLevels
) -> DataFrame:
    """Add the forecast and its bounds to a DataFrame that has :data:`MODEL_COL`."""
    levels_by_suffix = level if isinstance(level, Mapping) else {"bound": level}
    z_score_cols = {
        suffix: f"_width{index}" for index, suffix in enumerate(levels_by_suffix)
    }
    temp_cols = {STEPS_AHEAD_COL: F.expr(steps_ahead_sql(spec))}
    for suffix, confidence in levels_by_suffix.items():
        temp_cols[z_score_cols[suffix]] = F.expr(
            normal_width_sql(f"{validate_level(confidence)!r}D")
        )
    forecast_cols = {
        name: F.expr(sql) for name, sql in forecast_sql(spec, z_score_cols).items()
    }
    return df.withColumns(temp_cols).withColumns(forecast_cols).drop(*temp_cols)


def actual_vs_forecast(actuals_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Union actuals and forecasts, labelled by ``row_kind``.

    Missing columns are filled with nulls. A date may have both an actual and a forecast row.
    """
    return actuals_df.select(F.lit("Actual").alias("row_kind"), "*").unionByName(
        forecasts_df.select(F.lit("Forecast").alias("row_kind"), "*"),
        allowMissingColumns=True,
    )
