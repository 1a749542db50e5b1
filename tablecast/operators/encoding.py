"""Ordinal encoding of categorical columns, as a ``pyspark.ml`` estimator for pipelines and streams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecast.functions.literals import typed_literal_sql, quoted


class _EncoderParams(
    HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    missingCode = Param(
        Params._dummy(), "missingCode", "the code of null", TypeConverters.toInt
    )
    unseenCode = Param(
        Params._dummy(),
        "unseenCode",
        "the code of a value that was not there when fitting; if unset, such a value fails the job",
        TypeConverters.toInt,
    )
    maxCategories = Param(
        Params._dummy(),
        "maxCategories",
        "the most distinct values that a column may have",
        TypeConverters.toInt,
    )
    dropInputCols = Param(
        Params._dummy(),
        "dropInputCols",
        "whether codes replace their columns",
        TypeConverters.toBoolean,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(missingCode=999, maxCategories=10_000, dropInputCols=True)


class OrdinalEncoder(Estimator, _EncoderParams):
    """Assigns each column's distinct values 0-based codes in sorted order. Strings sort by code point."""

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: Sequence[str] | None = None,
        outputCols: Sequence[str] | None = None,
        missingCode: int = 999,
        unseenCode: int | None = None,
        maxCategories: int = 10_000,
        dropInputCols: bool = True,
    ):
        super().__init__()
        self._set(
            **{
                key: value
                for key, value in self._input_kwargs.items()
                if value is not None
            }
        )

    def _fit(self, dataset: DataFrame) -> OrdinalEncoderModel:
        columns = self.getInputCols()
        if len(columns) != len(self.getOutputCols()):
            raise ValueError("inputCols and outputCols must have the same length")
        limit = self._category_limit()
        # Grouping sets cover all columns in one scan. Each row has one column's value; the rest are null.
        distinct_df = dataset.groupingSets([[name] for name in columns], *columns).agg(
            {}
        )
        distinct_rows = distinct_df.take((limit + 1) * len(columns) + 1)
        categories = [
            sorted({row[name] for row in distinct_rows} - {None}) for name in columns
        ]
        for name, values in zip(columns, categories):
            if len(values) > limit:
                raise ValueError(
                    f"{name} has more distinct values than the {limit} free codes"
                )
        model = OrdinalEncoderModel()._set(categories=categories)
        return self._copyValues(model)

    def _category_limit(self) -> int:
        """Return the maximum category count, capped to avoid collisions with reserved codes."""
        limit_params = (self.maxCategories, self.missingCode, self.unseenCode)
        values = [
            self.getOrDefault(param) for param in limit_params if self.isDefined(param)
        ]
        return min(value for value in values if value >= 0)


class OrdinalEncoderModel(Model, _EncoderParams):
    """A fitted ordinal encoder. Encoding is a single projection, with no join or shuffle."""

    categories = Param(
        Params._dummy(), "categories", "each input column's values, in code order"
    )

    def getCategories(self) -> dict[str, list]:
        """Return each input column's categories, ordered by code."""
        return dict(zip(self.getInputCols(), self.getOrDefault(self.categories)))

    def code_sql(self, input_types: Mapping[str, str]) -> dict[str, str]:
        """Build the SQL expression for each output column, given each input column's SQL type."""
        return {
            output_col: self._code(name, values, input_types[name])
            for output_col, (name, values) in zip(
                self.getOutputCols(), self.getCategories().items()
            )
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        code_exprs = self.code_sql(dict(dataset.dtypes))
        encoded_df = dataset.withColumns(
            {output_col: F.expr(sql) for output_col, sql in code_exprs.items()}
        )
        if self.getOrDefault(self.dropInputCols):
            return encoded_df.drop(
                *[name for name in self.getInputCols() if name not in code_exprs]
            )
        return encoded_df

    def _code(self, name: str, categories: list, data_type: str) -> str:
        value_sql = quoted(name)
        if self.isSet(self.unseenCode):
            fallback = self.getOrDefault(self.unseenCode)
        else:
            message_sql = typed_literal_sql(
                [f"unseen value in {name}: "], "array<string>"
            )
            fallback = f"raise_error({message_sql}[0] || string({value_sql}))"
        categories_sql = typed_literal_sql(categories, f"array<{data_type}>")
        codes_sql = typed_literal_sql(list(range(len(categories))), "array<int>")
        lookup_sql = f"coalesce(map_from_arrays({categories_sql}, {codes_sql})[{value_sql}], {fallback})"
        return f"if({value_sql} IS NULL, {self.getOrDefault(self.missingCode)}, {lookup_sql})"


def build_one_hot_columns(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, Column]:
    """Build a 0/1 indicator named ``<column>=<value>`` for each distinct value, preserving nulls.

    Values are compared as stored. Raises ``ValueError`` if there are more than ``limit`` in total.
    """
    string_cols = [F.col(quoted(name)).cast("string") for name in columns]
    distinct_rows = (
        df.select(F.posexplode(F.array(*string_cols)))
        .dropna()
        .distinct()
        .take(limit + 1)
    )
    if len(distinct_rows) > limit:
        raise ValueError(f"{list(columns)} have more than {limit} distinct values")
    return {
        f"{columns[pos]}={value}": (string_cols[pos] == value).cast("int")
        for pos, value in distinct_rows
    }


def fit_pipeline_steps(
    df: DataFrame, steps: Mapping[str, Estimator | Transformer]
) -> PipelineModel:
    """Fit each step on the previous step's output. Exceptions are annotated with the step name."""
    fitted_stages = []
    for name, step in steps.items():
        try:
            (stage,) = Pipeline(stages=[step]).fit(df).stages
            df = stage.transform(df)
        except Exception as error:
            error.add_note(f"while fitting step {name!r}")
            raise
        fitted_stages.append(stage)
    return PipelineModel(fitted_stages)


def compute_code_shifts(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report how the ordinal codes of string ``columns`` would change if refitted on ``new_df``.

    Returns the old and new code and row count per ``column_name`` and ``category``, with a ``status``
    of ``added``, ``removed``, ``same`` or ``shifted``. Only the distinct categories are ranked.
    """
    dfs_by_side = {"old": old_df, "new": new_df}
    tagged_dfs = [
        df.select(F.lit(side).alias("side"), *columns)
        for side, df in dfs_by_side.items()
    ]
    counts_df = (
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .unpivot("side", list(columns), "column_name", "category")
        .filter(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(
            *[
                F.count_if(F.col("side") == side).alias(f"{side}_rows")
                for side in dfs_by_side
            ]
        )
    )
    cumulative_window = Window.partitionBy("column_name").orderBy("category")
    code_cols = []
    for side in dfs_by_side:
        is_present = F.col(f"{side}_rows") > 0
        code = F.when(is_present, F.count_if(is_present).over(cumulative_window) - 1)
        code_cols.append(code.cast("int").alias(f"{side}_code"))
    old_code = F.col("old_code")
    new_code = F.col("new_code")
    status = (
        F.when(old_code.isNull(), "added")
        .when(new_code.isNull(), "removed")
        .when(old_code == new_code, "same")
        .otherwise("shifted")
    )
    codes_df = counts_df.select(
        "column_name", "category", *code_cols, "old_rows", "new_rows"
    )
    return codes_df.withColumn("status", status)
