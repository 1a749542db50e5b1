"""The command line: run a job or a query, forecast or encode any table, score by version."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablecast.backends import ChatEndpoint, CompletionModel, DigestModel, PromptedModel
from tablecast.functions.literals import quoted
from tablecast.operators.answer_spans import WordStatistics
from tablecast.operators.forecast import ForecastModel, SeriesSpec, Step, evaluated
from tablecast.operators.learned_embedding import TextSpace
from tablecast.plans.catalog import JOBS
from tablecast.plans.cinema import TicketRule
from tablecast.plans.claims import score_dataset
from tablecast.plans.clients import MISSING_CODE, encode_table
from tablecast.plans.review_analysis import REVIEW_SPACE, REVIEW_WORDS
from tablecast.plans.reviews import ReviewEnricher
from tablecast.sources.inputs import list_available_inputs, read_input
from tablecast.sources.store import Store
from tablecast.sql import (
    register_forecast_function,
    register_forecast_model,
    register_model,
    register_text_functions,
    register_text_model,
    set_variables,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its result, write it to ``--output``, or publish it as a table."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is None:
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablecast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tablecast").getOrCreate()
    try:
        if options.publish and not options.store:
            raise ValueError("--publish needs a --store to keep the table in")
        result_df = options.command(spark, options)
        if options.publish:
            table = Store(spark, options.store).named_table(options.publish)
            table.publish(result_df, options.partition_by)
        elif options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(truncate=40)
    except (AnalysisException, FileExistsError, LookupError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.job not in JOBS:
        raise LookupError(f"there is no job {options.job!r}; see 'tablecast jobs'")
    job = JOBS[options.job]
    settings = dict(_parse_job_setting(job, text) for text in options.set)
    if "store_dir" in inspect.signature(job).parameters:
        settings.setdefault("store_dir", options.store)
    return job(spark, options.data, **settings)


def _forecast(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    history_df = _read_source(spark, options.input)
    columns = (options.features, options.categories)
    step = options.step and Step.parse(options.step)
    spec = SeriesSpec(
        options.time, options.target, *map(tuple, (options.series, *columns))
    )
    spec = replace(spec, step=step, combine=dict(map(_name_and_value, options.combine)))
    model = ForecastModel.fit(history_df, spec, options.on_error)
    model = evaluated(model, history_df, options.periods, options.level)
    model = model.save(Store(spark, options.store).forecasts, options.name)
    if options.future:
        return model.predict(_read_source(spark, options.future), options.level)
    return model.forecast(options.periods, options.level)


def _encode(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = Store(spark, options.store)
    raw_df = _read_source(spark, options.input)
    outputs = options.outputs or [f"{name}_encoded" for name in options.columns]
    target = encode_table(
        store, raw_df, options.table, options.columns, outputs, options.missing_code
    )
    return store.table(target).read()


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    names = (
        options.model,
        options.model_version,
        options.dataset,
        options.dataset_version,
    )
    return score_dataset(Store(spark, options.store), *names)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    register_forecast_function(spark)
    inputs = list_available_inputs(spark, options.data) if options.data else []
    for name in inputs:
        read_input(spark, options.data, name).createOrReplaceTempView(name)
    if {"glossary_terms", "sentiment_terms"} <= set(inputs):
        enricher = ReviewEnricher.from_inputs(spark, options.data)
        model = _resolve_model(options.model) if options.model else DigestModel()
        register_text_functions(spark, enricher.glossary, enricher.lexicon, model)
    if options.model and options.model_name:
        register_text_model(
            spark, PromptedModel(_resolve_model(options.model), options.model_name)
        )
    store = Store(spark, options.store)
    store.register_views()
    store.attach_named_tables()
    set_variables(spark, **dict(map(_name_and_value, options.variable)))

    def is_referenced(name: str) -> bool:
        return name.lower() in options.query.lower()

    for name in filter(is_referenced, store.forecasts.names()):
        forecast_model = ForecastModel.load(store.forecasts, name)
        register_forecast_model(forecast_model, name)
        forecast_model.metrics().createOrReplaceTempView(quoted(f"{name}_metrics"))
    for name in store.models.names():
        if is_referenced(f"{name}("):
            register_model(store.models, name)
    if is_referenced(f"{REVIEW_WORDS}_answer("):
        WordStatistics.load(store.vocabularies, REVIEW_WORDS).register(
            f"{REVIEW_WORDS}_answer"
        )
    if is_referenced(f"{REVIEW_SPACE}_embed("):
        TextSpace.load(store.vocabularies, REVIEW_SPACE).register(
            spark, f"{REVIEW_SPACE}_embed"
        )
    return spark.sql(options.query)


def _versions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    versions_df = Store(spark, options.store).versions(options.kind, options.name)
    return versions_df.orderBy("kind", "name", "created_on")


def _read_source(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location) if "/" in location else spark.table(location)


def _name_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ValueError(f"write NAME=VALUE, not {text!r}")
    return key, value


def _resolve_model(text: str) -> CompletionModel:
    return ChatEndpoint(text) if "://" in text else pkgutil.resolve_name(text)


def _parse_job_setting(job: Callable[..., DataFrame], text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    parameters = inspect.signature(job).parameters.values()
    options = {
        param.name: param for param in parameters if param.kind is param.KEYWORD_ONLY
    }
    if name not in options:
        raise ValueError(f"{job.__name__} has no option {name!r}, only {list(options)}")
    try:
        return name, _parse_option_value(options[name], value)
    except (AttributeError, ImportError, TypeError, ValueError) as error:
        raise ValueError(f"cannot read {value!r} as {name}: {error}") from error


def _parse_option_value(param: inspect.Parameter, text: str) -> Any:
    """Parse ``text`` according to the parameter's type annotation."""
    expected_type, *other_types = param.annotation.split(" | ")
    if text == "null" and "None" in other_types:
        return None
    match expected_type:
        case "str":
            return text
        case "date":
            return date.fromisoformat(text)
        case "datetime":
            return datetime.fromisoformat(text)
        case "CompletionModel":
            return _resolve_model(text)
        case "ChatModel" if "://" in text:
            return ChatEndpoint(text).chat
        case "ChatModel" | "EmbeddingModel" | "TextModel":
            return pkgutil.resolve_name(text)
        case "BoostedTrees":
            return replace(param.default, **json.loads(text))
        case "Sequence[TicketRule]":
            return [TicketRule(*rule) for rule in json.loads(text, parse_float=Decimal)]
        case _:
            return json.loads(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=None
    )

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        needs_store = name not in ("run", "sql")
        subparser.add_argument(
            "--store", required=needs_store, help="the store's folder"
        )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument("--output", help="a new folder for the result")
        output_group.add_argument(
            "--publish", metavar="SCHEMA.TABLE", help="a catalog table to replace"
        )
        subparser.add_argument(
            "--partition-by", help="the partition column for --publish"
        )
        return subparser.add_argument

    source_help = "a Parquet path, or without any '/' a catalog table"

    add_arg = add_command("run", _run, "run a ready-made job")
    add_arg("job")
    add_arg("--data", required=True, help="the folder of input tables")
    add_arg(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option: text, an ISO date, JSON, or for a model a URL or module:name",
    )

    add_arg = add_command(
        "forecast", _forecast, "fit, evaluate and store forecasts for any table"
    )
    add_arg("input", help=source_help)
    add_arg("--name", required=True, help="the name under which the models are stored")
    add_arg("--time", required=True)
    add_arg("--target", required=True)
    for flag in ("--series", "--features", "--categories"):
        add_arg(flag, nargs="+", default=[], metavar="COLUMN")
    add_arg("--step", help="such as week or '6 hours'; read from the times if left out")
    add_arg(
        "--combine",
        nargs="+",
        default=[],
        metavar="FEATURE=WAY",
        help="sum, mean, min or max",
    )
    add_arg("--periods", type=int, default=60)
    add_arg("--future", help="the rows to predict, which models with features need")
    add_arg("--level", type=float, default=0.95)
    add_arg("--on-error", choices=["abort", "skip"], default="abort")

    add_arg = add_command(
        "encode", _encode, "store any table with ordinal codes for some columns"
    )
    add_arg("input", help=source_help)
    add_arg("--table", required=True, help="the table to replace")
    add_arg("--columns", nargs="+", required=True)
    add_arg("--outputs", nargs="+")
    add_arg("--missing-code", type=int, default=MISSING_CODE)

    add_arg = add_command("score", _score, "score a stored dataset with a stored model")
    for kind in ("model", "dataset"):
        add_arg(f"--{kind}", required=True)
        add_arg(f"--{kind}-version", help="the default version, if left out")

    add_arg = add_command(
        "sql", _sql, "query inputs and stored tables, with the library's functions"
    )
    add_arg("query")
    add_arg(
        "--variable",
        action="append",
        default=[],
        metavar="NAME=TEXT",
        help="for the session",
    )
    add_arg(
        "--data",
        help="the folder of input tables, which has the text functions' word lists",
    )
    add_arg(
        "--model", help="a URL or module:name for text_complete; a stand-in if left out"
    )
    add_arg(
        "--model-name",
        help="with --model, the model behind model_translate and its like",
    )

    add_arg = add_command(
        "versions", _versions, "list the stored dataset, forecast and model versions"
    )
    add_arg("--kind", choices=["dataset", "forecast", "model", "vocabulary"])
    add_arg("--name")
    return parser
