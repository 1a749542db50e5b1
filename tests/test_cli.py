"""Test the CLI using the shared test SparkSession."""

import shlex

import pytest

from tablecast.cli import main
from tablecast.operators.boosting import fit_mean_baseline
from tablecast.plans.catalog import JOBS
from tests.helpers import to_sorted_tuples


@pytest.fixture
def run(spark, tmp_path_factory, store_dir):
    def run_command(command_line):
        output_path = str(tmp_path_factory.mktemp("cli") / "result")
        main(
            [*shlex.split(command_line), "--store", store_dir, "--output", output_path]
        )
        return spark.read.parquet(output_path)

    return run_command


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_options_are_parsed_by_type(run, awkward_data):
    assert (
        run(f"run policyholder_preview --data {awkward_data} --set rows=3").count() == 3
    )
    split_df = run(
        f"run ticket_time_split --data {awkward_data} --set today=2020-02-01"
    )
    assert split_df.filter("split = 'training'").count() == 2 * 3
    rules_option = 'rules=[["Adult",2.50,10,10,1,1,1,1]]'
    facts_df = run(
        f"run ticket_facts_from_rules --data {awkward_data} --set '{rules_option}'"
    )
    assert to_sorted_tuples(facts_df.select("ticket_type", "qty").distinct()) == [
        ("Adult", 4)
    ]
    model_option = "model=tablecast.backends:keep_draft"
    run(f"run review_critique_completion --data {awkward_data} --set {model_option}")
    critiques_df = run("sql 'SELECT * FROM review_critiques'")
    assert critiques_df.filter("completion LIKE '%</review>'").count() == 65


def test_sql_can_use_input_tables_and_text_functions(run, awkward_data):
    query = "SELECT term, sign(text_sentiment(term)) AS mood FROM sentiment_terms WHERE weight < -1"
    assert to_sorted_tuples(run(f"sql '{query}' --data {awkward_data}")) == [
        ("awful", -1),
        ("bad", -1),
    ]


@pytest.mark.parametrize(
    "line, message",
    [
        ("run nothing --data .", "no job 'nothing'"),
        ("run policyholder_preview --data . --set size=3", "no option 'size'"),
        ("run policyholder_preview --data . --set rows=few", "cannot read 'few'"),
        ("run policyholder_preview --data /nowhere", "Path does not exist"),
        (
            """run claims_boosting_curve --data . --set 'trees={"leaves": 3}'""",
            "leaves",
        ),
        (
            "run ticket_type_forecast_report --data . --set ticket_type=Student",
            "must be one of",
        ),
        ("score --model absent --dataset absent", "no dataset 'absent'"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, message):
    with pytest.raises(SystemExit):
        run(line)
    assert message in capsys.readouterr().err


def test_any_table_can_be_forecast_encoded_and_scored(run, awkward_data, store):
    forecast_df = run(
        f"forecast {awkward_data}/ticket_sales.parquet --name sales "
        "--time ticket_date --target qty --series cinema_id --periods 5 --on-error skip"
    )
    assert forecast_df.count() == 2 * 5
    assert to_sorted_tuples(
        run("sql 'SELECT * FROM sales(periods => 5)'")
    ) == to_sorted_tuples(forecast_df)

    encoded_df = run(
        f"encode {awkward_data}/policyholders.parquet --table coded --columns smoker"
    )
    store.datasets.save("coded", encoded_df)
    store.models.save(
        "mean", fit_mean_baseline(encoded_df, "total_claims"), ["smoker_encoded"]
    )
    scored_df = run("score --model mean --dataset coded")
    assert to_sorted_tuples(scored_df.select("prediction").distinct()) == [(1_800,)]
    assert to_sorted_tuples(run("versions").select("kind", "name")) == [
        ("dataset", "coded"),
        ("forecast", "sales"),
        ("model", "mean"),
    ]
