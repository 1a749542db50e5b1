"""Raw input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecast.sources.files import Folder

_CLIENT_COLUMNS_DDL = (
    "id bigint, first_name string, last_name string, gender string, smoker string, "
    "county string, age int, children int, bmi double, total_claims double"
)

SCHEMAS = {
    "ticket_sales": (
        "posting_id bigint, cinema_id bigint, ticket_date date, ticket_type string, qty bigint, "
        "total_amount decimal(10,2), loaded_at timestamp_ntz"
    ),
    "ticket_uploads": "line_id bigint, cinema_id bigint, file_name string, raw_line string",
    "customer_reviews": (
        "review_id bigint, cinema_id bigint, review_date timestamp_ntz, name string, "
        "email string, lang string, review string, stars int, offer string"
    ),
    "offer_updates": "update_id bigint, name string, offer string, saved_at timestamp_ntz",
    "policyholders": _CLIENT_COLUMNS_DDL,
    "policyholder_feed": (
        f"change_id bigint, {_CLIENT_COLUMNS_DDL}, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "version_log": (
        "entry_id bigint, kind string, name string, version_name string, created_on timestamp, "
        "make_default boolean, remark string"
    ),
    "text_models": "model_name string, model_function string",
    "sentiment_terms": "term string, weight int",
    "glossary_terms": "term string, from_lang string, to_lang string, translated string",
    "review_questions": "question_id bigint, question string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
}

# Inputs above this size already split into enough partitions.
_SMALL_INPUT_BYTES = 128 * 2**20

# Maximum bytes per core in one micro-batch, regardless of the backlog.
_BATCH_BYTES_PER_CORE = 256 * 2**20

# By default, Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def list_available_inputs(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the input tables present in ``data_dir``."""
    entries = Folder(spark, str(data_dir)).names()
    return [name for name in SCHEMAS if f"{name}.parquet" in entries]


def read_input(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` for jobs with expensive per-row work: it repartitions a small input across all
    cores, which would otherwise sit idle. Large inputs are never repartitioned.
    """
    location = Folder(spark, str(data_dir)) / f"{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(location.path)
    return repartition_small_input(df, location) if spread else df


def stream_input(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table as a file stream; see :func:`read_input`."""
    folder = Folder(spark, str(data_dir))
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    location = folder / f"{name}.parquet"
    # The file stream source rejects a single file path but accepts a glob that matches it.
    df = reader.parquet(
        (location if location.exists() else folder / f"{{{location.name}}}").path
    )
    return repartition_small_input(df, location) if spread else df


def repartition_small_input(df: DataFrame, location: Folder) -> DataFrame:
    """Repartition ``df`` across all cores if its source ``location`` has only a few small files."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files, size = location.usage()
    return (
        df.repartition(num_cores)
        if num_files < num_cores and size < _SMALL_INPUT_BYTES
        else df
    )
