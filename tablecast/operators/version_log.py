"""Apply the registry's versioning rules to a log of registration requests.

A request has an ``entry_id``, the ``kind`` and ``name`` of an object, an optional ``version_name``,
``created_on`` and ``make_default``. Versions are immutable, so only the earliest request for each
version name of an object is accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecast.functions.names import is_valid_name, version_label


def validate_requests(log_df: DataFrame) -> DataFrame:
    """Deduplicate requests and add a ``status`` (ok, duplicate or invalid) and, if ok, a label."""
    requests_df = _named(log_df).select(
        "entry_id", "kind", "name", "version_name", "created_on"
    )
    # Join on entry_id rather than the version name to avoid skew from heavily reused names.
    accepted_df = _get_accepted_requests(log_df).select(
        "entry_id", F.lit(True).alias("_accepted")
    )
    is_accepted = F.col("_accepted")
    version = F.col("version_name")
    rejection_reason = F.when(is_valid_name(version), "duplicate").otherwise("invalid")
    status = F.when(is_accepted, "ok").otherwise(rejection_reason)
    label = F.when(is_accepted, version_label(F.col("created_on"), version))
    return (
        requests_df.distinct()
        .join(accepted_df, "entry_id", "left")
        .withColumns({"status": status, "version_label": label})
        .drop("_accepted", "created_on")
    )


def resolve_default_versions(log_df: DataFrame) -> DataFrame:
    """Return the version count, latest version and default version of each object.

    The default is the latest version with ``make_default`` set, falling back to the first version.
    """
    sort_key = F.struct("created_on", "entry_id")
    explicit_default = F.max_by("version_name", F.when(F.col("make_default"), sort_key))
    return (
        _get_accepted_requests(log_df)
        .groupBy("kind", "name")
        .agg(
            F.count("*").alias("version_count"),
            F.max_by("version_name", sort_key).alias("latest_version"),
            F.coalesce(explicit_default, F.min_by("version_name", sort_key)).alias(
                "default_version"
            ),
        )
    )


def _named(log_df: DataFrame) -> DataFrame:
    generated_name = F.concat(F.lit("auto-"), F.col("entry_id").cast("string"))
    return log_df.withColumn("version_name", F.coalesce("version_name", generated_name))


def _get_accepted_requests(log_df: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("created_on", "entry_id", "make_default"))
    return (
        _named(log_df)
        .filter(is_valid_name(F.col("version_name")))
        .groupBy("kind", "name", "version_name")
        .agg(earliest.alias("_earliest"))
        .select("kind", "name", "version_name", "_earliest.*")
    )
