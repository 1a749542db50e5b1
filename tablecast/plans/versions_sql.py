"""DuckDB reference queries for :mod:`tablecast.plans.versions`."""

from tablecast.plans.clients_sql import ENCODE_POLICYHOLDERS, MERGED_CTE

FEATURE_DATASET_SNAPSHOT = f"""
SELECT * EXCLUDE (id, first_name, last_name) FROM ({ENCODE_POLICYHOLDERS})
"""

DATASET_READ_VERSION = f"""
WITH {MERGED_CTE}
SELECT 'v1' AS version_name, * EXCLUDE (id, first_name, last_name) FROM policyholders
UNION ALL
SELECT 'v2', * EXCLUDE (id, first_name, last_name) FROM merged
"""

DATASET_VERSION_COMPARISON = f"WITH {MERGED_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{version}' AS version_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(value) AS missing_count, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value
    FROM (SELECT if(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL) AS value FROM {table})
    """
    for version, table in {"v1": "policyholders", "v2": "merged"}.items()
    for column in ("age", "children", "bmi", "total_claims")
)

_VALIDATED_REQUESTS_CTES = """
requests AS (
    SELECT DISTINCT entry_id, kind, name, epoch_us(created_on) AS created, make_default,
           coalesce(version_name, 'auto-' || entry_id) AS version_name
    FROM version_log
),
judged AS (
    SELECT *,
           row_number() OVER (PARTITION BY kind, name ORDER BY created, entry_id) AS arrival,
           CASE WHEN NOT regexp_full_match(version_name, '[A-Za-z0-9][A-Za-z0-9_.-]{0,127}')
                THEN 'invalid'
                WHEN row_number() OVER (
                    PARTITION BY kind, name, version_name ORDER BY created, entry_id
                ) = 1 THEN 'ok'
                ELSE 'duplicate' END AS status
    FROM requests
)"""

VERSION_HISTORY = f"""
WITH {_VALIDATED_REQUESTS_CTES}
SELECT entry_id, kind, name, version_name, status,
       CASE WHEN status = 'ok'
            THEN strftime(make_timestamp(created), '%Y-%m-%d %H:%M:%S') || ' - ' || version_name
       END AS version_label
FROM judged
"""

DEFAULT_VERSION_LOOKUP = f"""
WITH {_VALIDATED_REQUESTS_CTES}
SELECT kind, name, count(*) AS version_count, arg_max(version_name, arrival) AS latest_version,
       coalesce(
           arg_max(version_name, arrival) FILTER (make_default), arg_min(version_name, arrival)
       ) AS default_version
FROM judged
WHERE status = 'ok'
GROUP BY ALL
"""
