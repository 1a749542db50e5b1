"""DuckDB reference queries that define the exact results of :mod:`tablecast.plans.clients`."""

_CATEGORY_COLUMNS = ("gender", "smoker", "county")
_CLIENT_COLUMNS_SQL = "id, first_name, last_name, gender, smoker, county, age, children, bmi, total_claims"


def _codes(table: str, column: str) -> str:
    return f"""(
        SELECT {column}, (row_number() OVER (ORDER BY {column}) - 1)::INT AS code,
               count(*) AS people
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
    )"""


def encode_categories_sql(source_table: str, fit_table: str) -> str:
    """Build a subquery that ordinal-encodes ``source_table`` using categories from ``fit_table``.

    Nulls are encoded as 999 and unseen categories as -1.
    """
    encoded_cols = ", ".join(
        f"if({name} IS NULL, 999, coalesce({name}_codes.code, -1)) AS {name}_encoded"
        for name in _CATEGORY_COLUMNS
    )
    joins = " ".join(
        f"LEFT JOIN {_codes(fit_table, name)} AS {name}_codes USING ({name})"
        for name in _CATEGORY_COLUMNS
    )
    return f"(SELECT given.*, {encoded_cols} FROM {source_table} AS given {joins})"


_ENCODED_POLICYHOLDERS_SQL = encode_categories_sql("policyholders", "policyholders")

MERGED_CTE = f"""
latest AS (
    SELECT * FROM policyholder_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT {_CLIENT_COLUMNS_SQL} FROM latest
    UNION ALL
    SELECT {_CLIENT_COLUMNS_SQL} FROM policyholders WHERE id NOT IN (SELECT id FROM latest)
)"""

POLICYHOLDER_PREVIEW = "SELECT * FROM policyholders ORDER BY id LIMIT 10"

POLICYHOLDER_MERGE = f"""
WITH {MERGED_CTE}
SELECT *, CASE WHEN id NOT IN (SELECT id FROM latest) THEN 'kept'
               WHEN id IN (SELECT id FROM policyholders) THEN 'updated'
               ELSE 'inserted' END AS origin
FROM merged
"""

ENCODE_POLICYHOLDERS = (
    f"SELECT * EXCLUDE (gender, smoker, county) FROM {_ENCODED_POLICYHOLDERS_SQL}"
)

SCHEDULED_FEATURE_REBUILD = f"""
WITH {MERGED_CTE} SELECT * EXCLUDE (gender, smoker, county) FROM {encode_categories_sql("merged", "merged")}
"""

ENCODE_WITH_FROZEN_CODES = f"""
SELECT DISTINCT change_id, id, gender_encoded, smoker_encoded, county_encoded,
       (gender_encoded = -1)::INT + (smoker_encoded = -1)::INT + (county_encoded = -1)::INT
           AS unseen_count
FROM {encode_categories_sql("policyholder_feed", "policyholders")}
"""

_CODE_PAIRS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS category, was.code AS old_code, now.code AS new_code,
           coalesce(was.people, 0) AS old_rows, coalesce(now.people, 0) AS new_rows
    FROM {_codes("policyholders", name)} AS was FULL JOIN {_codes("merged", name)} AS now
    USING ({name})""" for name in _CATEGORY_COLUMNS)

ENCODER_CODE_SHIFT = f"""
WITH {MERGED_CTE}
SELECT *, CASE WHEN old_code IS NULL THEN 'added' WHEN new_code IS NULL THEN 'removed'
               WHEN old_code = new_code THEN 'same' ELSE 'shifted' END AS status
FROM ({_CODE_PAIRS_SQL})
"""

_CORRELATIONS_CTE = f"""
names AS (
    SELECT unnest(range(1, 8)) AS place, unnest([
        'age', 'children', 'bmi', 'total_claims',
        'gender_encoded', 'smoker_encoded', 'county_encoded'
    ]) AS name
),
cells AS (
    SELECT id, unnest(range(1, 8)) AS place, unnest([
        age, children, bmi, total_claims, gender_encoded, smoker_encoded, county_encoded
    ]) AS value
    FROM {_ENCODED_POLICYHOLDERS_SQL}
),
measured AS (
    SELECT a.place AS place_a, b.place AS place_b, count(*) AS pairs,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS corr
    FROM cells AS a JOIN cells AS b USING (id)
    WHERE isfinite(a.value) AND isfinite(b.value)
    GROUP BY 1, 2
),
correlations AS (
    SELECT a.name AS col_a, b.name AS col_b, coalesce(pairs, 0) AS pair_count, corr,
           place_a > place_b AS is_below_diagonal
    FROM (SELECT range // 7 + 1 AS place_a, range % 7 + 1 AS place_b FROM range(49))
    LEFT JOIN measured USING (place_a, place_b)
    JOIN names AS a ON a.place = place_a
    JOIN names AS b ON b.place = place_b
)"""

CLAIMS_CORRELATION_MATRIX = f"""
WITH {_CORRELATIONS_CTE} SELECT col_a, col_b, pair_count, corr FROM correlations
"""

CLAIMS_CORRELATION_PAIRS = f"""
WITH {_CORRELATIONS_CTE} SELECT col_a, col_b, corr FROM correlations WHERE is_below_diagonal
"""

CLAIMS_CATEGORY_CORRELATION = """
WITH texts AS (
    UNPIVOT (
        SELECT id, gender, smoker, county, age::VARCHAR AS age, children::VARCHAR AS children
        FROM policyholders
    ) ON gender, smoker, county, age, children INTO NAME source VALUE category
),
categories AS (SELECT DISTINCT source, category, source || '=' || category AS name FROM texts),
numbers AS (SELECT ['age', 'children', 'bmi', 'total_claims'] AS listed),
names AS (SELECT name FROM categories UNION ALL SELECT unnest(listed) FROM numbers),
cells AS (
    SELECT id, name, (texts.category = categories.category)::DOUBLE AS value
    FROM texts JOIN categories USING (source)
    UNION ALL
    SELECT id, unnest(listed), unnest([age, children, bmi, total_claims])
    FROM policyholders, numbers
),
measured AS (
    SELECT a.name AS col_a, b.name AS col_b, count(*) AS pairs,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN round(corr(a.value, b.value), 6) END AS corr
    FROM cells AS a JOIN cells AS b USING (id)
    WHERE isfinite(a.value) AND isfinite(b.value) AND a.name > b.name
    GROUP BY 1, 2
)
SELECT col_a, col_b, coalesce(pairs, 0) AS pair_count, corr
FROM (SELECT a.name AS col_a, b.name AS col_b FROM names AS a JOIN names AS b ON a.name > b.name)
LEFT JOIN measured USING (col_a, col_b)
"""

CLAIMS_GROUPED_SUMMARY = f"""
SELECT smoker_encoded, age, children,
       min(claims) AS total_claims_min, max(claims) AS total_claims_max,
       avg(claims) AS total_claims_mean, count(claims) AS total_claims_count
FROM (SELECT *, CASE WHEN NOT isnan(total_claims) THEN total_claims END AS claims FROM {_ENCODED_POLICYHOLDERS_SQL})
WHERE age IS NOT NULL AND children IS NOT NULL
GROUP BY ALL
"""

CLAIMS_BASELINE_MAPE = f"""
WITH predicted AS (
    SELECT smoker_encoded, total_claims AS y, avg(total_claims) OVER (PARTITION BY smoker, age) AS p
    FROM {_ENCODED_POLICYHOLDERS_SQL}
    WHERE isfinite(total_claims)
)
SELECT smoker_encoded, count(*) AS row_count, count(*) FILTER (y = 0) AS zero_count,
       -avg(abs(y - p) / greatest(abs(y), pow(2, -52))) AS neg_mape,
       avg(abs(y - p) / abs(y)) FILTER (y <> 0) AS mape_nonzero
FROM predicted
GROUP BY ALL
"""
