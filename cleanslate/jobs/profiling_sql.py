"""Reference SQL (DuckDB dialect) for the profiling jobs whose result plain SQL can state.

Each constant computes, over the table views `staff_records` and `raw_files`, the same rows
as the job of the same name.  Tests run them in DuckDB and compare.  Numbers parse like the
profiler's NUMBER pattern; percentages round half-even on the binary value via printf.
"""

# The profiled columns of the staff table with their ordinal and how a cell becomes text
# and a number.
STAFF_COLUMNS = (
    (1, "employee_id", "bigint"), (2, "full_name", "string"), (3, "age", "double"),
    (4, "gender", "string"), (5, "salary", "double"), (6, "department", "string"),
    (7, "hire_date", "string"), (8, "is_active", "string"), (9, "bonus_code", "string"),
    (10, "team_count", "string"), (11, "notes", "string"), (12, "legacy_ref", "string"),
    (13, "comment", "string"), (14, "updated_at", "timestamp"),
)

NUMBER_RE = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))\s*$"


def _cell_select(ordinal: int, name: str, kind: str) -> str:
    if kind == "string":
        text = name
        num = (f"CASE WHEN regexp_matches({name}, '{NUMBER_RE}') THEN TRY_CAST("
               f"regexp_replace({name}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")
    elif kind == "timestamp":
        text, num = f"CAST({name} AS VARCHAR)", "CAST(NULL AS DOUBLE)"
    else:
        text = f"CASE WHEN isnan(CAST({name} AS DOUBLE)) THEN NULL ELSE CAST({name} AS VARCHAR) END"
        num = f"CASE WHEN isnan(CAST({name} AS DOUBLE)) THEN NULL ELSE CAST({name} AS DOUBLE) END"
    return (f"SELECT {ordinal} AS ordinal, '{name}' AS column_name, record_id, "
            f"{text} AS sval, {num} AS dval FROM staff_records")


# All cells of the profiled columns: ordinal, column_name, record_id, sval, dval.
CELLS_CTE = "cells AS (\n  " + "\n  UNION ALL ".join(
    _cell_select(o, n, k) for o, n, k in STAFF_COLUMNS) + "\n)"

_STATS_CTE = CELLS_CTE + """,
stats AS (
  SELECT ordinal, column_name,
         CAST(count(*) AS BIGINT) AS n_rows,
         CAST(count(sval) AS BIGINT) AS non_null,
         CAST(count(*) - count(sval) AS BIGINT) AS missing,
         CAST(count(DISTINCT sval) AS BIGINT) AS unique_count,
         CAST(count(dval) AS BIGINT) AS parsed,
         CAST(count_if(dval < 0) AS BIGINT) AS negatives,
         min(sval) AS min_value
  FROM cells GROUP BY ordinal, column_name
)"""

TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(14 AS BIGINT) AS n_cols,
       CAST(count(*) * 14 AS BIGINT) AS total_cells
FROM staff_records
"""

MISSING_BY_COLUMN_SQL = "WITH " + _STATS_CTE + """
SELECT CAST(ordinal AS INT) AS ordinal, column_name, missing,
       CAST(printf('%.2f', missing / n_rows * 100) AS DOUBLE) AS missing_pct
FROM stats ORDER BY ordinal
"""

DISTINCT_BY_COLUMN_SQL = "WITH " + _STATS_CTE + """
SELECT CAST(ordinal AS INT) AS ordinal, column_name, unique_count FROM stats ORDER BY ordinal
"""

DEGENERATE_COLUMNS_SQL = "WITH " + _STATS_CTE + """
SELECT CAST(ordinal AS INT) AS ordinal, column_name, non_null = 0 AS is_empty,
       unique_count = 1 AS is_constant,
       CASE WHEN unique_count = 1 THEN min_value END AS constant_value
FROM stats ORDER BY ordinal
"""

MISSING_TOTAL_SQL = "WITH " + _STATS_CTE + """
SELECT CAST(sum(missing) AS BIGINT) AS missing_count,
       CAST(printf('%.2f', sum(missing) / (max(n_rows) * 14) * 100) AS DOUBLE) AS missing_pct
FROM stats
"""

_GROUPS = """
groups AS (
  SELECT count(*) AS cnt, min(record_id) AS first_record_id
  FROM staff_records
  GROUP BY employee_id, full_name, age, gender, salary, department, hire_date, is_active,
           bonus_code, team_count, notes, legacy_ref, comment, updated_at
)"""

DUPLICATE_ROWS_SQL = "WITH " + _GROUPS + """
SELECT CAST(sum(cnt) - count(*) AS BIGINT) AS duplicate_count,
       CAST(printf('%.2f', (sum(cnt) - count(*)) / sum(cnt) * 100) AS DOUBLE) AS duplicate_pct
FROM groups
"""

DUPLICATE_GROUPS_SQL = "WITH " + _GROUPS + """
SELECT first_record_id, CAST(cnt AS BIGINT) AS n_rows, CAST(cnt - 1 AS BIGINT) AS copies
FROM groups WHERE cnt > 1 ORDER BY first_record_id
"""

NUMERIC_RATIO_SQL = "WITH " + _STATS_CTE + """
SELECT CAST(ordinal AS INT) AS ordinal, column_name, non_null, parsed,
       CASE WHEN non_null > 0 THEN parsed / non_null END AS numeric_ratio
FROM stats ORDER BY ordinal
"""

CARDINALITY_RATIO_SQL = "WITH " + _STATS_CTE + """
SELECT CAST(ordinal AS INT) AS ordinal, column_name, unique_count, non_null,
       CASE WHEN non_null > 0 THEN unique_count / non_null END AS cardinality_ratio,
       coalesce(unique_count / non_null < CAST(0.3 AS DOUBLE), false) AS is_low
FROM stats ORDER BY ordinal
"""

DETECT_BOOLEAN_SQL = "WITH " + CELLS_CTE + """
SELECT CAST(ordinal AS INT) AS ordinal, column_name,
       coalesce(bool_and(lower(sval) IN ('true', 'false', '0', '1', 'yes', 'no'))
                FILTER (WHERE sval IS NOT NULL), false)
       AND max(ordinal) <> 14 AS is_boolean
FROM cells GROUP BY ordinal, column_name ORDER BY ordinal
"""

EXPECTS_POSITIVE_SQL = "WITH " + _STATS_CTE + """
SELECT CAST(ordinal AS INT) AS ordinal, column_name,
       regexp_matches(lower(column_name),
                      'age|price|salary|cost|count|amount|qty|quantity|revenue|weight|height|score')
       AS expects_positive
FROM stats ORDER BY ordinal
"""

# Numeric columns: share of parsed values above 0.9 (no stored timestamp column here).
_NUMERIC = _STATS_CTE + """,
numeric AS (
  SELECT ordinal FROM stats
  WHERE non_null > 0 AND ordinal <> 14 AND parsed / non_null > 0.9
),
bounds AS (
  SELECT c.ordinal, c.column_name, CAST(count(dval) AS BIGINT) AS n_values,
         quantile_cont(dval, 0.25) AS q1, quantile_cont(dval, 0.75) AS q3
  FROM cells c JOIN numeric USING (ordinal)
  WHERE dval IS NOT NULL
  GROUP BY c.ordinal, c.column_name
  HAVING count(dval) > 10
)"""

IQR_BOUNDS_SQL = "WITH " + _NUMERIC + """
SELECT CAST(ordinal AS INT) AS ordinal, column_name, n_values, q1, q3, q3 - q1 AS iqr,
       q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
FROM bounds ORDER BY ordinal
"""

OUTLIERS_SQL = "WITH " + _NUMERIC + """,
counted AS (
  SELECT b.ordinal,
         CAST(count_if(c.dval < b.q1 - 1.5 * (b.q3 - b.q1)
                       OR c.dval > b.q3 + 1.5 * (b.q3 - b.q1)) AS BIGINT) AS n
  FROM bounds b JOIN cells c USING (ordinal)
  WHERE b.q3 > b.q1
  GROUP BY b.ordinal
)
SELECT CAST(s.ordinal AS INT) AS ordinal, s.column_name,
       CAST(coalesce(counted.n, 0) AS BIGINT) AS outlier_count
FROM stats s LEFT JOIN counted USING (ordinal) ORDER BY s.ordinal
"""

NEGATIVE_VALUES_SQL = "WITH " + _NUMERIC + """
SELECT CAST(s.ordinal AS INT) AS ordinal, s.column_name,
       CAST(CASE WHEN n.ordinal IS NOT NULL THEN s.negatives ELSE 0 END AS BIGINT)
       AS negative_count
FROM stats s LEFT JOIN numeric n USING (ordinal) ORDER BY s.ordinal
"""

DROP_DUPLICATE_ROWS_SQL = """
SELECT record_id, employee_id, full_name, age, gender, salary, department, hire_date,
       is_active, bonus_code, team_count, notes, legacy_ref, comment, updated_at
FROM staff_records
QUALIFY row_number() OVER (
  PARTITION BY employee_id, full_name, age, gender, salary, department, hire_date,
               is_active, bonus_code, team_count, notes, legacy_ref, comment, updated_at
  ORDER BY record_id) = 1
ORDER BY record_id
"""

READ_PARQUET_SQL = "SELECT * FROM staff_records ORDER BY record_id"

READ_AUTO_SQL = """
WITH e AS (
  SELECT file_id,
         lower(regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '(\\.[^.]*)$', 1))
         AS extension
  FROM raw_files
)
SELECT file_id, extension,
       CASE extension WHEN '.csv' THEN 'CSV' WHEN '.tsv' THEN 'TSV'
                      WHEN '.xlsx' THEN 'Excel' WHEN '.xlsm' THEN 'Excel'
                      WHEN '.xls' THEN 'Excel (Legacy)' WHEN '.json' THEN 'JSON'
                      WHEN '.parquet' THEN 'Parquet' WHEN '.ods' THEN 'ODS' END AS format
FROM e ORDER BY file_id
"""
