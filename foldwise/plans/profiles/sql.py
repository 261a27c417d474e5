"""DuckDB reference queries used to test the profiling jobs."""

_PATIENT_CELLS = """
    SELECT 'patients' AS table_name, *
    FROM (SELECT patient_id AS row_id, COLUMNS(*)::VARCHAR FROM patients)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_id)))"""

_CELLS = f"""
    {_PATIENT_CELLS}
    UNION ALL
    SELECT 'credit_accounts', *
    FROM (SELECT account_id AS row_id, COLUMNS(*)::VARCHAR FROM credit_accounts)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_id)))"""

_COLUMNS = """
    SELECT table_name, column_name, position::INT AS position,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                ELSE lower(column_type) END AS data_type
    FROM (
        SELECT 'patients' AS table_name, row_number() OVER () - 1 AS position, *
        FROM (DESCRIBE patients)
        UNION ALL
        SELECT 'credit_accounts', row_number() OVER () - 1, * FROM (DESCRIBE credit_accounts))"""

MISSING_VALUE_PROFILE = f"""
    WITH cells AS (
        SELECT *, text IS NULL OR (data_type = 'double' AND text LIKE '%nan') AS is_missing,
               bool_or(is_missing) OVER (PARTITION BY table_name, row_id) AS row_has_gap
        FROM ({_CELLS}) JOIN ({_COLUMNS}) USING (table_name, column_name))
    SELECT table_name, column_name, position, data_type, count(*) AS n_rows,
           count(*) FILTER (NOT is_missing) AS n_present, count(*) FILTER (is_missing) AS n_missing,
           count(*) FILTER (NOT row_has_gap) AS n_complete_rows
    FROM cells GROUP BY ALL"""

NUMERIC_SUMMARY = f"""
    WITH numbers AS (
        SELECT *, if(isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) AS x
        FROM ({_CELLS}) JOIN ({_COLUMNS}) USING (table_name, column_name)
        WHERE data_type IN ('int', 'double'))
    SELECT table_name, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS minimum, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
           quantile_cont(x, 0.75) AS q75, max(x) AS maximum
    FROM numbers GROUP BY ALL"""

CATEGORY_VALUE_COUNTS = f"""
    SELECT table_name, column_name,
           row_number() OVER (
               PARTITION BY table_name, column_name ORDER BY count(*) DESC, text NULLS LAST
           ) AS place,
           text AS level, count(*) AS n
    FROM ({_CELLS})
    WHERE column_name IN ('cards', 'education', 'gender', 'student', 'married', 'ethnicity')
       OR text IS NOT NULL AND column_name IN (
              'sex', 'chest_pain', 'fbs', 'rest_ecg', 'ex_ang', 'slope', 'thal', 'ahd', 'ca')
    GROUP BY table_name, column_name, text"""

PATIENTS_TEXT_SUMMARY = f"""
    WITH levels AS (
        SELECT column_name, text, count(text) AS frequency FROM ({_PATIENT_CELLS})
        WHERE column_name IN ('chest_pain', 'ca', 'thal', 'ahd') GROUP BY ALL)
    SELECT column_name, sum(frequency)::BIGINT AS n, count(text) AS n_distinct,
           first(text ORDER BY frequency DESC, text) AS top_value,
           nullif(max(frequency), 0) AS top_count
    FROM levels GROUP BY ALL"""

PATIENTS_PREVIEW = "SELECT * FROM patients ORDER BY patient_id LIMIT 5"

CREDIT_PREVIEW = "SELECT * FROM credit_accounts ORDER BY account_id LIMIT 5"
