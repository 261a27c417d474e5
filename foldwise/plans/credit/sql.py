"""DuckDB reference queries that the tests use to verify the account preparation jobs."""

_COMPLETE = """
    SELECT * FROM credit_accounts
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(income) AND isfinite(balance)"""

CREDIT_SPLIT = f"""
    SELECT account_id,
           if(row_number() OVER (ORDER BY md5('0:split:' || account_id))
              <= (3 * count(*) OVER () + 9) // 10, 'test', 'train') AS split
    FROM ({_COMPLETE})"""

CREDIT_FOLDS = f"""
    SELECT account_id,
           ((row_number() OVER (ORDER BY md5('0:fold:' || account_id)) - 1) % 5)::INT AS fold
    FROM ({_COMPLETE})"""

_NUMERIC_COLUMNS = "'income', 'credit_limit', 'rating', 'cards', 'age', 'education'"
_CATEGORICAL_COLUMNS = "'gender', 'student', 'married', 'ethnicity'"

_SCALING_STATS = f"""
    SELECT list_position([{_NUMERIC_COLUMNS}], feature) - 1 AS position, feature, avg(x) AS mean,
           coalesce(nullif(stddev_pop(x), 0), 1) AS deviation
    FROM ({_COMPLETE}) UNPIVOT (x FOR feature IN ({_NUMERIC_COLUMNS})) GROUP BY feature"""

_INDICATORS = f"""
    SELECT (5 + row_number() OVER (ORDER BY list_position([{_CATEGORICAL_COLUMNS}], name), level))::INT
               AS position,
           name || '_' || level AS feature, name, level
    FROM (
        SELECT name, level FROM ({_COMPLETE}) UNPIVOT (level FOR name IN ({_CATEGORICAL_COLUMNS}))
        GROUP BY name, level QUALIFY level > min(level) OVER (PARTITION BY name))"""

CREDIT_FEATURES = f"""
    SELECT account_id, position, feature, (x - mean) / deviation AS value
    FROM ({_COMPLETE}) UNPIVOT (x FOR feature IN ({_NUMERIC_COLUMNS})) JOIN ({_SCALING_STATS}) USING (feature)
    UNION ALL
    SELECT account_id, position, feature, (own = level)::DOUBLE
    FROM ({_COMPLETE}) UNPIVOT (own FOR name IN ({_CATEGORICAL_COLUMNS}))
    JOIN ({_INDICATORS}) USING (name)"""

CREDIT_INTERACTIONS = f"""
    WITH features AS ({CREDIT_FEATURES}),
    terms AS (
        SELECT account_id, -1 AS i, position AS j, feature AS term, value FROM features
        UNION ALL
        SELECT account_id, a.position, b.position, a.feature || ' ' || b.feature, a.value * b.value
        FROM features a JOIN features b USING (account_id) WHERE a.position < b.position)
    SELECT account_id,
           (row_number() OVER (PARTITION BY account_id ORDER BY i, j) - 1)::INT AS position,
           term, value, balance
    FROM terms JOIN credit_accounts USING (account_id)"""

APPLICANT_FEATURES = f"""
    WITH applications AS (
        SELECT DISTINCT * FROM credit_applicants
        WHERE isfinite(income + credit_limit + rating + cards + age + education)),
    wanted AS (
        SELECT application_id, flags, unnest((SELECT list(i) FROM ({_INDICATORS}) i)) AS indicator
        FROM applications)
    SELECT application_id, position, feature, (x - mean) / deviation AS value
    FROM applications UNPIVOT (x FOR feature IN ({_NUMERIC_COLUMNS})) JOIN ({_SCALING_STATS}) USING (feature)
    UNION ALL
    SELECT application_id, indicator.position, indicator.feature,
           coalesce(list_filter(flags, lambda flag: flag.name = indicator.feature)[-1].value, 0)
    FROM wanted"""

PENALTY_GRIDS = f"""
    WITH terms AS (
        SELECT abs(covar_pop(value, balance)) AS centred, abs(avg(value * balance)) AS plain,
               stddev_samp(balance) AS deviation
        FROM ({CREDIT_INTERACTIONS}) GROUP BY position),
    steps AS (
        SELECT max(centred) AS centred, max(plain) AS plain, max(deviation) AS deviation,
               unnest(range(100))::INT AS step
        FROM terms)
    SELECT unnest(['cv', 'path', 'fixed']) AS grid, step,
           unnest([centred * 10 ** (-3 * step / 99), plain * 10 ** (-3 * step / 99),
                   10 ** (8 - 10 * step / 99) / deviation]) AS penalty
    FROM steps"""

SCORECARD_TERMS = f"""
    WITH accounts AS (SELECT * FROM ({_COMPLETE}) JOIN ({CREDIT_SPLIT}) USING (account_id)),
    cells AS (
        SELECT account_id, split, unnest(range(10)) AS column_no, unnest(
            [{{'number': x, 'text': ''}} FOR x IN [floor(income), floor(credit_limit / 100),
                                                 floor(rating / 10), cards, age, education]]
            || [{{'number': 0, 'text': x}} FOR x IN [gender, student, married, ethnicity]]) AS level
        FROM accounts),
    indicators AS (
        SELECT *, row_number() OVER (ORDER BY column_no, level) AS i
        FROM (SELECT DISTINCT column_no, level FROM cells WHERE split = 'train')
        QUALIFY level > min(level) OVER (PARTITION BY column_no)),
    ones AS (SELECT account_id, split, i FROM cells JOIN indicators USING (column_no, level)),
    products AS (
        SELECT account_id, split, 0 AS i, i AS j FROM ones
        UNION ALL
        SELECT account_id, a.split, a.i, b.i FROM ones a JOIN ones b USING (account_id)
        WHERE a.i < b.i),
    terms AS (
        SELECT i, j, (row_number() OVER (ORDER BY i, j) - 1)::INT AS position
        FROM products WHERE split = 'train' GROUP BY i, j)
    SELECT account_id, split, (SELECT count(*) FROM terms)::INT AS n_terms,
           coalesce(positions, []) AS positions
    FROM accounts LEFT JOIN (
        SELECT account_id, list(position ORDER BY position) AS positions
        FROM products JOIN terms USING (i, j) GROUP BY account_id) USING (account_id)"""
