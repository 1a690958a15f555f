"""DuckDB reference queries for the jobs in ``splits`` that do not use random assignment."""

_LABELLED_CTE = """
labelled AS (
    SELECT lead_id, coalesce(prod_taken, (avg(prod_taken) OVER () > 0.5)::INT, 0) AS prod_taken
    FROM leads
)"""

_FOLD_ASSIGNMENT_CTES = f"""{_LABELLED_CTE},
dealt AS (
    SELECT prod_taken, ((row_number() OVER (ORDER BY prod_taken) - 1) % 3)::INT AS fold
    FROM labelled
)"""

SPLIT_SHAPES = f"""
WITH {_LABELLED_CTE},
sizes AS (
    SELECT prod_taken, count(*) AS size, sum(count(*)) OVER () AS n, n - (n + 4) // 5 AS n_train
    FROM labelled GROUP BY prod_taken
),
quotas AS (
    SELECT *, n_train * size // n + (
        row_number() OVER (ORDER BY n_train * size % n DESC, prod_taken)
        <= n_train - sum(n_train * size // n) OVER ()
    )::INT AS quota
    FROM sizes
)
SELECT split, prod_taken, n_rows::BIGINT AS n_rows, split_rows::BIGINT AS split_rows,
       n_rows / split_rows AS label_share, 18 AS n_features
FROM (
    SELECT 'train' AS split, prod_taken, quota AS n_rows, n_train AS split_rows FROM quotas
    UNION ALL SELECT 'test', prod_taken, size - quota, n - n_train FROM quotas
)
"""

STRATIFIED_FOLDS = f"""
WITH {_FOLD_ASSIGNMENT_CTES}
SELECT lead_id, prod_taken, fold
FROM (SELECT *, row_number() OVER (PARTITION BY prod_taken ORDER BY lead_id) AS place FROM labelled)
JOIN (SELECT *, row_number() OVER (PARTITION BY prod_taken ORDER BY fold) AS place FROM dealt)
USING (prod_taken, place)
"""

FOLD_CLASS_WEIGHTS = f"""
WITH {_FOLD_ASSIGNMENT_CTES},
fits AS (
    SELECT *, unnest(['all', 'without_fold0', 'without_fold1', 'without_fold2']) AS fit_name
    FROM dealt
)
SELECT fit_name, prod_taken, count(*) AS n_rows,
       sum(count(*)) OVER fit / (count(*) OVER fit * count(*)) AS class_weight
FROM fits WHERE fit_name <> 'without_fold' || fold GROUP BY fit_name, prod_taken
WINDOW fit AS (PARTITION BY fit_name)
"""
