"""DuckDB reference queries for the training jobs whose results do not depend on a fitted model."""

from riskloom.plans.features_sql import FEATURE_NAMES, FEATURE_CTES
from riskloom.plans.shared_sql import format_per_column, unpivot_sql

_FOLDS_CTE = """
folds AS (
    SELECT transactionid, transactiondt, isfraud,
        row_number() OVER (ORDER BY transactiondt NULLS LAST, transactionid) AS time_rank,
        if(time_rank <= 4 * count(*) OVER () // 5, 'train', 'validation') AS fold
    FROM txn_train
)
"""

_TRAINING_FOLD_CTES = f"""{FEATURE_CTES}, {_FOLDS_CTE},
training_fold AS MATERIALIZED (
    SELECT * FROM features
    WHERE dataset = 'train'
        AND transactionid IN (SELECT transactionid FROM folds WHERE fold = 'train')
)
"""

CHRONOLOGICAL_SPLIT = (
    f"WITH {_FOLDS_CTE} SELECT transactionid, time_rank, fold FROM folds"
)

FOLD_CLASS_BALANCE = f"""
WITH {_FOLDS_CTE}
SELECT fold, count(*) AS row_count, sum(isfraud)::BIGINT AS frauds, avg(isfraud) AS fraud_rate,
    min(transactiondt) AS time_min, max(transactiondt) AS time_max,
    if(fold = 'train', (row_count - frauds) / greatest(frauds, 1), NULL) AS scale_pos_weight
FROM folds GROUP BY fold
"""

IMPUTER_MEDIANS = f"""
WITH {_TRAINING_FOLD_CTES}
SELECT name AS feature, count(*) - count(value) AS missing_count,
    coalesce(median(value), 0) AS fill_value
FROM ({unpivot_sql("training_fold", FEATURE_NAMES, "DOUBLE")}) GROUP BY name
"""

IMPUTED_SCORING_MATRIX = f"""
WITH {_TRAINING_FOLD_CTES},
fills AS (SELECT {format_per_column("median({0}::DOUBLE) AS {0}", FEATURE_NAMES)} FROM training_fold)
SELECT transactionid, [{format_per_column("coalesce(f.{0}, fills.{0}, 0)", FEATURE_NAMES)}] AS features
FROM features f, fills WHERE dataset = 'test'
"""
