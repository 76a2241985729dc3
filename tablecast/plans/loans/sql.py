"""DuckDB reference SQL for the loan queries with exact results. Expects a view named after the input table."""

_NUMERIC_COLUMNS = (
    "dependents",
    "annual_income",
    "loan_amount",
    "loan_term",
    "credit_score",
    "asset_value",
    "debt_ratio",
)
_CATEGORICAL_COLUMNS = ("education", "self_employed", "has_cosigner", "loan_purpose")
_TARGETS = ("loan_status", "self_employed", "has_cosigner", "education", "loan_purpose")


def _build_normalize_expr(column: str) -> str:
    return rf"nullif(lower(regexp_replace({column}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')"


_LOANS_CTES = f"""
loans AS (
    SELECT DISTINCT * REPLACE ({", ".join(f"if(isfinite({c}::DOUBLE), {c}::DOUBLE, NULL) AS {c}" for c in _NUMERIC_COLUMNS)}),
        CASE {_build_normalize_expr("loan_status")} WHEN 'approved' THEN 1 WHEN 'not approved' THEN 0 END AS label
    FROM loan_applications),
decided AS (SELECT * FROM loans WHERE label IS NOT NULL)"""

_VOCABULARY_FIT_CTES = f"""{_LOANS_CTES},
labels AS (
    SELECT loan_id, column_name, {_build_normalize_expr("text")} AS word
    FROM loans UNPIVOT INCLUDE NULLS (text FOR column_name IN ({", ".join(_TARGETS)}))),
vocabularies AS (
    SELECT column_name, unnest(['y/n', 'yes/no', 'approve/reject', 'approved/not approved']) AS vocabulary
    FROM (SELECT unnest({list(_TARGETS)}) AS column_name)),
fit AS (
    SELECT column_name, vocabulary, count(DISTINCT word) AS distinct_labels,
        count(DISTINCT word) FILTER (NOT list_contains(split(vocabulary, '/'), word)) AS outside_labels,
        count(word) FILTER (NOT list_contains(split(vocabulary, '/'), word)) AS outside_rows, outside_labels = 0 AS fits
    FROM vocabularies LEFT JOIN labels USING (column_name) GROUP BY column_name, vocabulary)"""

LABEL_VOCABULARY_CHECK_SQL = f"WITH {_VOCABULARY_FIT_CTES} SELECT * FROM fit"

LABEL_CODES_SQL = f"""WITH {_VOCABULARY_FIT_CTES},
codes AS (
    SELECT column_name, word, coalesce((word = split(vocabulary, '/')[1])::INT,
        row_number() OVER (PARTITION BY column_name ORDER BY min(loan_id)) - 1)::INT AS code
    FROM labels LEFT JOIN (FROM fit WHERE fits) USING (column_name)
    WHERE word IS NOT NULL GROUP BY column_name, word, vocabulary)
SELECT loan_id, {", ".join(f"max(code) FILTER (column_name = '{name}') AS {name}_code" for name in _TARGETS)}
FROM labels LEFT JOIN codes USING (column_name, word) GROUP BY loan_id"""


def _build_imputation_cte(fallback: str) -> str:
    numeric_exprs = (
        f"coalesce({c}, (SELECT median({c}) FROM decided), {fallback}) AS {c}"
        for c in _NUMERIC_COLUMNS
    )
    categorical_exprs = (
        f"coalesce({c}, (SELECT {c} FROM decided GROUP BY 1 ORDER BY count({c}) DESC, 1 LIMIT 1)) AS {c}"
        for c in _CATEGORICAL_COLUMNS
    )
    return f"filled AS (SELECT loan_id, label, {', '.join((*numeric_exprs, *categorical_exprs))} FROM loans)"


LOAN_IMPUTATION_SQL = f"WITH {_LOANS_CTES}, {_build_imputation_cte('NULL')} SELECT * EXCLUDE (label) FROM filled"

_ONE_HOT_INDEX_CTE = f"""slots AS (
    SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS slot,
        (6 + row_number() OVER (ORDER BY list_position({list(_CATEGORICAL_COLUMNS)}, column_name), category))::INT AS position
    FROM decided UNPIVOT (category FOR column_name IN ({", ".join(_CATEGORICAL_COLUMNS)})) GROUP BY column_name, category)"""

LOAN_ONE_HOT_SQL = f"""WITH {_LOANS_CTES}, {_ONE_HOT_INDEX_CTE},
cells AS (FROM loans UNPIVOT INCLUDE NULLS (category FOR column_name IN ({", ".join(_CATEGORICAL_COLUMNS)})))
SELECT loan_id, column_name, category,
    (SELECT count(*) FROM slots s WHERE s.column_name = cells.column_name)::INT AS width, slot
FROM cells LEFT JOIN slots USING (column_name, category)"""

_SCALING_EXPRS = (
    f"{c} / (SELECT if(min({c}) < max({c}), stddev_pop({c}), 1) FROM filled WHERE label IS NOT NULL) AS {c}"
    for c in _NUMERIC_COLUMNS
)
_SCALED_CTES = f"{_LOANS_CTES}, {_build_imputation_cte('0')}, scaled AS (SELECT * REPLACE ({', '.join(_SCALING_EXPRS)}) FROM filled)"

LOAN_FEATURE_VECTORS_SQL = f"""WITH {_SCALED_CTES}, {_ONE_HOT_INDEX_CTE}
SELECT loan_id, (list_position({list(_NUMERIC_COLUMNS)}, feature) - 1)::INT AS position, feature, feature_value
FROM scaled UNPIVOT (feature_value FOR feature IN ({", ".join(_NUMERIC_COLUMNS)}))
UNION ALL
SELECT loan_id, position, column_name || '=' || category, 1
FROM scaled UNPIVOT (category FOR column_name IN ({", ".join(_CATEGORICAL_COLUMNS)})) JOIN slots USING (column_name, category)"""

_SQUARED_DISTANCE = " + ".join(
    [
        *(f"(a.{c} - b.{c}) ** 2" for c in _NUMERIC_COLUMNS),
        *(f"2 * (a.{c} IS DISTINCT FROM b.{c})::INT" for c in _CATEGORICAL_COLUMNS),
    ]
)

LOAN_MINORITY_NEIGHBORS_SQL = f"""WITH {_SCALED_CTES},
minority AS (FROM scaled WHERE label = (SELECT label FROM decided GROUP BY 1 ORDER BY count(*), 1 LIMIT 1)),
pairs AS (
    SELECT a.loan_id, b.loan_id AS neighbor_id, sqrt({_SQUARED_DISTANCE}) AS distance
    FROM minority a JOIN minority b ON a.loan_id != b.loan_id)
SELECT loan_id, (row_number() OVER (PARTITION BY loan_id ORDER BY round(distance, 9), neighbor_id))::INT AS rank,
    neighbor_id, distance
FROM pairs QUALIFY rank <= 5"""

LOAN_CLASS_WEIGHTS_SQL = f"""WITH {_LOANS_CTES}
SELECT loan_id, label, count(*) OVER (PARTITION BY label) AS class_rows,
    count(*) OVER () / (count(DISTINCT label) OVER () * class_rows) AS weight
FROM decided"""

_CREDIT_RULE_CTES = f"""{_LOANS_CTES},
ruled AS (
    SELECT coalesce(loan_purpose, '') AS loan_purpose, label, (credit_score >= 600)::INT AS verdict
    FROM decided WHERE credit_score IS NOT NULL)"""

CREDIT_RULE_CONFUSION_SQL = f"""WITH {_CREDIT_RULE_CTES}
SELECT loan_purpose, actual, predicted, count(*) FILTER (label = actual AND verdict = predicted) AS n
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM ruled) GROUP BY ALL"""

CREDIT_RULE_REPORT_SQL = f"""WITH {_CREDIT_RULE_CTES},
counts AS (
    SELECT class, (SELECT count(*) FROM ruled WHERE label = class AND verdict = class) AS correct,
        (SELECT count(*) FROM ruled WHERE verdict = class) AS predictions,
        (SELECT count(*) FROM ruled WHERE label = class) AS support
    FROM (VALUES (0), (1)) classes(class)),
scores AS (
    SELECT *, if(correct = 0, 0, correct / predictions) AS p, if(correct = 0, 0, correct / support) AS r,
        if(correct = 0, 0, 2 * p * r / (p + r)) AS f, support / greatest(sum(support) OVER (), 1) AS share
    FROM counts)
SELECT class::VARCHAR AS entry, p AS precision, r AS recall, f AS f1, support FROM scores
UNION ALL SELECT 'accuracy', sum(correct) / greatest(sum(support), 1) AS a, a, a, sum(support)::BIGINT FROM scores
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores
UNION ALL SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f * share), sum(support)::BIGINT FROM scores"""

LOAN_SCORE_ROC_CURVE_SQL = f"""WITH {_LOANS_CTES},
steps AS (
    SELECT credit_score * (1 - debt_ratio) AS threshold, sum(label) AS up, sum(1 - label) AS across
    FROM decided WHERE threshold IS NOT NULL GROUP BY 1),
corners AS (
    SELECT threshold, (sum(up) OVER w)::BIGINT AS tp, (sum(across) OVER w)::BIGINT AS fp
    FROM steps WINDOW w AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER w = 1 OR (up, across) IS DISTINCT FROM lead((up, across)) OVER w
    UNION ALL SELECT NULL, 0, 0)
SELECT row_number() OVER (ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no, threshold, tp, fp,
    tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM corners"""

LOAN_FEATURE_AUC_SQL = f"""WITH {_LOANS_CTES},
ranked AS (
    SELECT feature, label, count(*) OVER (PARTITION BY feature, score) AS ties,
        rank() OVER (PARTITION BY feature ORDER BY score) + (ties - 1) / 2 AS place
    FROM decided UNPIVOT (score FOR feature IN ({", ".join(_NUMERIC_COLUMNS)})))
SELECT feature, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(place) FILTER (label = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (SELECT unnest({list(_NUMERIC_COLUMNS)}) AS feature) LEFT JOIN ranked USING (feature) GROUP BY feature"""
