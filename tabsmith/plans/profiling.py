"""Profiling queries over the raw competition tables.

The loan tables of the competition stand in for "any table": each query
reads them with their declared schema and applies one profile operator.
Where a query profiles several tables at once, the per-table results are
stacked; their column names do not overlap.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.operators import profile as P
from tabsmith.operators.stored_profile import read_profiles, store_profiles
from tabsmith.session import checkpoint_root
from tabsmith.sources.tables import load

TRAIN = "loan_train"
TARGET = "loan_paid_back"
ID = "id"
HOT_PROJECT = "loan-repayment-s5"


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TRAIN)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_overview(_train(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_rows(_train(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_counts(_train(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(_train(spark, data_dir))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.categorical_summary(_train(spark, data_dir))


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.target_summary(_train(spark, data_dir), TARGET, ID)


def infer_problem_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan target, and the label of every project's held-out predictions."""
    train = P.infer_problem_type(_train(spark, data_dir), TARGET).select(
        F.lit(TARGET).alias("target"), F.lit(HOT_PROJECT).alias("project"), "n", "n_distinct", "problem_type"
    )
    pred = load(spark, data_dir, "predictions").where(F.col("split") == "oof")
    labels = P.infer_problem_type(pred, "label", ["project"]).select(
        F.lit("label").alias("target"), "project", "n", "n_distinct", "problem_type"
    )
    return train.unionByName(labels)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_profile(_train(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(_train(spark, data_dir))


def semantic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.semantic_types(_train(spark, data_dir))


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.cardinality(_train(spark, data_dir))


def moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.moments(_train(spark, data_dir))


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.quantiles(_train(spark, data_dir))


def special_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.special_counts(_train(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.histogram(_train(spark, data_dir))


def imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.imbalance(_train(spark, data_dir))


def top_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_value(_train(spark, data_dir))


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length histograms of the loan table's and the stored pages' text columns."""
    return P.text_lengths(_train(spark, data_dir)).unionByName(P.text_lengths(load(spark, data_dir, "comp_pages")))


def character_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of characters in the text columns of stored pages and of the pump table."""
    tables = [P.character_rollup(load(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in ("comp_pages", "pump_train")]
    return tables[0].unionByName(tables[1])


def incremental_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a mergeable profile for each project's predictions, and merge them into the whole table's."""
    return run_incremental_profile(load(spark, data_dir, "predictions"), f"{checkpoint_root(spark)}/profiles-{uuid4().hex}")


def run_incremental_profile(arrived: DataFrame, store: str, document: str | None = None) -> DataFrame:
    """Profile newly arrived predictions by project, replace these projects' profiles in ``store`` and merge all.

    Rows that were profiled before are not read again. The merged profile is also written to
    ``document`` as JSON, if given.
    """
    store_profiles(arrived, "project", store)
    merged = read_profiles(arrived.sparkSession, store, "project")
    if document:
        merged.write.mode("overwrite").json(document)
    return merged


def character_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters of the loan table's and the competition catalog's text columns."""
    return P.character_profile(_train(spark, data_dir)).unionByName(
        P.character_profile(load(spark, data_dir, "competitions"))
    )


def _word_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [_train(spark, data_dir), load(spark, data_dir, "ledger").select("notes")]


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the loan table's text columns and of the ledger's notes."""
    a, b = _word_sources(spark, data_dir)
    return P.word_counts(a).unionByName(P.word_counts(b))


def trim_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = _word_sources(spark, data_dir)
    return P.trim_vocabulary(P.word_counts(a)).unionByName(P.trim_vocabulary(P.word_counts(b)))


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_alerts(_train(spark, data_dir))


def monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan table along its id, and the predictions along (scored_at, row_id), run id breaking ties."""
    return P.monotonicity(_train(spark, data_dir), [ID]).unionByName(
        P.monotonicity(load(spark, data_dir, "predictions"), ["scored_at", "row_id", "run_id"])
    )


def first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.first_values(_train(spark, data_dir), ID)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_quantiles(load(spark, data_dir, "predictions")).unionByName(
        P.approx_quantiles(_train(spark, data_dir))
    )


def approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_distinct(load(spark, data_dir, "predictions")).unionByName(
        P.approx_distinct(_train(spark, data_dir))
    )


# Reference SQL (DuckDB) for the profile of the loan train table. NaN becomes NULL and -0.0
# becomes 0.0 in the floating columns, as the profile operators treat them.
_LOAN_TRAIN_CLEAN = """
WITH c AS (SELECT * REPLACE (
    nullif(annual_income, 'NaN'::DOUBLE) + 0.0 AS annual_income,
    nullif(debt_to_income_ratio, 'NaN'::DOUBLE) + 0.0 AS debt_to_income_ratio,
    nullif(loan_amount, 'NaN'::DOUBLE) + 0.0 AS loan_amount,
    nullif(interest_rate, 'NaN'::DOUBLE) + 0.0 AS interest_rate) FROM loan_train),
u AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM c) ON COLUMNS(*) INTO NAME "column" VALUE v),
f AS (SELECT "column", v, count(*) AS k FROM u GROUP BY ALL),
d AS (SELECT "column", count(*) AS n_distinct, count(*) FILTER (WHERE k = 1) AS n_unique, sum(k) AS cnt
      FROM f GROUP BY ALL),
names AS (SELECT column_name AS "column", column_type AS t FROM (DESCRIBE loan_train)),
n AS (SELECT count(*) AS n FROM loan_train),
x AS (UNPIVOT (SELECT COLUMNS(* EXCLUDE (gender, marital_status, education_level, employment_status,
                                         loan_purpose, grade_subgrade))::DOUBLE FROM c)
      ON COLUMNS(*) INTO NAME "column" VALUE x)
"""

MISSING_COUNTS_SQL = _LOAN_TRAIN_CLEAN + """
SELECT names."column", (n.n - coalesce(d.cnt, 0))::BIGINT AS n_missing, (n.n - coalesce(d.cnt, 0)) / n.n AS p_missing
FROM names CROSS JOIN n LEFT JOIN d USING ("column") WHERE n.n - coalesce(d.cnt, 0) > 0
"""

CARDINALITY_SQL = _LOAN_TRAIN_CLEAN + """
SELECT names."column", n.n::BIGINT AS n, coalesce(d.cnt, 0)::BIGINT AS count,
       coalesce(d.n_distinct, 0)::BIGINT AS n_distinct, coalesce(d.n_unique, 0)::BIGINT AS n_unique,
       d.n_distinct / d.cnt AS p_distinct, d.n_unique / d.cnt AS p_unique,
       coalesce(d.n_distinct, 0) = coalesce(d.cnt, 0) AS is_unique, (n.n - coalesce(d.cnt, 0)) / n.n AS p_missing
FROM names CROSS JOIN n LEFT JOIN d USING ("column")
"""

SEMANTIC_TYPES_SQL = _LOAN_TRAIN_CLEAN + """
SELECT names."column", coalesce(d.n_distinct, 0)::BIGINT AS n_distinct,
       CASE WHEN t = 'BOOLEAN' THEN 'Boolean'
            WHEN t IN ('BIGINT', 'DOUBLE', 'INTEGER') THEN
                 CASE WHEN coalesce(d.n_distinct, 0) <= 5 THEN 'Categorical' ELSE 'Numeric' END
            WHEN t = 'VARCHAR' THEN
                 CASE WHEN coalesce(d.n_distinct, 0) <= 50 AND coalesce(d.n_distinct, 0) < coalesce(d.cnt, 0) / 2
                      THEN 'Categorical' ELSE 'Text' END
            ELSE 'Unsupported' END AS semantic_type
FROM names LEFT JOIN d USING ("column")
"""

VALUE_COUNTS_SQL = _LOAN_TRAIN_CLEAN + """,
g AS (SELECT "column", CASE v WHEN 'inf' THEN 'Infinity' WHEN '-inf' THEN '-Infinity' ELSE v END AS value, k FROM f)
SELECT "column", value, k::BIGINT AS freq,
       row_number() OVER (PARTITION BY "column" ORDER BY k DESC, value)::BIGINT AS rank
FROM g
"""

SPECIAL_COUNTS_SQL = _LOAN_TRAIN_CLEAN + """
SELECT "column", count(*) FILTER (WHERE x = 0)::BIGINT AS n_zeros, count(*) FILTER (WHERE x = 0) / any_value(n.n) AS p_zeros,
       count(*) FILTER (WHERE x < 0)::BIGINT AS n_negative, count(*) FILTER (WHERE x < 0) / any_value(n.n) AS p_negative,
       count(*) FILTER (WHERE isinf(x))::BIGINT AS n_infinite, count(*) FILTER (WHERE isinf(x)) / any_value(n.n) AS p_infinite
FROM x CROSS JOIN n GROUP BY "column"
"""

DESCRIBE_NUMERIC_SQL = _LOAN_TRAIN_CLEAN + """
SELECT "column", count(*)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM x GROUP BY "column"
"""

QUANTILES_SQL = _LOAN_TRAIN_CLEAN + """,
q AS (SELECT "column", quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
             quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95 FROM x GROUP BY "column"),
m AS (SELECT x."column", quantile_cont(abs(x.x - q.p50), 0.5) AS mad FROM x JOIN q USING ("column") GROUP BY x."column")
SELECT "column", p05, p25, p50, p75, p95, p75 - p25 AS iqr, mad FROM q JOIN m USING ("column")
"""

MOMENTS_SQL = _LOAN_TRAIN_CLEAN + """,
fin AS (SELECT * FROM x WHERE NOT isinf(x)),
a AS (SELECT "column", count(*) AS c, avg(x) AS mean, sum(x) AS sum, min(x) AS min, max(x) AS max,
             var_samp(x) AS variance FROM fin GROUP BY "column"),
cm AS (SELECT fin."column", avg((x - a.mean) ^ 2) AS m2, avg((x - a.mean) ^ 3) AS m3, avg((x - a.mean) ^ 4) AS m4
       FROM fin JOIN a USING ("column") GROUP BY fin."column")
SELECT "column", c::BIGINT AS count, mean, sum, min, max, max - min AS range,
       CASE WHEN c >= 2 THEN variance END AS variance, CASE WHEN c >= 2 THEN sqrt(variance) END AS std,
       CASE WHEN c >= 2 AND mean <> 0 THEN sqrt(variance) / mean END AS cv,
       CASE WHEN c > 2 AND m2 > 0 THEN sqrt(c * (c - 1)) / (c - 2) * m3 / m2 ^ 1.5 END AS skewness,
       CASE WHEN c > 3 AND m2 > 0 THEN ((c + 1) * (m4 / m2 ^ 2 - 3) + 6) * (c - 1) / ((c - 2) * (c - 3)) END AS kurtosis
FROM a JOIN cm USING ("column")
"""

HISTOGRAM_SQL = _LOAN_TRAIN_CLEAN + """,
fin AS (SELECT * FROM x WHERE NOT isinf(x)),
e AS (SELECT "column", min(x) AS lo, max(x) AS hi FROM fin GROUP BY "column"),
b AS (SELECT fin."column", CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / ((hi - lo) / 50.0)) + 1, 50) END AS bin,
             lo, hi FROM fin JOIN e USING ("column"))
SELECT "column", bin::BIGINT AS bin, any_value(lo) + (bin - 1) * ((any_value(hi) - any_value(lo)) / 50.0) AS lower,
       any_value(lo) + bin * ((any_value(hi) - any_value(lo)) / 50.0) AS upper, count(*)::BIGINT AS freq
FROM b GROUP BY "column", bin
"""

TABLE_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS n_rows, 13::BIGINT AS n_columns,
       (coalesce(sum(strlen(gender)), 0) + coalesce(sum(strlen(marital_status)), 0)
        + coalesce(sum(strlen(education_level)), 0) + coalesce(sum(strlen(employment_status)), 0)
        + coalesce(sum(strlen(loan_purpose)), 0) + coalesce(sum(strlen(grade_subgrade)), 0)
        + 8 * (count(id) + count(annual_income) + count(debt_to_income_ratio) + count(credit_score)
               + count(loan_amount) + count(interest_rate) + count(loan_paid_back)))::BIGINT AS size_bytes,
       7::BIGINT AS n_numeric, 6::BIGINT AS n_string, 0::BIGINT AS n_boolean, 0::BIGINT AS n_other
FROM loan_train
"""

DUPLICATE_ROWS_SQL = """
SELECT count(*)::BIGINT AS n_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_train)))::BIGINT AS n_duplicates
FROM loan_train
"""

CATEGORICAL_SUMMARY_SQL = _LOAN_TRAIN_CLEAN + """,
s AS (SELECT f.* FROM f JOIN names USING ("column") WHERE names.t = 'VARCHAR'),
l AS (SELECT "column", count(*) AS n_levels FROM s GROUP BY "column")
SELECT s."column", l.n_levels::BIGINT AS n_levels, s.v AS value, s.k::BIGINT AS freq
FROM s JOIN l USING ("column") WHERE l.n_levels <= 20
UNION ALL
SELECT "column", n_levels::BIGINT, NULL, NULL FROM l WHERE n_levels > 20
"""

_SEMANTIC = SEMANTIC_TYPES_SQL.replace("SELECT names.\"column\", coalesce(d.n_distinct, 0)::BIGINT AS n_distinct,", "SELECT names.\"column\", names.t, d.cnt, coalesce(d.n_distinct, 0)::BIGINT AS n_distinct,", 1)

TABLE_PROFILE_SQL = """
WITH st AS (""" + _SEMANTIC + """)
SELECT (SELECT count(*) FROM loan_train)::BIGINT AS n, count(*)::BIGINT AS n_var,
       sum((SELECT count(*) FROM loan_train) - coalesce(cnt, 0))::BIGINT AS n_cells_missing,
       sum((SELECT count(*) FROM loan_train) - coalesce(cnt, 0)) / ((SELECT count(*) FROM loan_train) * count(*)) AS p_cells_missing,
       count(*) FILTER (WHERE coalesce(cnt, 0) < (SELECT count(*) FROM loan_train))::BIGINT AS n_vars_with_missing,
       count(*) FILTER (WHERE coalesce(cnt, 0) = 0)::BIGINT AS n_vars_all_missing,
       count(*) FILTER (WHERE semantic_type = 'Numeric')::BIGINT AS n_numeric,
       count(*) FILTER (WHERE semantic_type = 'Categorical')::BIGINT AS n_categorical,
       count(*) FILTER (WHERE semantic_type = 'Text')::BIGINT AS n_text,
       count(*) FILTER (WHERE semantic_type = 'Boolean')::BIGINT AS n_boolean
FROM st
"""

TOP_VALUE_SQL = """
WITH st AS (""" + _SEMANTIC + """),
""" + _LOAN_TRAIN_CLEAN.strip()[len("WITH "):] + """
SELECT f."column", arg_min(f.v, (-f.k, f.v)) AS top, max(f.k)::BIGINT AS freq
FROM f JOIN st USING ("column") WHERE st.semantic_type IN ('Categorical', 'Boolean') GROUP BY f."column"
"""

IMBALANCE_SQL = """
WITH st AS (""" + _SEMANTIC + """),
""" + _LOAN_TRAIN_CLEAN.strip()[len("WITH "):] + """,
e AS (SELECT "column", count(*) AS k, -sum(k * 1.0 / tot * log2(k * 1.0 / tot)) AS h
      FROM (SELECT *, sum(k) OVER (PARTITION BY "column") AS tot FROM f) GROUP BY "column")
SELECT st."column", coalesce(e.k, 0)::BIGINT AS n_classes,
       CASE WHEN e.k = 1 THEN 0.0 WHEN e.k > 1 THEN 1 - e.h / log2(e.k) END AS imbalance
FROM st LEFT JOIN e USING ("column") WHERE st.semantic_type IN ('Categorical', 'Boolean')
"""

INFER_PROBLEM_TYPE_SQL = """
WITH t AS (SELECT count(DISTINCT loan_paid_back) AS u, count(loan_paid_back) AS n FROM loan_train),
p AS (SELECT project, count(DISTINCT label) AS u, count(label) AS n FROM predictions
      WHERE split = 'oof' AND label IS NOT NULL AND NOT isnan(label) GROUP BY project)
SELECT 'loan_paid_back' AS target, 'loan-repayment-s5' AS project, n::BIGINT AS n, u::BIGINT AS n_distinct,
       CASE WHEN u <= 2 THEN 'binary' WHEN u <= 20 THEN 'multiclass' WHEN u / n < 0.05 AND u <= 50 THEN 'multiclass'
            ELSE 'regression' END AS problem_type FROM t
UNION ALL
SELECT 'label', project, n::BIGINT, u::BIGINT,
       CASE WHEN u <= 2 THEN 'binary' WHEN u / n < 0.05 AND u <= 50 THEN 'multiclass' ELSE 'regression' END FROM p
"""

TEXT_LENGTHS_SQL = """
WITH u AS (UNPIVOT (SELECT gender, marital_status, education_level, employment_status, loan_purpose, grade_subgrade
                    FROM loan_train) ON COLUMNS(*) INTO NAME "column" VALUE v
           UNION ALL
           UNPIVOT (SELECT project, kind, url, html, tree, body_text FROM comp_pages) ON COLUMNS(*) INTO NAME "column" VALUE v),
l AS (SELECT "column", length(v) AS length FROM u),
s AS (SELECT "column", min(length) AS mn, avg(length) AS mean, quantile_cont(length, 0.5) AS med, max(length) AS mx
      FROM l GROUP BY "column")
SELECT "column", length::BIGINT AS length, count(*)::BIGINT AS freq, any_value(mn)::BIGINT AS min_length,
       any_value(mean) AS mean_length, any_value(med)::DOUBLE AS median_length, any_value(mx)::BIGINT AS max_length
FROM l JOIN s USING ("column") GROUP BY "column", length
"""

TARGET_SUMMARY_SQL = """
WITH v AS (SELECT CASE WHEN loan_paid_back IS NULL THEN '<NA>' ELSE loan_paid_back::VARCHAR END AS value FROM loan_train),
c AS (SELECT value, count(*) AS count FROM v GROUP BY value),
fv AS (SELECT string_agg(t, ',' ORDER BY id, t) AS first_values
       FROM (SELECT id, loan_paid_back::VARCHAR AS t FROM loan_train WHERE loan_paid_back IS NOT NULL
             ORDER BY id, t LIMIT 5))
SELECT value, count::BIGINT AS count, count / sum(count) OVER () AS share, 'bigint' AS dtype,
       (SELECT count(DISTINCT loan_paid_back) FROM loan_train)::BIGINT AS n_unique,
       (SELECT first_values FROM fv) AS first_values
FROM c
"""

PROFILE_ALERTS_SQL = """
WITH card AS (""" + CARDINALITY_SQL + """),
sp AS (""" + SPECIAL_COUNTS_SQL + """),
j AS (SELECT card.*, sp.p_zeros FROM card LEFT JOIN sp USING ("column"))
SELECT "column", 'MISSING' AS alert, p_missing AS share FROM j WHERE p_missing > 0.01
UNION ALL SELECT "column", 'UNIQUE', 1.0 FROM j WHERE n_distinct = count AND count > 0
UNION ALL SELECT "column", 'ZEROS', p_zeros FROM j WHERE p_zeros > 0.01
"""

FIRST_VALUES_SQL = """
WITH c AS (SELECT * REPLACE (
    nullif(annual_income, 'NaN'::DOUBLE) AS annual_income,
    nullif(debt_to_income_ratio, 'NaN'::DOUBLE) AS debt_to_income_ratio,
    nullif(loan_amount, 'NaN'::DOUBLE) AS loan_amount,
    nullif(interest_rate, 'NaN'::DOUBLE) AS interest_rate) FROM loan_train),
o AS (SELECT row_number() OVER (ORDER BY id) AS pos, COLUMNS(*)::VARCHAR FROM c),
u AS (UNPIVOT o ON COLUMNS(* EXCLUDE (pos)) INTO NAME "column" VALUE v),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY pos) AS k FROM u)
SELECT "column", pos::BIGINT AS pos, CASE v WHEN 'inf' THEN 'Infinity' WHEN '-inf' THEN '-Infinity' ELSE v END AS value
FROM r WHERE k <= 5
"""

WORD_COUNTS_SQL = r"""
WITH u AS (UNPIVOT (SELECT gender, marital_status, education_level, employment_status, loan_purpose, grade_subgrade
                    FROM loan_train) ON COLUMNS(*) INTO NAME "column" VALUE v
           UNION ALL SELECT 'notes', notes FROM ledger WHERE notes IS NOT NULL),
w AS (SELECT "column", regexp_replace(unnest(regexp_split_to_array(lower(v), '[\s\x0B\x{85}\p{Z}]+')),
                                      '^\p{P}+|\p{P}+$', '', 'g') AS word FROM u)
SELECT "column", word, count(*)::BIGINT AS freq FROM w WHERE word <> '' GROUP BY ALL
"""

TRIM_VOCABULARY_SQL = """
WITH c AS (""" + WORD_COUNTS_SQL + """),
k AS (SELECT "column" FROM c GROUP BY "column" HAVING count(*) <= 50)
SELECT c.* FROM c JOIN k USING ("column")
"""

MONOTONICITY_SQL = _LOAN_TRAIN_CLEAN + """,
lt AS (SELECT replace("column", 'own_id', 'id') AS "column", x, lag(x) OVER (PARTITION BY "column" ORDER BY id) AS prev
       FROM (UNPIVOT (SELECT id, id::DOUBLE AS own_id, COLUMNS(* EXCLUDE (id, gender, marital_status, education_level, employment_status,
                                                     loan_purpose, grade_subgrade))::DOUBLE FROM c)
             ON COLUMNS(* EXCLUDE (id)) INTO NAME "column" VALUE x)),
pr AS (SELECT replace("column", 'own_row_id', 'row_id') AS "column", x, lag(x) OVER (PARTITION BY "column" ORDER BY scored_at, row_id, run_id) AS prev
       FROM (UNPIVOT (SELECT scored_at, row_id, run_id, row_id::DOUBLE AS own_row_id, fold::DOUBLE AS fold, nullif(label, 'NaN'::DOUBLE) AS label,
                             nullif(prediction, 'NaN'::DOUBLE) AS prediction FROM predictions)
             ON own_row_id, fold, label, prediction INTO NAME "column" VALUE x)),
a AS (SELECT "column", coalesce(bool_and(x >= prev), true) AS inc, coalesce(bool_and(x <= prev), true) AS dec,
             coalesce(bool_and(x > prev), true) AS sinc, coalesce(bool_and(x < prev), true) AS sdec
      FROM (SELECT * FROM lt UNION ALL SELECT * FROM pr) WHERE prev IS NOT NULL GROUP BY "column"),
mcols AS (SELECT * FROM (VALUES ('id'), ('row_id'), ('annual_income'), ('debt_to_income_ratio'), ('credit_score'),
                                ('loan_amount'), ('interest_rate'), ('loan_paid_back'), ('fold'), ('label'), ('prediction')) v("column"))
SELECT mcols."column", coalesce(inc, true) AS increasing, coalesce(dec, true) AS decreasing,
       coalesce(sinc, true) AS strictly_increasing, coalesce(sdec, true) AS strictly_decreasing,
       (CASE WHEN coalesce(sinc, true) THEN 2 WHEN coalesce(inc, true) THEN 1 WHEN coalesce(sdec, true) THEN -2
             WHEN coalesce(dec, true) THEN -1 ELSE 0 END)::BIGINT AS code
FROM mcols LEFT JOIN a USING ("column")
"""
