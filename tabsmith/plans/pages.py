"""Extraction queries over stored competition pages, model replies and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsmith.operators import extract as X
from tabsmith.sources.tables import load


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "comp_pages")


def split_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.split_page_records(_pages(spark, data_dir))


def parse_page_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.parse_page_scores(X.split_page_records(_pages(spark, data_dir)))


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.html_table_rows(_pages(spark, data_dir))


def tree_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.tree_rows(_pages(spark, data_dir))


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nodes of the pages' accessibility trees, numbered so that a subtree is a range."""
    return X.tree_nodes(_pages(spark, data_dir))


def tree_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.tree_entries(_pages(spark, data_dir))


def pick_page_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the record naming its project's latest ledger file."""
    return X.pick_page_record(_pages(spark, data_dir), load(spark, data_dir, "ledger"))


def evaluation_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.evaluation_section(_pages(spark, data_dir))


def extract_reply_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_json(load(spark, data_dir, "model_replies"))


def detect_task(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.detect_task(load(spark, data_dir, "competitions"))


def content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.content_fingerprint(_pages(spark, data_dir))


def run_detect_task(spark: SparkSession, data_dir: str, out_dir: str, explicit: DataFrame | None = None) -> DataFrame:
    """Write the task spec per project; values of an existing spec win over detected ones."""
    spec = X.apply_overrides(detect_task(spark, data_dir), explicit)
    spec.write.mode("overwrite").json(f"{out_dir}/task_spec")
    return spec


# Reference SQL (DuckDB) for task detection; the phrase lists are those of ``extract.METRIC_PHRASES``,
# ``MULTICLASS_PHRASES`` and ``BINARY_PHRASES``.
DETECT_TASK_SQL = r"""
WITH d AS (SELECT project, lower(regexp_replace(description, '\s+', ' ', 'g')) AS t FROM competitions),
m(metric, phrase, i) AS (VALUES
    ('roc_auc', 'auc', 0), ('roc_auc', 'roc', 0), ('roc_auc', 'area under curve', 0),
    ('root_mean_squared_error', 'rmse', 1), ('root_mean_squared_error', 'root mean squared error', 1),
    ('mean_absolute_error', 'mae', 2), ('mean_absolute_error', 'mean absolute error', 2),
    ('accuracy', 'accuracy', 3), ('log_loss', 'log loss', 4), ('log_loss', 'logarithmic loss', 4),
    ('f1', 'f1 score', 5), ('f1', 'f1', 5), ('precision', 'precision', 6), ('recall', 'recall', 7)),
hits AS (SELECT project, metric, i, length(regexp_extract(t, '^(.*?)\b' || phrase || '\b', 1)) AS pos
         FROM d, m WHERE regexp_matches(t, '\b' || phrase || '\b')),
best AS (SELECT project, arg_min(metric, (pos, i)) AS metric FROM hits GROUP BY project),
ty AS (SELECT project,
              CASE WHEN regexp_matches(t, '\b(multiclass|multi-class|3 or more categories)\b') THEN 'multiclass'
                   WHEN regexp_matches(t, '\bprobabilit|\b(0 or 1|true or false|binary|positive class)\b') THEN 'binary'
                   ELSE 'regression' END AS problem_type FROM d),
r AS (SELECT ty.project, ty.problem_type,
             coalesce(best.metric, CASE ty.problem_type WHEN 'binary' THEN 'roc_auc' WHEN 'multiclass' THEN 'accuracy'
                                                       ELSE 'mean_absolute_error' END) AS metric
      FROM ty LEFT JOIN best USING (project))
SELECT project, problem_type, metric, metric IN ('roc_auc', 'log_loss') AS needs_probability,
       NOT (contains(metric, 'error') OR contains(metric, 'loss')) AS higher_is_better
FROM r
"""


# Reference SQL (DuckDB): records cut at each submission file name, trimmed of Unicode white space.
SPLIT_PAGE_RECORDS_SQL = r"""
WITH p AS (SELECT page_id, regexp_extract_all(body_text, '(?i)submission-[0-9]+\.csv') AS markers,
                  regexp_split_to_array(body_text, '(?i)submission-[0-9]+\.csv') AS pieces FROM comp_pages),
r AS (SELECT page_id, k, markers[k] || pieces[k + 1] AS record
      FROM (SELECT *, unnest(range(1, len(markers) + 1)) AS k FROM p))
SELECT page_id, k::BIGINT AS pos, regexp_replace(record, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS record
FROM r WHERE k <= 10
"""

PARSE_PAGE_SCORES_SQL = r"""
WITH s AS (""" + SPLIT_PAGE_RECORDS_SQL + r"""),
v AS (SELECT page_id, pos,
             nullif(regexp_extract(record, '(?i)public[\s:]*(?:score[\s:]*)?(-?[0-9]+(?:\.[0-9]+)?)', 1), '')::DOUBLE AS pub,
             nullif(regexp_extract(record, '(?i)private[\s:]*(?:score[\s:]*)?(-?[0-9]+(?:\.[0-9]+)?)', 1), '')::DOUBLE AS priv,
             nullif(regexp_extract(record, '(?i)local[\s:]*(-?[0-9]+(?:\.[0-9]+)?)', 1), '')::DOUBLE AS loc,
             regexp_extract_all(record, '-?[0-9]+\.[0-9]+')[-1]::DOUBLE AS last_dec,
             regexp_extract_all(record, '-?[0-9]+')[-1]::DOUBLE AS last_int
      FROM s)
SELECT page_id, pos, coalesce(pub, last_dec, CASE WHEN priv IS NULL THEN last_int END) AS public_score,
       priv AS private_score, loc AS local_score,
       CASE WHEN pub IS NOT NULL THEN 'label' WHEN last_dec IS NOT NULL THEN 'last_decimal'
            WHEN priv IS NULL AND last_int IS NOT NULL THEN 'last_integer' END AS score_source
FROM v
"""


# Reference SQL (DuckDB): the leftmost two-level object of each reply after removing a surrounding fence.
EXTRACT_REPLY_JSON_SQL = r"""WITH r AS (SELECT reply_id, response AS t,
                  regexp_matches(response, '^\s*```(json)?') AND regexp_matches(response, '```\s*$') AS fenced FROM model_replies),
b AS (SELECT reply_id, CASE WHEN fenced THEN regexp_replace(regexp_replace(t, '^\s*```(json)?', ''), '```\s*$', '') ELSE t END AS body FROM r),
m AS (SELECT reply_id, regexp_extract(body, '\{(?:[^{}]|\{[^{}]*\})*\}') AS m FROM b),
v AS (SELECT reply_id, CASE WHEN m <> '' AND json_valid(m) THEN m END AS object FROM m)
SELECT reply_id, object,
       CASE WHEN json_type(object, '$.problem_type') = 'VARCHAR' THEN json_extract_string(object, '$.problem_type') END AS problem_type,
       CASE WHEN json_type(object, '$.metric') = 'VARCHAR' THEN json_extract_string(object, '$.metric') END AS metric
FROM v
"""
