"""Declared schemas of the competition tables and a Parquet loader.

Tables live as ``<name>.parquet`` under a data folder given by the caller.
Reading with a declared schema keeps types stable across files and lets the
scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "competitions": "project string, title string, target_column string, id_column string, "
    "description string, deadline timestamp",
    "loan_train": "id bigint, annual_income double, debt_to_income_ratio double, credit_score bigint, "
    "loan_amount double, interest_rate double, gender string, marital_status string, "
    "education_level string, employment_status string, loan_purpose string, grade_subgrade string, "
    "loan_paid_back bigint",
    "loan_test": "id bigint, annual_income double, debt_to_income_ratio double, credit_score bigint, "
    "loan_amount double, interest_rate double, gender string, marital_status string, "
    "education_level string, employment_status string, loan_purpose string, grade_subgrade string",
    "loan_sample": "id bigint, loan_paid_back double",
    "pump_train": "id bigint, region string, pump_kind string, age_years bigint, depth_m double, salinity double, "
    "has_filter boolean, serviced boolean, shared boolean, remark string, condition string, flow_rate double",
    "pump_test": "id bigint, region string, pump_kind string, age_years bigint, depth_m double, salinity double, "
    "has_filter boolean, serviced boolean, shared boolean, remark string",
    "fold_plans": "plan string, row_no bigint, id bigint, fold bigint",
    "predictions": "run_id string, project string, model_name string, split string, fold bigint, "
    "row_id bigint, label double, prediction double, scored_at timestamp",
    "ledger": "project string, id bigint, timestamp string, filename string, model_name string, "
    "local_cv_score double, cv_std double, public_score double, private_score double, notes string, "
    "config string, experiment_id string, git_hash string, code_path string",
    "score_feed": "project string, pos bigint, fileName string, date string, status string, "
    "publicScore double, privateScore double",
    "board_rows": "snapshot_id string, project string, taken_at timestamp, Rank bigint, TeamName string, "
    "Score double, SubmissionCount bigint, TeamMemberUserNames string",
    "module_events": "event_id bigint, experiment_id string, project string, module string, action string, "
    "at timestamp, pid bigint, error string, submission_file string",
    "experiment_runs": "experiment_id string, project string, timestamp string, model_name string, "
    "code_path string, code_hash string, git struct<hash:string, hash_short:string, branch:string, "
    "commit_message:string, has_uncommitted_changes:boolean, uncommitted_files:array<string>>, "
    "config string, notes string",
    "comp_pages": "page_id bigint, project string, kind string, url string, fetched_at timestamp, "
    "html string, tree string, body_text string",
    "model_replies": "reply_id bigint, logged_at timestamp, log_type string, prompt string, "
    "response string, metadata string",
}

LEDGER_COLUMNS = [
    "project", "id", "timestamp", "filename", "model_name", "local_cv_score", "cv_std",
    "public_score", "private_score", "notes", "config", "experiment_id", "git_hash", "code_path",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table; with ``declared`` the known schema is imposed on the scan."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
