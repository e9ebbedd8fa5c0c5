"""Shared loading steps of the jobs: raw tables with row positions, the
standardised view, and the full cleaning pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators.clean import CleaningResult, clean_table, standardize_text
from tablelens.sources.tables import read_table

SALES = "sales_txn"
ADMISSIONS = "admissions"
EMPLOYEES = "employees"
LEDGER = "ledger_entries"
ACCOUNTS = "accounts"
UPLOADS = "upload_files"
RUNS = "audit_runs"
FINDINGS = "run_findings"
SUMMARIES = "run_summaries"
USERS = "app_users"

BUSINESS_TABLES = (SALES, ADMISSIONS, EMPLOYEES, LEDGER, ACCOUNTS)

SALES_MEASURES = ("units_sold", "unit_price", "discount_pct", "customer_rating")
CLINICAL_MEASURES = ("age", "systolic_bp", "cholesterol", "glucose", "bmi", "stay_days")
ACCOUNT_MEASURES = ("current_balance", "credit_score", "annual_income", "loan_amount",
                    "interest_rate", "statement_cycle_days")
EMPLOYEE_MEASURES = ("salary", "bonus", "performance_score", "years_experience", "overtime_hours",
                     "leaves_taken")

DOMAIN_OF = {
    SALES: "Sales & Retail",
    ADMISSIONS: "Healthcare",
    EMPLOYEES: "Human Resources (HR)",
    LEDGER: "Finance & Banking",
    ACCOUNTS: "Finance & Banking",
}


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as stored, with its row position ``_row``."""
    return read_table(spark, root, name)


def standardized(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Text trimmed and missing tokens null; NaN null."""
    return standardize_text(raw(spark, root, name), nan_as_null=True)


def cleaned(spark: SparkSession, root: str, name: str, **switches) -> CleaningResult:
    """The full cleaning pass of a table."""
    return clean_table(raw(spark, root, name), **switches)


# Column names and kinds of the business tables, for the reference SQL
# (s text, b whole number, d floating, t timestamp, D date).
SALES_COLUMNS = [("txn_id", "s"), ("txn_date", "s"), ("region", "s"), ("category", "s"), ("sku", "s"),
                 ("store_code", "s"), ("customer_code", "s"), ("channel", "s"), ("units_sold", "b"),
                 ("unit_price", "d"), ("discount_pct", "d"), ("sales_amount", "s"), ("customer_rating", "d"),
                 ("notes", "s"), ("loaded_at", "t")]
ADMISSIONS_COLUMNS = [("admission_id", "b"), ("patient_id", "s"), ("admission_date", "s"), ("discharge_at", "t"),
                      ("department", "s"), ("diagnosis", "s"), ("doctor", "s"), ("ward", "s"), ("gender", "s"),
                      ("age", "b"), ("systolic_bp", "b"), ("cholesterol", "d"), ("glucose", "d"), ("bmi", "d"),
                      ("treatment_cost", "s"), ("stay_days", "b"), ("discharged", "s"), ("recorded_at", "t")]
EMPLOYEES_COLUMNS = [("emp_id", "s"), ("full_name", "s"), ("join_date", "t"), ("department", "s"),
                     ("job_title", "s"), ("level", "s"), ("location", "s"), ("education", "s"), ("gender", "s"),
                     ("salary", "b"), ("bonus", "d"), ("performance_score", "d"), ("years_experience", "b"),
                     ("overtime_hours", "d"), ("leaves_taken", "b"), ("attrition_risk", "s"), ("manager_id", "s"),
                     ("updated_at", "t")]
LEDGER_COLUMNS = [("entry_id", "b"), ("account_no", "s"), ("posted_at", "t"), ("value_date", "D"),
                  ("txn_type", "s"), ("amount", "d"), ("currency", "s"), ("status", "s"), ("branch", "s"),
                  ("channel", "s"), ("description", "s"), ("loaded_at", "t")]
ACCOUNTS_COLUMNS = [("account_no", "s"), ("holder_name", "s"), ("segment", "s"), ("risk_level", "s"),
                    ("branch", "s"), ("opened_at", "t"), ("current_balance", "d"), ("credit_score", "b"),
                    ("annual_income", "d"), ("loan_amount", "d"), ("interest_rate", "d"),
                    ("statement_cycle_days", "b"), ("account_status", "s"), ("updated_at", "t")]
