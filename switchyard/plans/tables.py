"""Datasets of the telecom pipeline, their raw schemas and table names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.sources.readers import Source

# Raw landing schemas: every column is text as delivered, except the rating
# and the increment batch number.
RAW_SCHEMAS = {
    "customers": "customer_id string, full_name string, customer_email string, customer_phone string, "
                 "dob string, system_status string, connection_type string, value_segment string",
    "billing": "billing_id string, customer_id string, billing_date string, due_date string, "
               "payment_date string, bill_amount string",
    "billing_increments": "batch int, billing_id string, customer_id string, billing_date string, "
                          "due_date string, payment_date string, bill_amount string",
    "ratings": "customer_id string, rating int, feedback string",
    "devices": "customer_id string, imei_tac string, brand_name string, model_name string, "
               "os_name string, os_vendor string",
    "plans": "tier string, voice_service string, mobile_data string, message string, "
             "spam_detection string, fraud_prevention string, ott string, emergency string",
    "calls": "caller_number string, receiver_number string, start_time string, end_time string, "
             "suspected_reason string, location string",
    "churn_events": "customer_id string, event_date string, event_type string",
}

# The datasets every landing folder holds; departures are kept apart.
LANDING_DATASETS = tuple(name for name in RAW_SCHEMAS if name != "churn_events")
BATCH_DATASETS = ("billing", "customers", "ratings", "devices", "plans")

# Published table names per layer.
BRONZE_TABLES = {
    "billing": "billingp_raw",
    "customers": "customer_info_raw",
    "ratings": "customer_rating_raw",
    "plans": "plans_raw",
    "devices": "device_information_raw",
}
SILVER_TABLES = {
    "billing": "billingp_silver",
    "customers": "customer_info_silver",
    "ratings": "customer_rating_silver",
    "plans": "plans_silver",
    "devices": "device_information_silver",
}
STREAM_TABLE = "customer_stream_raw"
# Raw copies of all landing datasets, loaded by column name.
LANDING_TABLES = BRONZE_TABLES | {"billing_increments": "billing_increments_raw", "calls": "calls_raw"}

# The catalog database holding the layer tables.
DATABASE = "telecom"


def qualified(table: str, database: str = DATABASE) -> str:
    return f"{database}.{table}"


def parquet_landing(data_dir: str, names=LANDING_DATASETS) -> dict[str, Source]:
    """Sources for a landing folder holding one ``<dataset>.parquet`` per dataset."""
    base = data_dir.rstrip("/")
    return {name: Source(f"{base}/{name}.parquet", "parquet") for name in names}


def production_landing(base: str) -> dict[str, Source]:
    """Sources for the landing layout of the production feeds, one folder per dataset.

    Billing, customers and ratings are multi-line CSV, plans CSV, devices JSON
    Lines, billing increments CSV files of one batch each (in name order) and
    calls Parquet.  Columns are found by header name, in any order and case.
    """
    base = base.rstrip("/")

    def source(name: str, format: str, **how) -> Source:
        return Source(f"{base}/{name}", format, columns=RAW_SCHEMAS[name], **how)

    return {
        "billing": source("billing", "csv", multiline=True),
        "billing_increments": source("billing_increments", "csv_batches"),
        "customers": source("customers", "csv", multiline=True),
        "ratings": source("ratings", "csv", multiline=True),
        "plans": source("plans", "csv"),
        "devices": source("devices", "json", options={"primitivesAsString": "true"}),
        "calls": Source(f"{base}/calls/*.parquet"),
    }


def read_raw(spark: SparkSession, data_dir: str, names=LANDING_DATASETS) -> dict[str, DataFrame]:
    """The raw datasets of a Parquet landing folder, by dataset name."""
    return {name: src.read(spark) for name, src in parquet_landing(data_dir, names).items()}
