"""Runnable jobs over a landing folder of Parquet datasets.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<dataset>.parquet`` per raw dataset (customers, billing,
billing_increments, ratings, devices, plans, calls), builds the layers it
needs lazily, performs the job's writes (gold, ad-hoc and layer tables go to
the ``telecom`` and ``ad_hoc`` databases of the session catalog; merges to a
fresh run folder under the cluster's checkpoint folder, streams to one that
the next run over the same landing folder resumes) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import cleaning as C
from switchyard.plans import (accounts, adhoc, billing_history, bronze, call_patterns, churn, departures, duplicates, feedback, fraud, incremental,
                              privacy, profiles, refresh, reports, revenue, silver, subscribers)
from switchyard.plans.tables import BATCH_DATASETS, STREAM_TABLE, parquet_landing, qualified, read_raw
from switchyard.session import new_run_dir, resumable_dir
from switchyard.sources.sinks import ctas_if_absent, ensure_database, is_saved, point_table, read_table, set_table_metadata, table_publish
from switchyard.streaming import calls as streams



def _raw(spark, data_dir, *names):
    return read_raw(spark, data_dir, names)


def _silver(spark, data_dir, *names):
    return silver.silver_frames(_raw(spark, data_dir, *names))


def _publish(df: DataFrame, table: str, comment: str) -> DataFrame:
    """Publish ``df`` as a gold table and return the published rows."""
    return df.sparkSession.table(table_publish(df, qualified(table), comment, "gold"))


def _gold(df: DataFrame, report: str, comment: str) -> DataFrame:
    return _publish(df, reports.GOLD_TABLES[report], comment)


# ---- silver layer -------------------------------------------------------

def _silver_job(spark, data_dir, name):
    # The published table is partitioned (an empty partition value reads back
    # as NULL), so the job returns the cleaned rows as built.
    raw = _raw(spark, data_dir, name)
    silver.publish_silver(raw, names=(name,))
    return silver.BUILDERS[name](raw[name])


def silver_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw billing and publish ``telecom.billingp_silver``."""
    return _silver_job(spark, data_dir, "billing")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw customers and publish ``telecom.customer_info_silver``."""
    return _silver_job(spark, data_dir, "customers")


def silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw ratings and publish ``telecom.customer_rating_silver``."""
    return _silver_job(spark, data_dir, "ratings")


def silver_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw plans and publish ``telecom.plans_silver``."""
    return _silver_job(spark, data_dir, "plans")


def silver_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw devices and publish ``telecom.device_information_silver``."""
    return _silver_job(spark, data_dir, "devices")


def constraint_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five silver tables and report, per constraint, the raw rows
    each write kept and dropped (counted by the writes themselves)."""
    raw = _raw(spark, data_dir, "billing", "customers", "ratings", "devices", "plans")
    return silver.publish_silver(raw).constraints


# ---- gold reports -------------------------------------------------------

def monthly_billing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly billing totals (``telecom.monthly_billing_totals``), sorted by month."""
    s = _silver(spark, data_dir, "billing")
    out = _gold(reports.monthly_billing_totals(s["billing"]), "monthly_billing_totals",
                "Revenue of each calendar month")
    return out.orderBy(F.asc_nulls_first("billing_year"), F.asc_nulls_first("billing_month"))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lifetime value per customer record over its bills."""
    s = _silver(spark, data_dir, "customers", "billing")
    return _gold(reports.customer_lifetime_value(s["customers"], s["billing"]),
                 "customer_lifetime_value", "What each subscriber record has brought in so far")


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the churn model inputs (``telecom.churn_prediction``)."""
    s = _silver(spark, data_dir, "customers", "ratings", "billing", "devices")
    return _gold(reports.churn_features(s["customers"], s["ratings"], s["billing"], s["devices"]),
                 "churn_features", "Churn model inputs")


def customer_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the satisfaction inputs per customer record."""
    s = _silver(spark, data_dir, "customers", "ratings", "billing", "plans", "devices")
    return _gold(reports.customer_satisfaction(s["customers"], s["ratings"], s["billing"],
                                               s["plans"], s["devices"]),
                 "customer_satisfaction", "Customer satisfaction inputs")


def brand_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish distinct customers, devices, bills and payment dates per device brand."""
    s = _silver(spark, data_dir, "devices", "billing")
    return _gold(reports.brand_preference(s["devices"], s["billing"]), "brand_preference",
                 "Owners, devices and bills behind each handset brand")


def approx_brand_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand preference with HyperLogLog estimates, for very large histories."""
    s = _silver(spark, data_dir, "devices", "billing")
    return reports.approx_brand_preference(s["devices"], s["billing"])


def customer_device_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the amount billed per customer record, device OS and brand."""
    s = _silver(spark, data_dir, "customers", "billing", "devices")
    return _gold(reports.customer_device_spend(s["customers"], s["billing"], s["devices"]),
                 "customer_device_spend", "Amount billed per customer, OS and brand")


def tier_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average rating and total billed per tier."""
    s = _silver(spark, data_dir, "customers", "ratings", "billing")
    return _gold(reports.tier_ratings(s["customers"], s["ratings"], s["billing"]), "tier_ratings",
                 "Mean rating and billed total per service tier")


def billing_payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills, payments, days to pay and late and unpaid shares per billing month."""
    return reports.billing_payment_delay(_silver(spark, data_dir, "billing")["billing"])


def device_model_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners and suspended owners per device brand and model."""
    s = _silver(spark, data_dir, "devices", "customers")
    return reports.device_model_churn(s["devices"], s["customers"])


def bill_amount_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate bill-amount percentiles per billing month."""
    return reports.bill_amount_quantiles_by_month(_silver(spark, data_dir, "billing")["billing"])


# ---- ad-hoc SQL reports -------------------------------------------------

def _bound(spark, data_dir):
    s = _silver(spark, data_dir, "customers", "devices", "billing", "ratings", "plans")
    adhoc.bind_silver_views(s)
    return s


def _saved_once(result: DataFrame, report: str) -> DataFrame:
    """Save ``result`` unless the report was saved before; returns its rows, computed once."""
    table = adhoc.ADHOC_TABLES[report]
    before = is_saved(result.sparkSession, table)
    saved = ctas_if_absent(result, table)
    return result if before else saved


def multi_device_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the silver views and save ``ad_hoc.customers_with_multiple_devices``
    once; returns the statement's result."""
    _bound(spark, data_dir)
    return _saved_once(adhoc.multi_device_customers(spark), "multi_device_customers")


def billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the silver views and save ``ad_hoc.customer_billing_summary`` once;
    returns the statement's result."""
    _bound(spark, data_dir)
    return _saved_once(adhoc.billing_summary(spark), "billing_summary")


def brand_os_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device counts per brand on five named operating systems."""
    _bound(spark, data_dir)
    return adhoc.brand_os_pivot(spark)


def billing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running average and previous amount of each customer's bills."""
    return adhoc.billing_trend(_silver(spark, data_dir, "billing")["billing"])


def bill_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills over three times the customer's mean of earlier bills."""
    return adhoc.bill_amount_anomalies(_silver(spark, data_dir, "billing")["billing"])


def frequent_billers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more bills than the average billed customer."""
    _bound(spark, data_dir)
    return adhoc.frequent_billers(spark)


def adhoc_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five ad-hoc reports; returns ``(report, row_count)``."""
    results = adhoc.run_adhoc_reports(spark, _bound(spark, data_dir))
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
             for name, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- fraud calls (batch) ------------------------------------------------

def _calls(spark, data_dir):
    return _raw(spark, data_dir, "calls")["calls"]


def fraud_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _silver(spark, data_dir, "customers")
    df = fraud.fraud_customer_match(_calls(spark, data_dir), s["customers"])
    return _publish(df, fraud.FRAUD_TABLES["fraud_customer_match"], "Fraud calls matched to subscribers")


def call_duration_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean call duration per detection reason."""
    return _publish(fraud.call_duration_by_reason(_calls(spark, data_dir)),
                    fraud.FRAUD_TABLES["call_duration_by_reason"], "Mean length of suspected-fraud calls per detection reason")


def fraud_calls_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fraud call count per network location."""
    return _publish(fraud.fraud_calls_by_location(_calls(spark, data_dir)),
                    fraud.FRAUD_TABLES["fraud_calls_by_location"], "Fraud calls by location")


def customer_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls placed and received and distinct reasons per subscriber id."""
    s = _silver(spark, data_dir, "customers")
    return fraud.customer_fraud_exposure(_calls(spark, data_dir), s["customers"])


def fraud_reason_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched fraud calls per value segment and detection reason."""
    s = _silver(spark, data_dir, "customers")
    return fraud.fraud_reason_by_segment(_calls(spark, data_dir), s["customers"])


def top_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 busiest calling numbers with their reach and reasons."""
    return fraud.top_callers(_calls(spark, data_dir))


def approx_distinct_callers_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct calling numbers per location."""
    return fraud.approx_distinct_callers_by_location(_calls(spark, data_dir))


def call_duration_quantiles_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate call-duration percentiles per detection reason."""
    return fraud.call_duration_quantiles_by_reason(_calls(spark, data_dir))


def call_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call rings: numbers connected through calls, with ring sizes."""
    return fraud.call_graph_components(_calls(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids linked through shared emails or phones."""
    return accounts.linked_customer_accounts(_silver(spark, data_dir, "customers")["customers"])


def caller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each number's calls grouped into sessions of calls at most 30 minutes apart."""
    return call_patterns.caller_sessions(_calls(spark, data_dir))


def simultaneous_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers with several calls in progress at once, and from different locations."""
    return call_patterns.simultaneous_calls(_calls(spark, data_dir))


def fraud_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hours in which a location had far more fraud calls than in the week before."""
    return _publish(call_patterns.fraud_spike_alerts(fraud_calls_hourly_by_location(spark, data_dir)), "fraud_spike_alerts",
                    "Hours with unusually many suspected-fraud calls at a location")


def subscriber_phone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish who holds each phone number, however typed, and its calls."""
    raw = _raw(spark, data_dir, "customers", "calls")
    return _publish(subscribers.subscriber_phone_directory(raw["customers"], raw["calls"]), "subscriber_phone_directory",
                    "Holders and calls of each subscriber phone number")


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one profile per subscriber with true totals from every table."""
    raw = _raw(spark, data_dir, "calls", "churn_events")
    s = _silver(spark, data_dir, "customers", "billing", "ratings", "devices")
    return _publish(subscribers.customer_360(s, raw["calls"], raw["churn_events"]), "customer_360", "Subscriber profiles")


def duplicate_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of subscriber ids with one birth date and nearly the same name."""
    return duplicates.duplicate_subscribers(_silver(spark, data_dir, "customers")["customers"])


def feedback_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and two-word phrases of the feedback, with the ratings given alongside."""
    return feedback.feedback_terms(_silver(spark, data_dir, "ratings")["ratings"])


def departed_subscriber_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw tables anew without the personal data of subscribers who left long ago; what was removed, per table."""
    raw = _raw(spark, data_dir, *privacy.PERSONAL, *privacy.ACCOUNTING, "calls")
    return privacy.purge_departed(raw, new_run_dir(spark, "departed_subscriber_purge"))


# ---- data-quality review ------------------------------------------------

def _review_raw(spark, data_dir):
    return _raw(spark, data_dir, "billing", "customers", "ratings", "devices", "plans")


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts for every column of the five raw datasets."""
    return profiles.profile_nulls(_review_raw(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated-value counts of the checked key columns."""
    return profiles.profile_duplicates(_raw(spark, data_dir, "billing", "customers"))


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the reviewed categorical and text columns."""
    return profiles.profile_distinct(_raw(spark, data_dir, "customers", "ratings", "devices"))


def profile_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded-value counts of the reviewed text columns."""
    return profiles.profile_whitespace(_raw(spark, data_dir, "customers", "ratings"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows whose id or email repeats."""
    return profiles.duplicate_customers(_raw(spark, data_dir, "customers"))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer phone values by length."""
    return profiles.phone_length_histogram(_raw(spark, data_dir, "customers"))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema and row count of the five raw datasets."""
    return profiles.table_overview(_review_raw(spark, data_dir))


def data_quality_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole data-quality review as one long table."""
    return profiles.data_quality_review(_review_raw(spark, data_dir))


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer text with surrounding spaces removed."""
    return profiles.trim_customer_text(_raw(spark, data_dir, "customers"))


def validate_phone_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer phones masked unless they hold exactly ten digits."""
    customers = _raw(spark, data_dir, "customers")["customers"]
    return C.validate_phone_digits(customers, "customer_phone").select("customer_id", "customer_phone")


def strings_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw billing with amounts as numbers, unreadable ones 0.0."""
    return C.strings_to_number(_raw(spark, data_dir, "billing")["billing"], ["bill_amount"], fill=0.0)


# ---- incremental billing ------------------------------------------------

def _billing_and_increments(spark, data_dir):
    raw = _raw(spark, data_dir, "billing", "billing_increments")
    return raw["billing"], raw["billing_increments"]


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge increment batch 1 into the typed base billing; the result is
    written to a new folder and returned from there."""
    base, increments = _billing_and_increments(spark, data_dir)
    batch = increments.filter(F.col("batch") == 1).drop("batch")
    return incremental.write_snapshot(incremental.upsert_increment(base, batch),
                                      new_run_dir(spark, "upsert") + "/billing")


def upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the base billing, then increment batches 1, 2, 3 in one pass."""
    base, increments = _billing_and_increments(spark, data_dir)
    return incremental.write_snapshot(incremental.upsert_batches(base, increments),
                                      new_run_dir(spark, "upsert_batches") + "/billing")


def billing_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the increments and then the base into ``merge_db.billing_merge``,
    count it (table property ``merged_rows``) and export it as CSV; returns the merged table."""
    base, increments = _billing_and_increments(spark, data_dir)
    run = new_run_dir(spark, "billing_consolidate")
    merged, count = incremental.consolidate_billing(spark, base, increments, f"{run}/billing_merge",
                                                     f"{run}/billing_export")
    set_table_metadata(spark, incremental.MERGE_TABLE, properties={"merged_rows": str(count)})
    return merged


def billing_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every bill in every correction batch changed."""
    return billing_history.billing_change_log(*_billing_and_increments(spark, data_dir))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money owed per customer at the end of 2024, by days overdue, after all corrections."""
    return billing_history.receivables_aging(upsert_batches(spark, data_dir))


def billing_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers by the month of their first bill, and how many are billed again in each later month."""
    return billing_history.billing_retention_cohorts(_silver(spark, data_dir, "billing")["billing"])


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bills, customers and monthly revenue together and reconcile the published tables."""
    revenue.publish_revenue(**_raw(spark, data_dir, "billing", "customers"))
    return revenue.revenue_reconciliation(**revenue.released_revenue(spark))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each correction batch, publish the monthly revenue again and show what it restated."""
    return revenue.revenue_restatement(*_billing_and_increments(spark, data_dir), new_run_dir(spark, "revenue_restatement"))


# ---- landing, bronze and batch cleaning ---------------------------------

def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five raw datasets as bronze tables; ``(table_name, row_count)``."""
    return bronze.bronze_load(spark, parquet_landing(data_dir, BATCH_DATASETS))


def batch_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the five datasets Parquet to Parquet; per-name write status."""
    raw = _raw(spark, data_dir, *BATCH_DATASETS)
    return refresh.batch_clean_job(raw, new_run_dir(spark, "batch_clean_job"))


# ---- streams --------------------------------------------------------------

CALL_FILES = "calls*.parquet"
PHONE_INDEX_TABLE = "customer_phone_index"
CHURN_MODEL_TABLE = "churn_model"


def _streamed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Point ``table`` at the output a stream keeps in ``path`` and read it."""
    out = spark.read.parquet(path)
    ensure_database(spark, qualified(table))
    point_table(spark, qualified(table), path, out.schema)
    return out


def call_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the call files that arrived in ``data_dir`` since the last run to
    the raw call table, ``telecom.customer_stream_raw``."""
    state = resumable_dir(spark, "call_stream_ingest", data_dir)
    streams.ingest_calls(spark, data_dir, f"{state}/{STREAM_TABLE}", f"{state}/_checkpoint", glob=CALL_FILES)
    return _streamed(spark, f"{state}/{STREAM_TABLE}", STREAM_TABLE)


def fraud_customer_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the calls that arrived since the last run to the silver customers, appending the pairs."""
    state = resumable_dir(spark, "fraud_customer_match_stream", data_dir)
    customers = streams.publish_phone_index(_silver(spark, data_dir, "customers")["customers"],
                                            qualified(PHONE_INDEX_TABLE))
    feed = streams.call_stream(spark, data_dir, CALL_FILES)
    streams.append_stream(streams.match_stream(feed, customers), f"{state}/pairs", f"{state}/_checkpoint")
    return _streamed(spark, f"{state}/pairs", "fraud_customer_match_stream")


def _maintained(spark, data_dir, job, report):
    state = resumable_dir(spark, job, data_dir)
    feed = streams.call_stream(spark, data_dir, CALL_FILES)
    ensure_database(spark, qualified(job))
    streams.maintain_report(feed, report, f"{state}/versions", f"{state}/_checkpoint", qualified(job))
    return streams.latest_report(spark, f"{state}/versions")


def fraud_calls_by_location_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud calls per location, kept current from the call stream."""
    return _maintained(spark, data_dir, "fraud_calls_by_location_stream", fraud.fraud_calls_by_location)


def call_duration_by_reason_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean call duration per reason, kept current from the call stream."""
    return _maintained(spark, data_dir, "call_duration_by_reason_stream", fraud.call_duration_by_reason)


def fraud_calls_hourly_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud calls per location and UTC hour, kept current from the stream."""
    return _maintained(spark, data_dir, "fraud_calls_hourly_by_location",
                       fraud.fraud_calls_hourly_by_location)


def fraud_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest newly arrived calls and bring the three fraud tables up to date;
    ``(layer, table_name, row_count)``."""
    customers = _silver(spark, data_dir, "customers")["customers"]
    return refresh.refresh_fraud_stream(spark, data_dir, resumable_dir(spark, "fraud_stream_refresh", data_dir),
                                        customers, glob=CALL_FILES)


# ---- churn model ----------------------------------------------------------

def _churn_features(spark, data_dir):
    s = _silver(spark, data_dir, "customers", "ratings", "billing", "devices")
    return reports.churn_features(s["customers"], s["ratings"], s["billing"], s["devices"])


def _stored_churn_features(spark, data_dir):
    """The churn features, written once: each step of fitting reads them again."""
    path = new_run_dir(spark, "churn_features") + "/features"
    _churn_features(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def _train_and_register(spark, features):
    """Fit the churn model, save it and register its folder as the current one."""
    path = new_run_dir(spark, "churn_model") + "/model"
    churn.train_churn_model(features, path)
    table_publish(spark.createDataFrame([(path,)], "path string"), qualified(CHURN_MODEL_TABLE),
                  "Folder of the current churn model", "gold")
    # A freshly fitted model holds its training session and cannot be sent to tasks; the saved one can.
    return PipelineModel.load(path)


def churn_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn model on four fifths of the customers and save it;
    returns its fit on the others."""
    features = _stored_churn_features(spark, data_dir)
    held_out = F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0
    return churn.model_summary(_train_and_register(spark, features.filter(~held_out)), features.filter(held_out))


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a churn probability per customer (``telecom.churn_risk_scores``),
    scored with the saved model; without one, the model is trained first."""
    features = _stored_churn_features(spark, data_dir)
    if spark.catalog.tableExists(qualified(CHURN_MODEL_TABLE)):
        model = PipelineModel.load(read_table(spark, qualified(CHURN_MODEL_TABLE)).first().path)
    else:
        model = _train_and_register(spark, features)
    # A customer with several records or tiers counts with the highest risk among them.
    scores = (churn.score_customers(model, features).groupBy("customer_id")
              .agg(F.max("churn_probability").alias("churn_probability")))
    return _publish(scores, "churn_risk_scores", "Churn probability per customer")


def churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish what was known about each subscriber on five past dates, and who left soon after."""
    s = _silver(spark, data_dir, "customers", "billing")
    rows = departures.churn_training_set(s["customers"], s["billing"], _raw(spark, data_dir, "churn_events")["churn_events"])
    return _publish(rows, "churn_training_set", "Billing behaviour before past dates and departures after them")


def churn_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from all snapshots but the last who will leave, score the last one with the saved model and publish the scores.

    The area under the ROC curve on the last snapshot is kept in ``telecom.churn_outcome_quality``.
    """
    rows, last = churn_training_set(spark, data_dir), F.lit(departures.SNAPSHOTS[-1]).cast("date")
    model = departures.train_outcome_model(rows.filter(F.col("snapshot_date") < last), new_run_dir(spark, "churn_outcome_model") + "/model")
    scores = _publish(departures.score_outcomes(model, rows.filter(F.col("snapshot_date") == last)), "churn_outcome_scores",
                      "Chance of each subscriber to leave within 90 days of the last snapshot")
    _publish(churn.ranking_quality(scores.withColumn("label", F.col("churned").cast("double"))), "churn_outcome_quality",
             "How well the departure model ranks the last snapshot")
    return scores


# ---- whole refreshes ----------------------------------------------------

def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven gold tables from the silver frames."""
    s = _silver(spark, data_dir, *BATCH_DATASETS)
    return refresh.refresh_gold(spark, s)


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bronze, silver, gold and the fraud tables from the landing folder."""
    landing = parquet_landing(data_dir)
    return refresh.refresh_medallion(spark, landing, new_run_dir(spark, "medallion_refresh"))
