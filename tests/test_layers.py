"""Landing, bronze and batch-cleaning layers on small files the tests write."""

import datetime as dt
import os
import tempfile

import pytest
from switchyard.plans import bronze
from switchyard.sources.readers import Source


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture
def landing():
    # Made-up landing extracts with mixed-case headers, padding, a quoted
    # line break, an empty value and a phone with a leading zero.
    base = tempfile.mkdtemp(prefix="landing-")
    write(f"{base}/customers/part.csv",
          'Customer Id,Full Name,Customer Email,Customer Phone,Dob,System Status,Connection Type,Value Segment\n'
          'C1,  Ann Lee  ,ann@mail.example,0201555000,1980-01-02,Active,Prepaid,Gold\n'
          'C1,  Ann Lee  ,ann@mail.example,0201555000,1980-01-02,Active,Prepaid,Gold\n'
          'C2,"Bo\nSmith",,   ,1990-13-01,Suspended,Postpaid,\n')
    write(f"{base}/billing/part.csv",
          'Billing Id,Customer Id,Billing Date,Due Date,Payment Date,Bill Amount\n'
          'B1,C1,2024-01-01,2024-01-31,,12.50\n,C2,2024-01-02,2024-02-01,2024-01-05,?\n')
    write(f"{base}/ratings/part.csv", 'Customer Id,Rating,Feedback\nC1,5,"good,\nthanks"\n,1,\n')
    write(f"{base}/plans/part.csv",
          'Tier,Voice_Service,Mobile_Data,Message,Spam_Detection,Fraud_Prevention,OTT,Emergency\n'
          'Gold,Yes,Yes,Yes,No,No,,Yes\n,Yes,No,Yes,No,No,No,Yes\n')
    write(f"{base}/devices/part.json",
          '{"Customer Id": "C1", "Imei Tac": "35000001", "Brand Name": "Acme", "Model Name": "A1", '
          '"Os Name": "LG OS", "Os Vendor": "V"}\n{"Customer Id": null, "Brand Name": "Zed"}\n')
    return {
        "billing": Source(f"{base}/billing", "csv", multiline=True),
        "customers": Source(f"{base}/customers", "csv", multiline=True),
        "ratings": Source(f"{base}/ratings", "csv", multiline=True),
        "plans": Source(f"{base}/plans", "csv"),
        "devices": Source(f"{base}/devices", "json"),
    }, base


def test_landing_harmonize_round_trip(spark, landing):
    sources, base = landing
    out = bronze.landing_harmonize(spark, sources, f"{base}/harmonized")
    assert out.columns == ["customer_id", "full_name", "customer_email", "customer_phone", "dob",
                           "system_status", "connection_type", "value_segment"]
    rows = sorted((tuple(r) for r in out.collect()), key=repr)
    assert rows == sorted([
        ("C1", "Ann Lee", "ann@mail.example", "0201555000", "1980-01-02", "Active", "Prepaid", "Gold"),
        ("C1", "Ann Lee", "ann@mail.example", "0201555000", "1980-01-02", "Active", "Prepaid", "Gold"),
        ("C2", "Bo\nSmith", None, None, "1990-13-01", "Suspended", "Postpaid", None)], key=repr)
    plans = spark.read.option("header", True).csv(f"{base}/harmonized/plans")
    assert "ott" in plans.columns and plans.count() == 2


def test_bronze_load_keeps_rows_and_normalises_names(spark, landing):
    sources, _ = landing
    counts = {r.table_name: r.row_count for r in bronze.bronze_load(spark, sources, "bronze_test").collect()}
    assert counts == {"billingp_raw": 2, "customer_info_raw": 3, "customer_rating_raw": 2, "plans_raw": 2,
                      "device_information_raw": 2}
    assert set(spark.table("bronze_test.device_information_raw").columns) == {
        "customer_id", "imei_tac", "brand_name", "model_name", "os_name", "os_vendor"}
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES bronze_test.billingp_raw").collect()}
    assert props["quality"] == "bronze"


def test_harmonised_values_keep_tabs_and_line_breaks(spark):
    base = tempfile.mkdtemp(prefix="tabs-")
    write(f"{base}/customers/part.csv", 'Customer Id,Full Name\n" C1 ","\tAnn\n"\nC2,\n')
    sources = {"customers": Source(f"{base}/customers", "csv", multiline=True)}
    out = bronze.landing_harmonize(spark, sources, f"{base}/out", rewrite=("customers",))
    assert sorted(map(tuple, out.collect())) == [("C1", "\tAnn\n"), ("C2", None)]
