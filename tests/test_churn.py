"""The churn model learns a planted signal and scores every row."""

import random

from pyspark.ml import PipelineModel

from switchyard.plans import churn, jobs
from tests.helpers import data_dir

FEATURES = ("customer_id string, tier string, system_status string, avg_rating int, total_transactions bigint, "
            "total_devices_used bigint, days_active bigint, suspended_status_count bigint")


def planted(spark, n, seed):
    # Made-up feature rows: suspended customers have few bills and low ratings.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        suspended = rnd.random() < 0.3
        bills = rnd.randrange(0, 5) if suspended else rnd.randrange(8, 30)
        rating = rnd.choice([1, 2]) if suspended else rnd.choice([3, 4, 5, None])
        rows.append((f"C{seed}_{i}", rnd.choice(["Gold", "Silver", None]),
                     "Suspended" if suspended else "Active", rating, bills, rnd.randrange(0, 4),
                     bills, int(suspended)))
    return spark.createDataFrame(rows, FEATURES)


def test_held_out_auc_and_scores(spark, tmp_path):
    train, test = planted(spark, 400, 1), planted(spark, 200, 2)
    path = str(tmp_path / "model")
    churn.train_churn_model(train, path)
    model = PipelineModel.load(path)
    summary = churn.model_summary(model, test).collect()[0]
    assert summary.rows == 200 and summary.area_under_roc > 0.9
    scores = churn.score_customers(model, test)
    assert scores.count() == 200
    assert scores.filter("churn_probability < 0 OR churn_probability > 1").count() == 0


def test_every_customer_gets_one_score_from_the_saved_model(spark):
    folder = data_dir("sf0.001")
    summary = jobs.churn_model_train(spark, folder).first()
    path = spark.table("telecom.churn_model").first().path
    scores = jobs.churn_risk_scores(spark, folder)
    assert spark.table("telecom.churn_model").first().path == path
    assert summary.rows > 0 and scores.count() == scores.select("customer_id").distinct().count() > 0
