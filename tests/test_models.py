"""Learned and graph results checked by held-out accuracy and brute force."""

import numpy as np
from pyspark.sql import functions as F

from tripframe.operators import hourly
from tripframe.plans import models
from tripframe.plans.common import load_clean_trips, load_trip_hours
from tripframe.operators.cleaning import qualifying_card_trips


def test_pagerank_solves_its_equation(spark):
    rng = np.random.default_rng(3)
    n = 12
    edges = [(int(a), int(b), float(w)) for a, b, w in zip(rng.integers(1, n - 2, 60), rng.integers(1, n, 60), rng.integers(1, 5, 60))]
    nodes = spark.range(1, n + 1).withColumnRenamed("id", "zone_id")
    ranks = models.pagerank(spark.createDataFrame(edges, "src bigint, dst bigint, w double"), nodes)
    r = np.array([x["rank"] for x in ranks.orderBy("zone_id").collect()])
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[b - 1, a - 1] += x
    out = w.sum(axis=0)
    assert (out == 0).any() and (w.sum(axis=1) == 0).any()  # nodes without an edge out, or in
    passed = w @ np.where(out > 0, r / np.where(out > 0, out, 1), 0) + r[out == 0].sum() / n
    assert np.abs(r - (0.15 / n + 0.85 * passed)).max() < 1e-11 and abs(r.sum() - 1) < 1e-12


def test_pagerank_covers_every_zone(spark, small_dir):
    ranks = models.zone_flow_pagerank(spark, small_dir).collect()
    assert sorted(r.zone_id for r in ranks) == list(range(1, 266))
    assert abs(sum(r.rank for r in ranks) - 1) < 1e-9


def test_tip_model_beats_the_training_median(spark, medium_dir):
    pred = models.tip_ratio_model(spark, medium_dir).withColumn("ratio", F.col("tip") / (F.col("total") - F.col("tolls")))
    q = qualifying_card_trips(load_clean_trips(spark, medium_dir))
    median = q.where(F.col("month").isin("2021-12", "2022-01")).agg(F.median("ratio")).first()[0]
    mae, base, nulls = pred.agg(
        F.avg(F.abs(F.col("predicted_ratio") - F.col("ratio"))),
        F.avg(F.abs(F.lit(median) - F.col("ratio"))),
        F.count(F.when(F.col("predicted_ratio").isNull(), 1)),
    ).first()
    assert nulls == 0 and mae <= 1.01 * base
    assert pred.count() == q.where(F.col("month") == "2022-02").count()


def test_forecast_beats_same_hour_last_week(spark, medium_dir):
    demand = models.hourly_demand(load_trip_hours(spark, medium_dir), "2021-12-01 00:00:00", "2022-03-01 00:00:00")
    forecast = models.hourly_demand_forecast(spark, medium_dir)
    naive = demand.select(F.expr("hour_start + INTERVAL 7 DAYS").alias("hour_start"), F.col("y").alias("naive"))
    j = forecast.join(demand, "hour_start").join(naive, "hour_start")
    mae, mae_naive, n = j.agg(
        F.avg(F.abs(F.col("forecast_trip_hours") - F.col("y"))), F.avg(F.abs(F.col("naive") - F.col("y"))), F.count(F.lit(1))
    ).first()
    assert n == 168 and mae <= mae_naive


def test_classifier_beats_majority_on_held_out_trips(spark, medium_dir):
    trips = models.payment_features(load_clean_trips(spark, medium_dir))
    labelled = trips.where(F.col("payment_type").isin(1, 2)).withColumn("is_card", (F.col("payment_type") == 1).cast("double"))
    train, test = labelled.randomSplit([0.8, 0.2], seed=3)
    model = models.card_classifier_pipeline().fit(train)
    scored = model.transform(test)
    acc, card_share = scored.agg(
        F.avg((F.col("prediction") == F.col("is_card")).cast("double")), F.avg("is_card")
    ).first()
    assert acc > max(card_share, 1 - card_share) + 0.05
    labels = models.card_payment_classifier(spark, medium_dir)
    assert labels.count() == load_clean_trips(spark, medium_dir).count()
    assert {r.predicted_kind for r in labels.select("predicted_kind").distinct().collect()} <= {"card", "cash"}


def test_each_hour_is_assigned_to_its_nearest_cluster_centre(spark, small_dir):
    clusters = models.hourly_profile_clusters(spark, small_dir, k=3)
    vectors = hourly.hourly_zone_vector(load_trip_hours(spark, small_dir))
    rows = clusters.join(vectors, "hour_start").collect()
    x = np.array([r.zone_shares for r in rows])
    labels = np.array([r.cluster for r in rows])
    centres = np.array([x[labels == c].mean(axis=0) for c in sorted(set(labels))])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (np.array(sorted(set(labels)))[nearest] == labels).mean() > 0.95
