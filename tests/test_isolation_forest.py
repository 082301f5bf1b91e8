import numpy as np
from pyspark.sql import functions as F

from civicflow.operators import isolation_forest as iforest


def test_planted_outliers_rank_first_and_flag_fraction(spark):
    rng = np.random.default_rng(7)
    pts = rng.normal([40.7, -73.9], 0.02, size=(2000, 2))
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(pts)]
    rows += [(5000, 0.0, 0.0), (5001, 41.5, -72.0), (5002, 40.7, 0.0)]  # made-up far points
    df = spark.createDataFrame(rows, "unique_key long, feature_lat double, feature_lon double")
    res = iforest.location_outlier(df)
    scores = {r["unique_key"]: r["score"] for r in res.scores.collect()}
    planted = [5000, 5001, 5002]
    flagged_keys = {r["unique_key"] for r in res.scores.filter("is_outlier").collect()}
    assert set(planted) <= flagged_keys
    assert min(scores[k] for k in planted) > float(np.median(list(scores.values())))
    assert max(scores[k] for k in planted) == max(scores.values())
    assert all(0 < s < 1 for s in scores.values())
    flagged = res.scores.filter("is_outlier").count()
    assert 0.29 * len(scores) <= flagged <= 0.30 * len(scores)
    again = iforest.location_outlier(df)
    assert again.cutoff == res.cutoff


def test_exact_quantile_matches_numpy(spark):
    vals = np.random.default_rng(3).random(5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "score double")
    assert abs(iforest.exact_quantile(df, "score", 0.7, len(vals)) - np.percentile(vals, 70)) < 1e-12
    # force the histogram path
    assert iforest.kth_smallest(df, "score", 1234, bins=16, collect_limit=100) == sorted(vals)[1234]


def test_single_row_has_no_outlier(spark):
    df = spark.createDataFrame([(1, 40.7, -73.9)], "unique_key long, feature_lat double, feature_lon double")
    assert iforest.location_outlier(df).scores.filter(F.col("is_outlier")).count() == 0
