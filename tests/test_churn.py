"""The churn classifier learns a real signal: held-out accuracy on a constructed log where
users who later cancel skip and dislike songs more (the log is made up for the test)."""

import random

from starloom.plans.churn import held_out_auc, score_churn_risk, user_activity_features
from tests.fixtures import log_frame

DAY = 86_400_000


def constructed_log(users=240, seed=3):
    rnd = random.Random(seed)
    rows = []
    for u in range(users):
        churns = u % 4 == 0
        ts = 1541030400000 + u * 1000
        for _ in range(rnd.randint(40, 80)):
            ts += rnd.randint(1, DAY // 4)
            unhappy = rnd.random() < (0.35 if churns else 0.05)
            page = "Thumbs Down" if unhappy else rnd.choice(["NextSong"] * 6 + ["Thumbs Up", "Home"])
            rows.append((ts, page, str(1000 + u), "paid" if u % 3 else "free", "A", "S", 1.0))
        if churns:
            rows.append((ts + 1, "Cancellation Confirmation", str(1000 + u), "free", None, None, None))
    rows.append((None, "NextSong", "1", "free", "A", "S", 1.0))   # no timestamp: ignored
    rows.append((1541030400000, "NextSong", "", "free", "A", "S", 1.0))  # logged out: ignored
    return rows


def test_held_out_accuracy(spark):
    features = user_activity_features(log_frame(spark, constructed_log())).cache()
    assert features.count() == 240
    assert features.where("churned = 1").count() == 60
    assert held_out_auc(features) > 0.85


def test_scores_only_active_users(spark):
    scores = score_churn_risk(log_frame(spark, constructed_log(120, seed=4))).collect()
    assert len(scores) == 90
    assert all(0.0 <= r.churn_risk <= 1.0 for r in scores)
