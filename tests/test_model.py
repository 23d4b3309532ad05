"""Model stage: splits, encoding layout and held-out evaluation invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunescope.plans import model, model_jobs


def test_split_is_complete_repeatable_and_near_share(spark, sf001):
    split = model_jobs.train_test_split(spark, sf001)
    rows = split.drop("side")
    base = model_jobs.model_input_rows(spark, sf001)
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(map(tuple, base.collect()), key=repr)
    again = model_jobs.train_test_split(spark, sf001)
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    share = split.where(F.col("side") == "train").count() / split.count()
    assert abs(share - 0.7) <= 0.02


def test_receiver_split_keeps_receivers_whole(spark, sf001):
    split = model_jobs.receiver_holdout_split(spark, sf001)
    sides = split.groupBy("receiverId").agg(F.countDistinct("side").alias("k"))
    assert sides.where(F.col("k") > 1).count() == 0


def test_slot_layout_is_dense_and_ordered(spark, sf001):
    layout = model_jobs.feature_slot_layout(spark, sf001).orderBy("slot").collect()
    assert [r.slot for r in layout] == list(range(len(layout)))
    firsts = []
    for r in layout:
        if r.feature not in firsts:
            firsts.append(r.feature)
    present = [f for f in model.SLOT_ORDER if f in firsts]
    assert firsts == present


def test_classifier_counts_and_accuracy(spark, sf001):
    from tunescope.plans.daily import day_enriched

    usable = model.usable_rows(model.model_input(day_enriched(spark, sf001, "2026-12-01"))).count()
    conf = model_jobs.test_device_classifier(spark, sf001).collect()
    n_test = sum(r.n for r in conf)
    assert abs(n_test / usable - 0.3) <= 0.02
    correct = sum(r.n for r in conf if r.label == r.prediction)
    by_label = {}
    for r in conf:
        by_label[r.label] = by_label.get(r.label, 0) + r.n
    assert correct / n_test >= max(by_label.values()) / n_test
    acc = model_jobs.holdout_accuracy(spark, sf001).first()
    assert acc.n_test == n_test and abs(acc.accuracy - correct / n_test) < 1e-12


def test_receiver_split_classifier_holds_out_whole_receivers(spark, sf001):
    from tunescope.plans.daily import day_enriched

    split = model.split_by_key(day_enriched(spark, sf001, "2026-12-01"), "receiverId")
    rows = model.usable_rows(model.model_input(split, keep=("receiverId", "side")))
    held, trained = rows.where("side = 'test'"), rows.where("side = 'train'")
    assert held.join(trained, "receiverId", "left_semi").count() == 0
    confusion = model_jobs.receiver_split_classifier(spark, sf001).collect()
    assert sum(r.n for r in confusion) == held.count() > 0
