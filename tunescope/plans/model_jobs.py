"""Jobs of the test-device model."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope.functions.fields import utc_date
from tunescope.operators import features
from tunescope.operators.enrich import enrich_tunes
from tunescope.operators.tunes import live_ip_tunes
from tunescope.plans import model
from tunescope.plans.common import DEFAULT_DAY, TRAIN_DAY, enriched, events
from tunescope.plans.daily import day_enriched, write_day
from tunescope.schemas import TUNE_LEAVES
from tunescope.sources import extracts
from tunescope.sources.events import tune_events_for_day
from tunescope.workspace import new_run_dir


def _materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Training iterates over its input many times; a written table gives every pass
    the same rows and a short lineage, and survives the loss of an executor.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the thirteen candidate feature columns, one row per enriched row."""
    return model.model_input(enriched(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows with a repeatable random 70/30 ``side``."""
    return model.model_input(model.split_rows(enriched(spark, data_dir)), keep=("side",))


def receiver_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows with ``side`` chosen per receiver, so no receiver is on both."""
    rows = model.model_input(enriched(spark, data_dir), keep=("receiverId",))
    return model.split_by_key(rows, "receiverId")


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of every categorical value over all model input rows."""
    return model.category_indexes(model.model_input(enriched(spark, data_dir)))


def feature_slot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot of every one-hot value and numeric input in the feature vector."""
    return model.feature_slot_layout(model.category_indexes(model.model_input(enriched(spark, data_dir))))


def classify(enriched_rows: DataFrame, by_receiver: bool = False, verbose: bool = False) -> DataFrame:
    """Train on the training side and return held-out confusion counts."""
    split = model.split_by_key(enriched_rows, "receiverId") if by_receiver else model.split_rows(enriched_rows)
    split = _materialize(model.usable_rows(model.model_input(split, keep=("receiverId", "side"))), "model_rows")
    fitted = model.train(split.where(F.col("side") == "train"))
    confusion = model.confusion_counts(model.score(fitted, split.where(F.col("side") == "test")))
    confusion = _materialize(confusion, "confusion")
    if verbose:
        for r in confusion.orderBy("label", "prediction").collect():
            print(f"label={r.label} prediction={r.prediction} n={r.n}")
        acc = model.accuracy(confusion).first()
        print(f"held-out rows={acc.n_test} accuracy={acc.accuracy}")
    return confusion


def test_device_classifier(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Held-out confusion counts of the test-device model for one day (row split)."""
    return classify(day_enriched(spark, data_dir, day), verbose=True)


def receiver_split_classifier(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """As :func:`test_device_classifier`, with the split made per receiver."""
    return classify(day_enriched(spark, data_dir, day), by_receiver=True, verbose=True)


def holdout_accuracy(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Held-out size and accuracy of the test-device model."""
    return model.accuracy(classify(day_enriched(spark, data_dir, day)))


def _fitted(spark: SparkSession, data_dir: str, day: str):
    rows = model.model_input(model.split_rows(day_enriched(spark, data_dir, day)), keep=("receiverId", "side"))
    split = _materialize(model.usable_rows(rows), "model_rows")
    return model.train(split.where(F.col("side") == "train")), split


def holdout_scores(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Held-out rows with raw score, probability and prediction."""
    fitted, split = _fitted(spark, data_dir, day)
    return model.scores_table(model.score(fitted, split.where(F.col("side") == "test")))


def model_coefficients(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Fitted coefficient per feature slot, and the intercept."""
    fitted, _ = _fitted(spark, data_dir, day)
    return model.coefficients(fitted)


def feature_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the label's variance that each candidate feature explains alone."""
    return model.feature_strength(model_input_rows(spark, data_dir))


def model_input_drift(spark: SparkSession, data_dir: str, day: str = TRAIN_DAY) -> DataFrame:
    """How far the model's inputs on each later arrival day have moved from those of ``day``.

    A model that was trained on ``day`` needs training again once they have moved far. Tunes are made
    distinct within each arrival day, as they are for training.
    """
    arrived = utc_date("received_at")
    live = live_ip_tunes(events(spark, data_dir)).where(arrived >= F.lit(day).cast("date"))
    tunes = live.select(arrived.alias("day"), *[F.col(path).alias(name) for name, path in TUNE_LEAVES]).distinct()
    rows = enrich_tunes(tunes, extracts.load_profiles(spark, data_dir), keep=("day",))
    return model.input_drift(_materialize(model.model_input(rows, keep=("day",)), "model_inputs"), day)


def train_day(spark: SparkSession, data_dir: str, day: str, path: str) -> None:
    """Fit the test-device model on all usable rows of one day, and save it at ``path``."""
    rows = _materialize(model.usable_rows(model.model_input(day_enriched(spark, data_dir, day))), "model_rows")
    model.train(rows).write().save(path)


def suspected_test_receivers(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, path: str | None = None) -> DataFrame:
    """Receivers of the day after ``day`` that look like test devices but are not on the exclusion list.

    The model is trained on ``day`` and saved at ``path``, which must not exist yet; the next day's
    receivers are scored with what is loaded from there. Listed receivers are scored as well, to
    show how well the model knows them.
    """
    path = path or new_run_dir(spark, "test_device_model")
    train_day(spark, data_dir, day, path)
    following = str(dt.date.fromisoformat(str(day)[:10]) + dt.timedelta(days=1))
    rows = model.usable_rows(model.model_input(day_enriched(spark, data_dir, following), keep=("receiverId",)))
    return model.suspects(model.score(PipelineModel.load(path), rows), extracts.load_exclusions(spark, data_dir))


def receiver_feature_table(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, folder: str | None = None) -> DataFrame:
    """One row of features for each profiled receiver with live tunes on ``day``, written as the day's table.

    The table lies in ``folder`` or a new one; a rerun replaces the day and leaves other days alone.
    """
    classified = extracts.classify_extract(spark, data_dir, extracts.PROFILES)
    lines = extracts.loaded_rows(classified, extracts.PROFILES, extra=("file_name", "line_no"))
    rows = features.receiver_features(
        tune_events_for_day(events(spark, data_dir), day), extracts.load_telemetry(spark, data_dir, day), lines
    )
    return write_day(rows, folder or new_run_dir(spark, "receiver_features"), day)
