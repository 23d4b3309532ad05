"""The test-device model: input rows, splits, category encoding, training, evaluation.

Everything runs in Spark ML: indexing and encoding are fitted with one multi-column
estimator each, features are assembled in the JVM, and the logistic regression
aggregates its gradients across tasks. Only the fitted model (a few hundred numbers)
lives on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CATEGORICAL = ["deviceType", "tuneStatus", "statusMessage", "STATE", "City", "ethnic_roll_up", "Dwell_type"]
NUMERIC = ["latency", "Courtesy_ind", "Total_Payment", "Number_of_adults_unit", "demo_fiber"]
# Inputs of the feature vector, in slot order.
SLOT_ORDER = [
    "deviceType", "tuneStatus", "statusMessage", "latency", "STATE", "City", "Courtesy_ind",
    "ethnic_roll_up", "Total_Payment", "Dwell_type", "Number_of_adults_unit", "demo_fiber",
]
# Candidate columns selected for the model, label first; companyName is selected but
# is not a feature.
MODEL_COLUMNS = [
    "deviceType", "companyName", "tuneStatus", "statusMessage", "latency", "STATE", "City",
    "Courtesy_ind", "ethnic_roll_up", "Total_Payment", "Dwell_type", "Number_of_adults_unit",
    "demo_fiber",
]
SPLIT_SEED = 35262
TRAIN_SHARE = 0.7


def model_input(enriched: DataFrame, keep: tuple = ()) -> DataFrame:
    """Label and candidate features from enriched rows.

    ``label`` is ``test_flag`` read as a number. Empty text becomes null, as it does
    after a CSV round trip; other text is unchanged. ``keep`` names extra columns
    carried along (for example ``receiverId``).
    """
    text = {f.name for f in enriched.schema.fields if f.dataType.simpleString() == "string"}

    def value(c):
        return F.when(F.col(c) != "", F.col(c)).alias(c) if c in text else F.col(c)

    return enriched.select(
        F.col("test_flag").try_cast("double").alias("label"),
        *[value(c) for c in MODEL_COLUMNS],
        *keep,
    )


def usable_rows(rows: DataFrame) -> DataFrame:
    """Rows the model can use: a label, and no null or NaN numeric input."""
    ok = F.col("label").isNotNull() & ~F.isnan("label")
    for c in NUMERIC:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return rows.where(ok)


def split_rows(enriched: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``side`` (``'train'`` or ``'test'``) to enriched rows, at random but repeatably.

    The draw is a seeded 64-bit hash of all columns, so it does not depend on partitioning
    or row order: a rerun, a retried task or a recomputed partition after an executor loss
    gives the same split. Enriched rows are distinct; split them before the model's columns
    are chosen, as rows that only agree in those should not all fall on one side.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *enriched.columns), F.lit(1_000_000))
    side = F.when(draw < F.lit(int(train_share * 1_000_000)), "train").otherwise("test")
    return enriched.withColumn("side", side)


def split_by_key(rows: DataFrame, key: str, train_share: float = TRAIN_SHARE,
                 seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``side`` so that all rows sharing ``key`` fall on the same side."""
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    return rows.withColumn(
        "side", F.when(draw < F.lit(int(train_share * 1_000_000)), "train").otherwise("test")
    )


def category_indexes(rows: DataFrame, features=tuple(CATEGORICAL)) -> DataFrame:
    """Per categorical feature: each non-null value, its row count and its index.

    Index 0 is the most frequent value; ties go to the smaller value by code point.
    Null and unseen values take the index equal to the number of listed values, which
    is not listed. Values are counted per (feature, value) with map-side partial
    aggregation; only the distinct values of one feature share a window.
    """
    pairs = rows.select(
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features
        ])).alias("p")
    ).select("p.feature", "p.value").where(F.col("value").isNotNull())
    counts = pairs.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def feature_slot_layout(indexes: DataFrame) -> DataFrame:
    """Position of every one-hot value and numeric input in the feature vector.

    A categorical input with k listed values takes k slots in index order; a numeric
    input takes one slot (value null). Block offsets are a running sum over the
    twelve inputs' widths.
    """
    spark = indexes.sparkSession
    order = spark.createDataFrame(
        [(i, f, f in NUMERIC) for i, f in enumerate(SLOT_ORDER)],
        "pos int, feature string, numeric boolean",
    )
    widths = (
        order.join(indexes.groupBy("feature").agg(F.count(F.lit(1)).alias("k")), "feature", "left")
        .select("pos", "feature", "numeric",
                F.when(F.col("numeric"), 1).otherwise(F.coalesce("k", F.lit(0))).alias("width"))
    )
    offsets = widths.withColumn(
        "offset",
        F.coalesce(F.sum("width").over(Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    categorical = offsets.where(~F.col("numeric")).join(indexes, "feature").select(
        (F.col("offset") + F.col("idx")).cast("int").alias("slot"), "feature", "value"
    )
    numeric = offsets.where(F.col("numeric")).select(
        F.col("offset").cast("int").alias("slot"), "feature", F.lit(None).cast("string").alias("value")
    )
    return categorical.unionByName(numeric)


def build_pipeline(**lr_params) -> Pipeline:
    """Indexer, one-hot encoder, assembler and logistic regression with defaults.

    The indexer orders values by descending frequency (ties by value) and keeps
    unseen and null values at the extra last index; the encoder drops that last slot,
    so unknown values encode as all zeros.
    """
    idx_cols = [f"{c}_idx" for c in CATEGORICAL]
    vec_cols = [f"{c}_vec" for c in CATEGORICAL]
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=idx_cols, handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=True)
    slots = [f"{c}_vec" if c in CATEGORICAL else c for c in SLOT_ORDER]
    assembler = VectorAssembler(inputCols=slots, outputCol="features", handleInvalid="error")
    classifier = LogisticRegression(featuresCol="features", labelCol="label", **lr_params)
    return Pipeline(stages=[indexer, encoder, assembler, classifier])


def train(train_rows: DataFrame, **lr_params) -> PipelineModel:
    """Fit the pipeline on training rows only (numeric inputs cast to double)."""
    return build_pipeline(**lr_params).fit(_numeric_as_double(train_rows))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``rawPrediction``, ``probability`` and ``prediction`` to rows."""
    return model.transform(_numeric_as_double(rows))


def _numeric_as_double(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(c).cast("double").alias(c) if c in NUMERIC else F.col(c) for c in rows.columns])


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Rows per (actual label, prediction); counts add up to the scored rows."""
    return scored.groupBy(
        F.col("label").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n"))


def accuracy(confusion: DataFrame) -> DataFrame:
    """Held-out size and share of correct predictions, from confusion counts."""
    return confusion.agg(
        F.sum("n").cast("long").alias("n_test"),
        (F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)) / F.sum("n")).alias("accuracy"),
    )


def suspects(scored: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Mean probability of being a test device for each receiver, and whether the exclusion list has it.

    ``suspected`` are those above one half that are not listed.
    """
    listed = exclusions.select(F.col("RECEIVER_ID").alias("receiverId")).distinct().withColumn("listed", F.lit(True))
    probability = F.get(vector_to_array("probability"), F.lit(1))
    receivers = scored.groupBy("receiverId").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(probability).alias("p_test"))
    is_listed = F.coalesce("listed", F.lit(False))
    return receivers.join(listed, "receiverId", "left").select(
        "receiverId", "n_rows", is_listed.alias("listed"), "p_test", (~is_listed & (F.col("p_test") > 0.5)).alias("suspected")
    )


def scores_table(scored: DataFrame) -> DataFrame:
    """Scored rows with the raw score and probability vectors as arrays."""
    keep = [c for c in scored.columns if not c.endswith("_idx") and not c.endswith("_vec")
            and c not in ("features", "rawPrediction", "probability")]
    return scored.select(
        *keep,
        vector_to_array("rawPrediction").alias("raw_score"),
        vector_to_array("probability").alias("probability"),
    )


def coefficients(model: PipelineModel) -> DataFrame:
    """Fitted coefficient per feature slot, plus the intercept (slot null).

    Slots are named from the fitted indexer's own labels, so they describe exactly
    the categories seen in training.
    """
    indexer, lr = model.stages[0], model.stages[-1]
    labels = dict(zip(CATEGORICAL, indexer.labelsArray))
    names, slot = [], 0
    for feature in SLOT_ORDER:
        if feature in labels:
            for value in labels[feature]:
                names.append((slot, feature, value))
                slot += 1
        else:
            names.append((slot, feature, None))
            slot += 1
    weights = lr.coefficients.toArray()
    rows = [(s, f, v, float(weights[s])) for s, f, v in names]
    rows.append((None, "intercept", None, float(lr.intercept)))
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "slot int, feature string, value string, coefficient double")


def feature_strength(rows: DataFrame) -> DataFrame:
    """How much of the label's variance each candidate feature explains alone, from 0 to 1.

    A text feature explains the variance of the label's means by value, null included; a number
    explains its squared correlation with the label. Rows with a label count, and for numbers only
    those that have one. ``strength`` is null if label or number never vary, or no row counts.

    All features are counted in one pass: each row gives a value of every feature, and the first
    aggregation leaves one row for each distinct value.
    """
    text = {f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"}
    none = F.lit(None)

    def value(c):
        number = F.col(c).cast("double") if c not in text else none.cast("double")
        return F.struct(
            F.lit(c).alias("feature"), (F.col(c) if c in text else none.cast("string")).alias("value"),
            F.when(~F.isnan(number), number).alias("x"), F.lit(c in text).alias("is_text"),
        )

    values = rows.where(F.col("label").isNotNull() & ~F.isnan("label")).select(
        "label", F.explode(F.array(*[value(c) for c in MODEL_COLUMNS])).alias("v")
    ).select("label", "v.*").where("is_text or x is not null")
    by_value = values.groupBy("feature", "value", "is_text").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("sum"), F.sum(F.col("label") * F.col("label")).alias("squares"),
        F.min("label").alias("low"), F.max("label").alias("high"), F.max("x").alias("x_high"), F.min("x").alias("x_low"),
        F.covar_pop("x", "label").alias("together"), F.var_pop("x").alias("x_variance"),
    )
    n, mean = F.sum("n"), F.sum("sum") / F.sum("n")
    variance = F.sum("squares") / n - mean * mean
    between = F.sum(F.col("sum") * F.col("sum") / F.col("n")) / n - mean * mean
    correlation = F.max("together") * F.max("together") / F.nullif(F.max("x_variance"), F.lit(0.0))
    varies = (F.min("low") < F.max("high")) & (F.max("is_text") | (F.min("x_low") < F.max("x_high")))
    share = F.when(F.max("is_text"), between).otherwise(correlation) / F.nullif(variance, F.lit(0.0))
    found = by_value.groupBy("feature").agg(n.alias("n_rows"), F.when(varies, F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))).alias("strength"))
    features = rows.sparkSession.createDataFrame([(c,) for c in MODEL_COLUMNS], "feature string")
    return features.join(found, "feature", "left").select("feature", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "strength")


def input_drift(rows: DataFrame, train_day: str) -> DataFrame:
    """How far each feature has moved on every later ``day`` since ``train_day``, from 0 to 1.

    For text it is half the sum of the differences between the values' shares of the two days' rows,
    null included. For numbers it is the largest difference between the shares of rows at or below
    any number, among rows that have one; it is null if a day has none.

    One aggregation leaves a row for each day, feature and distinct value, and only these are
    compared; numbers are put in order by feature and day, after they have been counted.
    """
    text = {f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"}

    def value(c):
        number = F.lit(None).cast("double") if c in text else F.col(c).cast("double")
        return F.struct(
            F.lit(c).alias("feature"), F.lit(c in text).alias("is_text"),
            (F.col(c) if c in text else F.lit(None).cast("string")).alias("value"), F.when(~F.isnan(number), number).alias("x"),
        )

    keys = ["feature", "is_text", "value", "x"]
    counts = rows.select("day", F.explode(F.array(*[value(c) for c in MODEL_COLUMNS])).alias("v")).select("day", "v.*")
    counts = counts.groupBy("day", *keys).agg(
        F.count_if(F.col("is_text") | F.col("x").isNotNull()).alias("n")  # rows without a number are not used
    )
    sizes = counts.groupBy("day", "feature").agg(F.sum("n").alias("n_rows"))
    is_first = F.col("day") == F.lit(train_day).cast("date")
    first = sizes.where(is_first).select("feature", F.col("n_rows").alias("n_first"))
    days = sizes.where(~is_first).join(first, "feature")
    now = counts.where(~is_first).withColumn("sign", F.lit(1))
    # the first day's values stand against those of every later day
    then = counts.where(is_first).drop("day").join(days.select("day", "feature"), "feature").withColumn("sign", F.lit(-1))
    shares = now.unionByName(then).join(days, ["day", "feature"]).groupBy("day", *keys).agg(
        F.sum(F.when(F.col("sign") > 0, F.try_divide("n", "n_rows")).otherwise(-F.try_divide("n", "n_first"))).alias("moved")
    )
    up_to = Window.partitionBy("day", "feature").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    texts = shares.where("is_text").groupBy("day", "feature").agg((F.sum(F.abs("moved")) / 2).alias("drift"))
    numbers = shares.where("not is_text and x is not null").withColumn("below", F.sum("moved").over(up_to))
    drift = texts.unionByName(numbers.groupBy("day", "feature").agg(F.max(F.abs("below")).alias("drift")))
    return days.join(drift, ["day", "feature"], "left").select(
        "day", "feature", "n_rows", F.when((F.col("n_rows") > 0) & (F.col("n_first") > 0), F.least(F.lit(1.0), "drift")).alias("drift")
    )


def union_all(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)
