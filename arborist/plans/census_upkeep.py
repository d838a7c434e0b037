"""Keeping the census models good over time: whether to retrain, and probabilities that can be taken at their word."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.functions.columns import unit_hash
from arborist.operators.calibration import corrected, fit_correction
from arborist.operators.models import TreeModel, class_probability, fit_forest, fit_tree
from arborist.operators.prepare import gather_copies
from arborist.plans import census
from arborist.plans.census import HIGH
from arborist.session import fresh_path, written
from arborist.spec import FeatureSpec

#: Share of the train records that fit the forest; the others calibrate it.
FIT_SHARE, SEED = 0.8, 100


def month_of(moment: Column) -> Column:
    """The first day of a timestamp's month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def dealt_by_month(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The given columns and the month of loading, dealt by line_id into tasks of bounded size and sorted by month in each.

    Sorted, so that the scan of one month skips most of the others.
    """
    monthly = records.select(month_of(F.col("loaded_at")).alias("month"), *[F.col(f"`{c}`") for c in columns])
    return gather_copies(monthly, "line_id").sortWithinPartitions("month")


def retraining_gain(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per month, how a tree fitted on all earlier records does against the first such tree, never fitted again.

    ``records`` has line_id, loaded_at, the features and the label. Columns:
    month, train_records, test_records, retrained_accuracy and first_accuracy.
    The first month with records has none before it, and so no row.
    """
    _, _, _, _, depth, bins = census.TREE
    columns = dict.fromkeys(["line_id", *spec.features, spec.label])
    monthly = written(dealt_by_month(records, columns), "monthly-records")
    counts = sorted(monthly.groupBy("month").count().collect())

    def accuracies(model: TreeModel, tested: DataFrame) -> dict:
        right = F.avg((F.col("predicted_label") == F.col(spec.label)).cast("double"))
        return {r.month: r.right for r in model.score(tested).groupBy("month").agg(right.alias("right")).collect()}

    rows, earlier, first = [], 0, {}
    for k, (month, n) in enumerate(counts):
        if k:
            model = fit_tree(monthly.where(F.col("month") < month), spec, max_depth=depth, max_bins=bins, seed=1, key="line_id")
            first = first or accuracies(model, monthly.where(F.col("month") >= month))
            retrained = first if k == 1 else accuracies(model, monthly.where(F.col("month") == month))
            rows.append((month, earlier, n, retrained[month], first[month]))
        earlier += n
    schema = "month date, train_records long, test_records long, retrained_accuracy double, first_accuracy double"
    return records.sparkSession.createDataFrame(rows, schema)


def census_retraining_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whether retraining the census tree every month pays; writes the comparison under ``out/months``.

    Each month's train records test the trees before they may fit one. The test extract isn't touched.
    """
    out = out or fresh_path(spark, "census-retraining")
    train = census.valid_records(spark, folder).where("batch = 'train'")
    gain = retraining_gain(train, census.read_codebook(spark, folder).spec(census.EXCLUDED))
    gain.coalesce(1).write.parquet(f"{out}/months")
    return spark.read.parquet(f"{out}/months")


def census_forest_calibration_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The census forest's probability of >40K for every test record, as it is and corrected.

    The forest never sees the train records that correct it. Writes the forest
    to ``out/model``, the correction to ``out/correction`` (none if no record is
    left for it), the scores to ``out/scores`` and the mean squared error of
    both probabilities on the test records to ``out/error``.
    """
    out = out or fresh_path(spark, "census-calibration")
    _, excluded, _, trees, depth, bins = census.FOREST
    records = census.valid_records(spark, folder)
    train, fits = records.where("batch = 'train'"), unit_hash("line_id", SEED) < FIT_SHARE
    spec = census.read_codebook(spark, folder).spec(excluded)
    model = fit_forest(train.where(fits), spec, num_trees=trees, max_depth=depth, max_bins=bins, seed=1, key="line_id")
    model.save(f"{out}/model")

    def scored(rows: DataFrame) -> DataFrame:
        p_high = class_probability("probability", model.class_index(HIGH))
        return model.score(rows).select("line_id", "label", p_high.alias("p_high"))

    high = F.col("label") == HIGH
    correction = fit_correction(scored(train.where(~fits)), "p_high", high)
    if correction is not None:
        correction.write().save(f"{out}/correction")
    corrected(scored(records.where("batch = 'test'")), "p_high", correction).write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    errors = [F.avg((F.col(c) - high.cast("double")) ** 2).alias(name) for c, name in (("p_high", "before"), ("calibrated", "after"))]
    scores.agg(F.count("*").alias("test_records"), *errors).write.parquet(f"{out}/error")
    return scores
