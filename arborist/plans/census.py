"""Census income survey: raw delivered lines to fitted, evaluated and explained models.

Data flow::

    census_lines --(blank lines dropped, cut at commas)--> parsed lines
      --(ltrim, numbers to double, label dots removed; one row per line_id)--> clean records
      --(15 pieces, six numbers, a known label)--> valid records | quarantined lines
      --(dictionaries and label index fitted on train)--> tree / forest --> reports

Every query below is a function of (spark, folder of the survey tables). The
fitted models are kept per Spark application and folder, so the reports of
one model share one fit.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arborist.operators import evaluate, explain, profile
from arborist.operators import features as feat
from arborist.operators.models import TreeModel, class_probability, expand_scores, fit_forest, fit_tree, load_tree_model
from arborist.operators.prepare import deal_by_key, gather_copies, one_row_per_key
from arborist.operators.split import hash_split
from arborist.session import fresh_path, written
from arborist.sources.csv import piece_count, split_delimited
from arborist.sources.tables import input_state
from arborist.spec import FeatureSpec

LOW = "<=40K"
HIGH = ">40K"
# The two income bands a valid record may carry, in the order of the survey codebook.
LABELS = (LOW, HIGH)
# Fields the survey models leave out of the feature vector.
EXCLUDED = ("fnlwgt", "education-num", "relationship")
# Fields whose partial dependence the model reports explain.
PD_FIELDS = ("education", "marital-status")
N_FIELDS = 15


# Tables that grow with the data, with the key that their copies share.
_LARGE = {"census_lines": "line_id", "census_requests": "request_id"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return gather_copies(df, _LARGE[name]) if name in _LARGE else df


@dataclass(frozen=True)
class Codebook:
    """Names and kinds of the survey fields, by position in a line."""

    names: tuple[str, ...]
    kinds: tuple[str, ...]

    @property
    def label(self) -> str:
        return next(n for n, k in zip(self.names, self.kinds) if k == "label")

    @property
    def continuous(self) -> tuple[str, ...]:
        return tuple(n for n, k in zip(self.names, self.kinds) if k == "continuous")

    @property
    def categorical(self) -> tuple[str, ...]:
        return tuple(n for n, k in zip(self.names, self.kinds) if k == "categorical")

    def spec(self, excluded: Sequence[str] = EXCLUDED) -> FeatureSpec:
        """Features without ``excluded``: categorical in position order, then continuous."""
        full = FeatureSpec(self.label, self.categorical, self.continuous)
        return full.without(*excluded) if excluded else full


def read_codebook(spark: SparkSession, folder: str) -> Codebook:
    """The 15-row codebook; it does not grow with the data."""
    rows = _table(spark, folder, "census_fields").select("position", "name", "kind").orderBy("position").collect()
    return Codebook(tuple(r["name"] for r in rows), tuple(r["kind"] for r in rows))


def request_column(name: str) -> str:
    """Column of a scoring request that carries a survey field (``-`` written ``_``)."""
    return name.replace("-", "_")


# ---------------------------------------------------------------- ingest

def parse_lines(lines: DataFrame, n_fields: int = N_FIELDS) -> DataFrame:
    """Non-blank lines cut into ``_c0..`` pieces exactly as written, plus the piece count.

    No de-duplication happens here; callers drop re-delivered copies after
    deriving the narrow columns they need, so long raw lines never cross a
    shuffle.
    """
    nonblank = lines.where(F.trim(F.col("line")) != "")
    return nonblank.select(
        "line_id", "batch", "file", "line_no", "loaded_at", "line",
        *split_delimited("line", n_fields),
        piece_count("line").alias("pieces"),
    )


def clean_fields(book: Codebook) -> list[Column]:
    """Cleaned value of every field from its piece: leading spaces removed, numbers
    as doubles (null when malformed), label without dots."""
    out = []
    for i, (name, kind) in enumerate(zip(book.names, book.kinds)):
        text = F.ltrim(F.col(f"_c{i}"))
        if kind == "continuous":
            text = text.try_cast("double")
        elif kind == "label":
            text = F.regexp_replace(text, r"\.", "")
        out.append(text.alias(name))
    return out


def unknown_mask(book: Codebook) -> Column:
    """Bit i is set when field i's text, leading spaces removed, is exactly '?'."""
    mask = F.lit(0)
    for i in range(len(book.names)):
        flag = F.coalesce(F.ltrim(F.col(f"_c{i}")) == "?", F.lit(False))
        mask = mask + F.when(flag, F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def clean_records(parsed: DataFrame, book: Codebook) -> DataFrame:
    """Every parsed line with cleaned fields, a validity flag and the first reason it fails.

    A valid record has 15 pieces, six numbers and a label of exactly <=40K or
    >40K. Otherwise the reason is 'note' (text starting with | or #), else
    'field_count', else 'bad_number', else 'bad_label'.
    """
    kept = [c for c in parsed.columns if not c.startswith("_c")]
    named = parsed.select(*kept, *clean_fields(book), unknown_mask(book).alias("unknown_mask"))
    numbers_ok = F.lit(True)
    for c in book.continuous:
        numbers_ok = numbers_ok & F.col(c).isNotNull()
    label_ok = F.col(book.label).isin(*LABELS)
    count_ok = F.col("pieces") == N_FIELDS
    valid = count_ok & numbers_ok & F.coalesce(label_ok, F.lit(False))
    reason = (
        F.when(valid, F.lit(None).cast("string"))
        .when(F.col("line").startswith("|") | F.col("line").startswith("#"), "note")
        .when(~count_ok, "field_count")
        .when(~numbers_ok, "bad_number")
        .otherwise("bad_label")
    )
    return named.withColumn("valid", valid).withColumn("reason", reason)


_RECORDS: dict[tuple, str] = {}


def census_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned records of every non-blank line, with ``valid`` and ``reason``.

    Parsing and de-duplication run once per application and folder: the
    cleaned table (typed columns, no raw text) is written to the shared
    folder and every later query reads it, so downstream jobs scan a narrow
    columnar table and a lost executor never forces a re-parse.
    """
    key = input_state(spark, folder, "census_lines")
    if key not in _RECORDS:
        book = read_codebook(spark, folder)
        path = fresh_path(spark, "census-records")
        records = clean_records(parse_lines(_table(spark, folder, "census_lines")), book).drop("line")
        # Rows equal in line_id are whole-row copies, so a distinct over the derived
        # columns keeps one row per line_id; it is a hash aggregate with no sort.
        records.distinct().write.parquet(path)
        _RECORDS[key] = path
    return spark.read.parquet(_RECORDS[key])


def valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """The valid survey records of both extracts, one per line_id."""
    return census_records(spark, folder).where("valid").drop("valid", "reason")


# ---------------------------------------------------------------- profiling queries

def parse_census_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines as fifteen positional string pieces, as a headerless CSV read gives them."""
    parsed = parse_lines(_table(spark, folder, "census_lines"))
    return parsed.select("line_id", "batch", "file", *[f"_c{i}" for i in range(N_FIELDS)]).distinct()


def census_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are not valid records, with the first reason that applies."""
    recs = census_records(spark, folder)
    return recs.where(~F.col("valid")).select("line_id", "batch", "file", "line_no", "reason", F.col("pieces").cast("int").alias("pieces"))


def census_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract: rows, distinct line_ids, blank lines, valid records and quarantined lines.

    One scan and one shuffle: lines are grouped by line_id (counting the
    re-delivered copies), and validity is judged on that single copy.
    """
    book = read_codebook(spark, folder)
    lines = _table(spark, folder, "census_lines").select("line_id", "batch", "line")
    parsed = lines.select("line_id", "batch", "line", *split_delimited("line", N_FIELDS), piece_count("line").alias("pieces"))
    flags = clean_records(parsed, book).select(
        "batch", "line_id", (F.trim(F.col("line")) == "").alias("blank"), "valid"
    )
    per_line = flags.groupBy("batch", "line_id", "blank", "valid").agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("batch").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("line_ids"),
        F.sum(F.col("blank").cast("long")).alias("blank"),
        F.sum((~F.col("blank") & F.col("valid")).cast("long")).alias("records"),
        F.sum((~F.col("blank") & ~F.col("valid")).cast("long")).alias("quarantined"),
    )


def census_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records per extract and income label, with the label's share of its extract."""
    recs = valid_records(spark, folder)
    return profile.class_balance(recs, "label", by=["batch"]).select("batch", "label", "n", "share")


def census_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract and field: rows, nulls after cleaning, '?' markers and distinct cleaned values.

    Read from the cleaned-record table (one row per non-blank line_id), whose
    ``unknown_mask`` keeps which fields were written as '?'; each record turns
    into one row per field directly before the grouped counts.
    """
    book = read_codebook(spark, folder)
    recs = census_records(spark, folder)
    items = []
    for i, (name, kind) in enumerate(zip(book.names, book.kinds)):
        value = F.col(name)
        if kind == "continuous":
            # -0.0 and 0.0 are one number; adding 0.0 folds them before the text form is taken.
            value = (value + F.lit(0.0)).cast("string")
        unknown = F.shiftright(F.col("unknown_mask"), i).bitwiseAND(1) == 1
        items.append(F.struct(F.lit(name).alias("field"), unknown.alias("unknown"), value.alias("value")))
    long = recs.select("batch", F.explode(F.array(*items)).alias("_f")).select("batch", "_f.*")
    return long.groupBy("batch", "field").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("value").isNull().cast("long")).alias("nulls"),
        F.sum(F.col("unknown").cast("long")).alias("unknown"),
        F.count_distinct("value").alias("distinct_values"),
    )


def census_train_test_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Test records whose 14 fields repeat a training record.

    Training records are first reduced to one row per distinct field tuple
    (how many line_ids, which labels), so a tuple shared by many records
    joins as a single row: output stays one row per test record, however
    skewed the tuples are.
    """
    book = read_codebook(spark, folder)
    fields = [n for n in book.names if n != book.label]
    recs = valid_records(spark, folder)
    train = recs.where(F.col("batch") == "train").groupBy(*fields).agg(
        F.count(F.lit(1)).alias("train_matches"), F.collect_set(book.label).alias("_labels")
    )
    test = recs.where(F.col("batch") == "test").select("line_id", book.label, *fields)
    return test.join(train, fields).select(
        "line_id", "train_matches", F.array_contains("_labels", F.col(book.label)).alias("same_label")
    )


def census_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cleaned values of every field over both extracts (HyperLogLog sketches)."""
    book = read_codebook(spark, folder)
    recs = census_records(spark, folder)
    return profile.approx_distinct(recs, list(book.names))


def census_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, range and sample stddev of each continuous field per extract and label."""
    book = read_codebook(spark, folder)
    recs = valid_records(spark, folder)
    return profile.numeric_summary(recs, book.continuous, by=["batch", book.label])


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return valid_records(spark, folder).where(F.col("batch") == "train")


def age_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training records per age, ordered by age."""
    return profile.value_counts(_train(spark, folder), "age")


def census_field_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training records per value of every categorical field and of the label."""
    book = read_codebook(spark, folder)
    return profile.field_value_counts(_train(spark, folder), list(book.categorical) + [book.label])


def census_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct values of each categorical field in training, numbered from 1."""
    book = read_codebook(spark, folder)
    return profile.distinct_values(_train(spark, folder), book.categorical)


def census_category_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Index dictionary (value, idx, n) of each categorical field and of the label, fitted on training."""
    book = read_codebook(spark, folder)
    return profile.index_dictionary(_train(spark, folder), list(book.categorical) + [book.label])


def census_income_rate_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Share of >40K training records per value of each categorical field."""
    book = read_codebook(spark, folder)
    return profile.rate_by_value(_train(spark, folder), book.categorical, F.col(book.label) == HIGH)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return one_row_per_key(_table(spark, folder, "census_requests"), "request_id")


def census_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Category shares in training, test and scoring requests for every categorical field."""
    book = read_codebook(spark, folder)
    recs = valid_records(spark, folder)
    lines_long = profile.long_fields(recs, book.categorical, keep=["batch"]).withColumnRenamed("batch", "source")
    req_long = profile.long_fields(
        _requests(spark, folder), {f: request_column(f) for f in book.categorical}
    ).select(F.lit("request").alias("source"), "field", "value")
    counts = (
        lines_long.unionByName(req_long).where(F.col("value").isNotNull())
        .groupBy("field", "value").agg(
            *[F.sum((F.col("source") == s).cast("long")).alias(f"_{s}") for s in ("train", "test", "request")]
        )
    )
    w = Window.partitionBy("field")
    shares = [
        F.coalesce(F.try_divide(F.col(f"_{s}").cast("double"), F.sum(f"_{s}").over(w)), F.lit(0.0)).alias(f"{s}_share")
        for s in ("train", "test", "request")
    ]
    return counts.select("field", "value", *shares)


def census_max_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training values per categorical model feature, plus one slot for unseen values."""
    book = read_codebook(spark, folder)
    spec = book.spec()
    long = profile.long_fields(_train(spark, folder), spec.categorical)
    return long.groupBy("field").agg(F.count_distinct("value").alias("n_values")).select(
        "field", "n_values", (F.col("n_values") + 1).alias("bins_needed")
    )


def census_feature_slots(spark: SparkSession, folder: str, excluded: Sequence[str] = EXCLUDED) -> DataFrame:
    """Feature-vector slot of every model field after exclusions, categorical fields first."""
    book = read_codebook(spark, folder)
    return feat.slot_table(spark, book.spec(excluded))


def census_unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Request values, nulls included, that no training record has in that field."""
    book = read_codebook(spark, folder)
    seen = profile.long_fields(_train(spark, folder), book.categorical).where(F.col("value").isNotNull()).distinct()
    req = profile.long_fields(
        _requests(spark, folder), {f: request_column(f) for f in book.categorical}, keep=["request_id"]
    )
    unseen = req.join(seen, ["field", "value"], "left_anti")
    return unseen.groupBy("field", "value").agg(F.count_distinct("request_id").alias("requests"))


# ---------------------------------------------------------------- models

@dataclass
class FittedModel:
    """A fitted census model and, once asked for, its node and path tables."""

    model: TreeModel
    book: Codebook
    folder: str
    tables: tuple[DataFrame, DataFrame] | None = None
    predictions: DataFrame | None = None

    def tree_tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """(described nodes, paths), written to the shared folder on first use."""
        if self.tables is None:
            self.tables = explain.tree_tables(spark, self.model)
        return self.tables


_FITTED: dict[tuple, Any] = {}


def _cached(spark: SparkSession, folder: str, kind: str, build: Callable[[], Any]) -> Any:
    key = (*input_state(spark, folder, "census_lines"), kind)
    if key not in _FITTED:
        _FITTED[key] = build()
    return _FITTED[key]


# Model settings: (kind, excluded fields, forest?, trees, depth, minimum bins).
TREE = ("tree", EXCLUDED, False, 1, 5, 42)
FOREST = ("forest", EXCLUDED, True, 50, 10, 100)
NOTEBOOK_TREE = ("notebook_tree", (), False, 1, 6, 50)
NOTEBOOK_FOREST = ("notebook_forest", (), True, 20, 5, 42)


def fitted(spark: SparkSession, folder: str, settings=TREE) -> FittedModel:
    """The census model of ``settings``, fitted on the valid train records once per application."""
    kind, excluded, forest, trees, depth, bins = settings

    def build():
        book = read_codebook(spark, folder)
        spec = book.spec(excluded)
        train = _train(spark, folder)
        if forest:
            model = fit_forest(train, spec, num_trees=trees, max_depth=depth, max_bins=bins, seed=1, key="line_id")
        else:
            model = fit_tree(train, spec, max_depth=depth, max_bins=bins, seed=1, key="line_id")
        return FittedModel(model, book, folder)

    return _cached(spark, folder, kind, build)


def _test(spark: SparkSession, folder: str) -> DataFrame:
    return valid_records(spark, folder).where(F.col("batch") == "test")


def scored_test(spark: SparkSession, folder: str, settings=TREE) -> DataFrame:
    fm = fitted(spark, folder, settings)
    return fm.model.score(_test(spark, folder))


def _predictions(spark: SparkSession, folder: str, settings) -> DataFrame:
    """The model's prediction of every test record, scored and written on first use; all reports read it."""
    fm = fitted(spark, folder, settings)
    if fm.predictions is None:
        scored = scored_test(spark, folder, settings).select(
            "line_id", "label", "prediction", "predicted_label", vector_to_array("probability").alias("probability")
        )
        fm.predictions = written(scored, "census-predictions")
    return fm.predictions


def census_tree_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of the census tree (depth 5, 42+ bins, 11 features)."""
    return _predictions(spark, folder, TREE)


def census_forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of the census forest (50 trees, depth 10, 100+ bins)."""
    return _predictions(spark, folder, FOREST)


def census_tree_notebook_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of the notebook tree: all 14 fields, depth 6, 50+ bins."""
    return _predictions(spark, folder, NOTEBOOK_TREE)


def census_forest_notebook_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of the notebook forest: all 14 fields, 20 trees, depth 5, 42+ bins."""
    return _predictions(spark, folder, NOTEBOOK_FOREST)


def _accuracy(spark, folder, settings) -> DataFrame:
    return evaluate.accuracy(_predictions(spark, folder, settings), "label", "predicted_label")


def census_tree_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return _accuracy(spark, folder, TREE)


def census_forest_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return _accuracy(spark, folder, FOREST)


def _confusion(spark, folder, settings) -> DataFrame:
    return evaluate.confusion_counts(_predictions(spark, folder, settings), "label", "predicted_label", LABELS)


def census_tree_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return _confusion(spark, folder, TREE)


def census_forest_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return _confusion(spark, folder, FOREST)


def census_tree_misclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Test records the census tree gets wrong, with its probability of >40K."""
    return _misclassified(spark, folder, TREE)


def census_forest_misclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Test records the census forest gets wrong, with its probability of >40K."""
    return _misclassified(spark, folder, FOREST)


def _misclassified(spark, folder, settings) -> DataFrame:
    high = fitted(spark, folder, settings).model.class_index(HIGH)
    p_high = F.lit(0.0) if high is None else F.get("probability", F.lit(high))
    wrong = evaluate.misclassified_rows(_predictions(spark, folder, settings), "label", "predicted_label")
    return wrong.select("line_id", "label", "predicted_label", p_high.alias("p_high"))


def census_forest_confident_errors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k misclassified test records the forest was most sure about (top-k error analysis).

    Ordered by confidence in the wrong label, |p_high - 0.5|, then line_id;
    a sort with a limit plans as a per-task top-k, so only k rows per task
    reach the final merge.
    """
    wrong = _misclassified(spark, folder, FOREST)
    confidence = F.abs(F.col("p_high") - F.lit(0.5))
    return wrong.select("*", confidence.alias("confidence")).orderBy(F.col("confidence").desc(), "line_id").limit(k)


def census_error_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of the census tree per value of each categorical feature."""
    fm = fitted(spark, folder, TREE)
    scored = scored_test(spark, folder, TREE).withColumn("_err", (F.col("prediction") != F.col("indexedLabel")).cast("long"))
    long = profile.long_fields(scored, fm.model.spec.categorical, keep=["_err"])
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("_err").alias("errors")).select(
        "field", "value", "n", "errors", (F.col("errors") / F.col("n")).alias("error_rate")
    )


def census_tree_forest_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Tree and forest scored on one table of test records; right/wrong counts and agreement."""
    tree = fitted(spark, folder, TREE).model
    forest = fitted(spark, folder, FOREST).model
    test = _test(spark, folder)
    both = tree.score(forest.score(test, prefix="forest_"), prefix="tree_")
    t_ok = (F.col("tree_predicted_label") == F.col("label")).cast("long")
    f_ok = (F.col("forest_predicted_label") == F.col("label")).cast("long")
    same = (F.col("tree_predicted_label") == F.col("forest_predicted_label")).cast("double")
    return both.agg(
        F.count(F.lit(1)).alias("test_records"),
        F.coalesce(F.sum(t_ok * f_ok), F.lit(0)).alias("both_correct"),
        F.coalesce(F.sum(t_ok * (1 - f_ok)), F.lit(0)).alias("tree_only"),
        F.coalesce(F.sum((1 - t_ok) * f_ok), F.lit(0)).alias("forest_only"),
        F.coalesce(F.sum((1 - t_ok) * (1 - f_ok)), F.lit(0)).alias("neither"),
        F.avg(same).alias("agreement"),
    )


def census_tree_depth_sweep(spark: SparkSession, folder: str, depths: Sequence[int] = tuple(range(1, 11))) -> DataFrame:
    """Error of the census tree at each maximum depth, to choose the depth the jobs use.

    A fifth of the train records, by hash of line_id, is held out and scored;
    the test records take no part in the choice. The dictionaries are fitted once; one persisted training input feeds a
    multi-model fit (one tree per depth), and all trees score the held-out records
    in a single projection followed by one aggregate.
    Output: max_depth, nodes, held_out_records, correct, accuracy, error.
    """
    book = read_codebook(spark, folder)
    spec = book.spec()
    sides = hash_split(_train(spark, folder), "line_id", 0.8, seed=100, column="_side")
    train = sides.where("_side = 'train'")
    stages = feat.featurizer(spec, train)
    bins = feat.bins_needed(feat.category_labels(stages), 42)
    data = deal_by_key(stages.transform(train).select("line_id", "features", "indexedLabel"), "line_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tree = DecisionTreeClassifier(labelCol="indexedLabel", featuresCol="features", maxBins=bins, seed=1)
        fitted_models = dict(tree.fitMultiple(data, [{tree.maxDepth: d} for d in depths]))
    finally:
        data.unpersist()
    scored = feat.relax_label_indexer(stages).transform(sides.where("_side = 'test'")).select("features", "indexedLabel")
    for i, d in enumerate(depths):
        m = fitted_models[i]
        m.setPredictionCol(f"_p{d}").setRawPredictionCol(f"_r{d}").setProbabilityCol(f"_q{d}")
        scored = m.transform(scored).drop(f"_r{d}", f"_q{d}")
    sums = scored.agg(
        F.count(F.lit(1)).alias("held_out_records"),
        *[F.coalesce(F.sum((F.col(f"_p{d}") == F.col("indexedLabel")).cast("long")), F.lit(0)).alias(f"_c{d}") for d in depths],
    )
    rows = [
        F.struct(F.lit(d).alias("max_depth"), F.lit(int(fitted_models[i].numNodes)).alias("nodes"), F.col(f"_c{d}").alias("correct"))
        for i, d in enumerate(depths)
    ]
    long = sums.select("held_out_records", F.explode(F.array(*rows)).alias("_d")).select("_d.max_depth", "_d.nodes", "held_out_records", "_d.correct")
    acc = F.try_divide(F.col("correct").cast("double"), F.col("held_out_records"))
    return long.select("max_depth", "nodes", "held_out_records", "correct", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error"))


def census_forest_size_sweep(spark: SparkSession, folder: str, sizes: Sequence[int] = (10, 20, 50, 100)) -> DataFrame:
    """Test error and fit time of census forests (depth 10, 100+ bins) of several sizes.

    The dictionaries are fitted once and one persisted training input feeds
    every forest; all forests score the test records in one projection and
    one aggregate. Output: num_trees, fit_seconds, test_records, correct,
    accuracy, test_error.
    """
    book = read_codebook(spark, folder)
    spec = book.spec()
    train = _train(spark, folder)
    stages = feat.featurizer(spec, train)
    bins = feat.bins_needed(feat.category_labels(stages), 100)
    data = deal_by_key(stages.transform(train).select("line_id", "features", "indexedLabel"), "line_id").persist(StorageLevel.MEMORY_AND_DISK)
    models, seconds = {}, {}
    try:
        data.count()  # fills the cache, so that no fit is timed with it
        for n in sizes:
            start = time.perf_counter()
            models[n] = RandomForestClassifier(
                labelCol="indexedLabel", featuresCol="features", numTrees=n, maxDepth=10, maxBins=bins,
                seed=1, maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10,
            ).fit(data)
            seconds[n] = time.perf_counter() - start
    finally:
        data.unpersist()
    scored = feat.relax_label_indexer(stages).transform(_test(spark, folder)).select("features", "indexedLabel")
    for n in sizes:
        models[n].setPredictionCol(f"_p{n}").setRawPredictionCol(f"_r{n}").setProbabilityCol(f"_q{n}")
        scored = models[n].transform(scored).drop(f"_r{n}", f"_q{n}")
    sums = scored.agg(
        F.count(F.lit(1)).alias("test_records"),
        *[F.coalesce(F.sum((F.col(f"_p{n}") == F.col("indexedLabel")).cast("long")), F.lit(0)).alias(f"_c{n}") for n in sizes],
    )
    rows = [
        F.struct(F.lit(n).alias("num_trees"), F.lit(round(seconds[n], 3)).alias("fit_seconds"), F.col(f"_c{n}").alias("correct"))
        for n in sizes
    ]
    long = sums.select("test_records", F.explode(F.array(*rows)).alias("_s")).select(
        "_s.num_trees", "_s.fit_seconds", "test_records", "_s.correct"
    )
    acc = F.try_divide(F.col("correct").cast("double"), F.col("test_records"))
    return long.select("num_trees", "fit_seconds", "test_records", "correct", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("test_error"))


def _expanded(spark, folder, settings) -> DataFrame:
    fm = fitted(spark, folder, settings)
    scored = expand_scores(scored_test(spark, folder, settings), len(fm.model.labels))
    return scored.select("line_id", "label", "prediction", "rawPrediction0", "rawPrediction1", "score0", "score1")


def census_expanded_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Raw class counts and probabilities of the census tree as plain columns per test record."""
    return _expanded(spark, folder, TREE)


def census_forest_expanded_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Summed per-tree probabilities and forest probabilities as plain columns per test record."""
    return _expanded(spark, folder, FOREST)


def census_mean_score_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tree probability of >40K per value of each categorical feature, over the test records.

    The data behind a per-category score chart: (field, value, n, mean_p_high).
    """
    fm = fitted(spark, folder, TREE)
    scored = scored_test(spark, folder, TREE).withColumn("_p", class_probability("probability", fm.model.class_index(HIGH)))
    long = profile.long_fields(scored, fm.model.spec.categorical, keep=["_p"])
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"), F.avg("_p").alias("mean_p_high"))


def census_forest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every node of every forest tree: split, impurity, gain, bootstrap class counts and label."""
    described, paths = fitted(spark, folder, FOREST).tree_tables(spark)
    return explain.node_report(described, paths)


def census_tree_importances(spark: SparkSession, folder: str) -> DataFrame:
    return explain.feature_importances(spark, fitted(spark, folder, TREE).model)


def census_forest_importances(spark: SparkSession, folder: str) -> DataFrame:
    return explain.feature_importances(spark, fitted(spark, folder, FOREST).model)


def _rules(spark, folder, settings) -> DataFrame:
    described, paths = fitted(spark, folder, settings).tree_tables(spark)
    return explain.leaf_rules(described, paths)


def census_tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The census tree as one row per node."""
    described, paths = fitted(spark, folder, TREE).tree_tables(spark)
    return explain.node_report(described, paths).drop("tree_id")


def census_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _rules(spark, folder, TREE).select("rule", "depth", "prediction", "train_rows")


def census_forest_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _rules(spark, folder, FOREST).select("tree_id", "rule", "depth", "prediction")


def census_notebook_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _rules(spark, folder, NOTEBOOK_TREE).select("rule", "depth", "prediction", "train_rows")


def census_notebook_forest_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _rules(spark, folder, NOTEBOOK_FOREST).select("tree_id", "rule", "depth", "prediction")


def census_leaf_support(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test records per census tree leaf, with how many of them the leaf gets right."""
    fm = fitted(spark, folder, TREE)
    rules = _rules(spark, folder, TREE).select("leaf_index", "rule", "prediction")
    recs = valid_records(spark, folder)
    # One pass over the records; what follows has a few rows per leaf.
    counts = fm.model.score(recs).groupBy("leaf", "batch", "label").agg(F.count(F.lit(1)).alias("n"))
    train, test = F.col("batch") == "train", F.col("batch") == "test"
    judged = counts.join(F.broadcast(rules.select(F.col("leaf_index").alias("leaf"), "prediction")), "leaf")
    per_leaf = judged.groupBy("leaf").agg(
        F.sum(F.when(train, F.col("n"))).alias("train_rows"),
        F.sum(F.when(train & (F.col("label") == HIGH), F.col("n"))).alias("train_high"),
        F.sum(F.when(test, F.col("n"))).alias("test_rows"),
        F.sum(F.when(test & (F.col("label") == F.col("prediction")), F.col("n"))).alias("test_correct"),
    )
    return (
        F.broadcast(rules).join(per_leaf, rules["leaf_index"] == per_leaf["leaf"], "left")
        .select(
            "rule",
            F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
            F.coalesce("train_high", F.lit(0)).alias("train_high"),
            F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
            F.coalesce("test_correct", F.lit(0)).alias("test_correct"),
        )
    )


def _grids(fm: FittedModel, fields: Sequence[str]) -> dict[str, list[str]]:
    """Grid of each field: its distinct training values, i.e. its fitted dictionary."""
    labels = fm.model.category_labels
    return {f: sorted(labels[f]) for f in fields}


def _counterfactual(spark, folder, settings) -> DataFrame:
    fm = fitted(spark, folder, settings)
    test = _test(spark, folder)
    return explain.counterfactual_scores(fm.model, test, _grids(fm, PD_FIELDS), "line_id", HIGH)


def census_counterfactual_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every test record scored again with education, then marital status, set to each training value."""
    return _counterfactual(spark, folder, TREE)


def _partial_dependence(spark, folder, settings, correct_only: bool = False) -> DataFrame:
    fm = fitted(spark, folder, settings)
    return explain.dependence_by_cells(fm.model, _test(spark, folder), _grids(fm, PD_FIELDS), HIGH, correct_only)


def census_partial_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tree probability of >40K per value of education and of marital status, over all test records."""
    return _partial_dependence(spark, folder, TREE)


def census_partial_dependence_correct_only(spark: SparkSession, folder: str) -> DataFrame:
    """The biased curve: only counterfactual rows predicted as the record's own true label."""
    return _partial_dependence(spark, folder, TREE, correct_only=True)


def census_forest_partial_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Mean forest probability of >40K per value of education and of marital status."""
    return _partial_dependence(spark, folder, FOREST)


# ---------------------------------------------------------------- surrogate

def surrogate(spark: SparkSession, folder: str) -> FittedModel:
    """A depth-5 tree fitted on the train records relabelled with the forest's predictions.

    It reuses the forest's fitted dictionaries and label index, so both
    models' class indexes agree.
    """
    forest = fitted(spark, folder, FOREST)

    def build():
        train = forest.model.score(_train(spark, folder)).select(
            *[c for c in _train(spark, folder).columns], F.col("prediction").alias("surrogate_label")
        )
        model = fit_tree(
            train, forest.model.spec, max_depth=5, max_bins=42, seed=1,
            stages=forest.model.stages, labels=forest.model.labels, label_col="surrogate_label",
            key="line_id",
        )
        return FittedModel(model, forest.book, folder)

    return _cached(spark, folder, "surrogate", build)


def census_surrogate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Forest and surrogate predictions side by side for each test record, scored once."""
    forest, tree = fitted(spark, folder, FOREST).model, surrogate(spark, folder)
    if tree.predictions is None:
        both = tree.model.score(forest.score(_test(spark, folder), prefix="forest_"), prefix="surrogate_")
        both = both.select("line_id", "label", "forest_prediction", "surrogate_prediction")
        tree.predictions = written(both, "surrogate-predictions")
    return tree.predictions


def census_surrogate_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Forest accuracy, surrogate agreement and both R^2 forms, from one aggregate.

    Writes the surrogate's confusion against the forest, its rules and its importances under ``out``.
    """
    write_reports(spark, folder, out or fresh_path(spark, "census-surrogate-job"), {
        "confusion": census_surrogate_confusion, "rules": census_surrogate_rules,
        "importances": census_surrogate_importances,
    })
    forest = fitted(spark, folder, FOREST).model
    scores = census_surrogate_scores(spark, folder)
    label_idx = F.when(F.col("label") == F.lit(forest.labels[0]), 0.0)
    for i, v in enumerate(forest.labels):
        label_idx = label_idx.when(F.col("label") == F.lit(v), float(i))
    with_truth = scores.withColumn("_truth", label_idx)
    accuracy = F.avg((F.col("_truth") == F.col("forest_prediction")).cast("double"))
    fid = explain.fidelity(with_truth, "forest_prediction", "surrogate_prediction", extra={"forest_accuracy": accuracy})
    return fid.select("forest_accuracy", "agreement", "r2", "r2_surrogate_centered")


def census_surrogate_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate against forest labels on the test records, zero-filled, never the forest's own matrix."""
    forest = fitted(spark, folder, FOREST).model
    labels = feat.lit_array(forest.labels)
    scores = census_surrogate_scores(spark, folder).select(
        F.get(labels, F.col("forest_prediction").cast("int")).alias("forest_label"),
        F.get(labels, F.col("surrogate_prediction").cast("int")).alias("surrogate_label"),
    )
    return evaluate.confusion_counts(scores, "forest_label", "surrogate_label", LABELS, names=("forest_label", "surrogate_label"))


def census_surrogate_rules(spark: SparkSession, folder: str) -> DataFrame:
    described, paths = surrogate(spark, folder).tree_tables(spark)
    return explain.leaf_rules(described, paths).select("rule", "depth", "prediction", "train_rows")


def census_surrogate_importances(spark: SparkSession, folder: str) -> DataFrame:
    return explain.feature_importances(spark, surrogate(spark, folder).model)


# ---------------------------------------------------------------- feature vectors and requests

def _feature_stages(spark: SparkSession, folder: str) -> PipelineModel:
    """The stages that make the census tree's feature vectors; their dictionaries need no tree."""

    def build():
        spec = read_codebook(spark, folder).spec(EXCLUDED)
        return feat.relax_label_indexer(feat.featurizer(spec, _train(spark, folder)))

    return _cached(spark, folder, "feature_stages", build)


def census_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven-slot feature vector and label index of every valid record (train dictionaries)."""
    out = _feature_stages(spark, folder).transform(valid_records(spark, folder))
    return out.select("line_id", "batch", vector_to_array("features").alias("features"), "indexedLabel")


def request_records(requests: DataFrame, book: Codebook) -> DataFrame:
    """Scoring requests with survey field names; numbers as doubles."""
    cols = [F.col(c) for c in ("request_id", "client", "requested_at", "received_at")]
    for name, kind in zip(book.names, book.kinds):
        if kind == "label":
            continue
        src = F.col(request_column(name))
        cols.append((src.cast("double") if kind == "continuous" else src).alias(name))
    return requests.select(*cols)


def scorable(df: DataFrame, spec: FeatureSpec) -> Column:
    ok = F.lit(True)
    for c in spec.continuous:
        ok = ok & F.col(c).isNotNull()
    return ok


def rejection_reason(spec: FeatureSpec) -> Column:
    """Why a request cannot be scored: the first continuous feature that is null."""
    reason = F.lit(None).cast("string")
    for c in reversed(spec.continuous):
        reason = F.when(F.col(c).isNull(), F.lit(f"missing {c}")).otherwise(reason)
    return reason


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring requests, retries counted once, with the survey's field names."""
    return request_records(_requests(spark, folder), read_codebook(spark, folder))


def census_request_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vector of every scorable request, built with the training dictionaries."""
    reqs = requests(spark, folder)
    kept = reqs.where(scorable(reqs, read_codebook(spark, folder).spec(EXCLUDED)))
    return _feature_stages(spark, folder).transform(kept).select("request_id", vector_to_array("features").alias("features"))


def score_requests(model: TreeModel, requests: DataFrame) -> DataFrame:
    """(request_id, client, predicted_label, p_high) of scorable request records."""
    scored = model.score(requests)
    return scored.select(
        "request_id", "client", "predicted_label",
        class_probability("probability", model.class_index(HIGH)).alias("p_high"),
    )


def census_requests_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted income band of every scorable request, retries counted once."""
    fm = fitted(spark, folder, TREE)
    reqs = request_records(_requests(spark, folder), fm.book)
    return score_requests(fm.model, reqs.where(scorable(reqs, fm.model.spec)))


def census_requests_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that cannot be scored, with the reason."""
    reqs, spec = requests(spark, folder), read_codebook(spark, folder).spec(EXCLUDED)
    return reqs.where(~scorable(reqs, spec)).select("request_id", "client", rejection_reason(spec).alias("reason"))


def census_requests_scoring_job(spark: SparkSession, folder: str, out: str | None = None,
                                model_path: str | None = None) -> DataFrame:
    """Score requests with the census tree; write predictions and rejected requests under ``out``.

    With ``model_path`` the saved model is loaded; otherwise the tree is
    fitted on the valid train records and saved under ``out/model`` first, so
    the written outputs always name the model that produced them. Returns the
    predictions table read back from where it was written.
    """
    out = out or fresh_path(spark, "requests-scoring")
    model = load_or_fit_tree(spark, folder, model_path, f"{out}/model")
    reqs = request_records(_requests(spark, folder), read_codebook(spark, folder))
    ok = scorable(reqs, model.spec)
    score_requests(model, reqs.where(ok)).write.mode("overwrite").parquet(f"{out}/predictions")
    reqs.where(~ok).select("request_id", "client", rejection_reason(model.spec).alias("reason")).write.mode(
        "overwrite"
    ).parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/predictions")


def load_or_fit_tree(spark: SparkSession, folder: str, model_path: str | None, save_to: str) -> TreeModel:
    """The saved census tree at ``model_path``, or the fitted one saved to ``save_to`` and loaded back."""
    if model_path:
        return load_tree_model(spark, model_path)
    fitted(spark, folder, TREE).model.save(save_to)
    return load_tree_model(spark, save_to)


def score_record(spark: SparkSession, folder: str, record: dict, settings=NOTEBOOK_TREE) -> DataFrame:
    """Score one unlabeled record given as field -> value; integer numbers are accepted."""
    fm = fitted(spark, folder, settings)
    fields = [n for n in fm.book.names if n != fm.book.label]
    schema = T.StructType([
        T.StructField(n, T.DoubleType() if n in fm.book.continuous else T.StringType()) for n in fields
    ])
    row = tuple((float(record[n]) if n in fm.book.continuous and record.get(n) is not None else record.get(n)) for n in fields)
    df = spark.createDataFrame([row], schema)
    scored = fm.model.score(df)
    return scored.select(
        "predicted_label", class_probability("probability", fm.model.class_index(HIGH)).alias("p_high"),
        vector_to_array("probability").alias("probability"),
    )


def census_notebook_new_record(spark: SparkSession, folder: str) -> DataFrame:
    """Score every new, unlabeled request with the fourteen-field notebook tree, with its expanded scores."""
    fm = fitted(spark, folder, NOTEBOOK_TREE)
    requests = request_records(_requests(spark, folder), fm.book)
    scored = expand_scores(fm.model.score(requests.where(scorable(requests, fm.model.spec))), 2)
    return scored.select(
        "request_id", "rawPrediction0", "rawPrediction1", "score0", "score1", "prediction", "predicted_label"
    )


# ---------------------------------------------------------------- whole jobs

def write_reports(spark: SparkSession, folder: str, out: str, reports: dict) -> None:
    for name, fn in reports.items():
        fn(spark, folder).write.mode("overwrite").parquet(f"{out}/{name}")


def census_tree_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit the census tree on train, score the test extract; write every report under ``out``.

    Reports: test error, confusion matrix, importances by slot, decision rules,
    misclassified test rows, category dictionaries and partial dependence.
    """
    out = out or fresh_path(spark, "census-tree-job")
    write_reports(spark, folder, out, {
        "accuracy": census_tree_accuracy, "confusion": census_tree_confusion,
        "importances": census_tree_importances, "rules": census_tree_rules,
        "misclassified": census_tree_misclassified, "categories": census_category_mapping,
        "partial_dependence": census_partial_dependence, "predictions": census_tree_predictions,
    })
    return census_tree_predictions(spark, folder)


def census_forest_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit the census forest on train, score the test extract; write every report under ``out``."""
    out = out or fresh_path(spark, "census-forest-job")
    write_reports(spark, folder, out, {
        "accuracy": census_forest_accuracy, "confusion": census_forest_confusion,
        "importances": census_forest_importances, "rules": census_forest_rules,
        "misclassified": census_forest_misclassified, "categories": census_category_mapping,
        "partial_dependence": census_forest_partial_dependence, "predictions": census_forest_predictions,
    })
    return census_forest_predictions(spark, folder)


def _notebook_accuracy(spark, folder):
    return _accuracy(spark, folder, NOTEBOOK_TREE)


def _notebook_confusion(spark, folder):
    return _confusion(spark, folder, NOTEBOOK_TREE)


def _notebook_forest_accuracy(spark, folder):
    return _accuracy(spark, folder, NOTEBOOK_FOREST)


def _notebook_forest_confusion(spark, folder):
    return _confusion(spark, folder, NOTEBOOK_FOREST)


def _notebook_forest_importances(spark, folder):
    return explain.feature_importances(spark, fitted(spark, folder, NOTEBOOK_FOREST).model)


def census_tree_notebook_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Notebook variant: 14 fields, depth 6, 50 bins; write the reports and scored new records under ``out``."""
    out = out or fresh_path(spark, "census-tree-notebook-job")
    write_reports(spark, folder, out, {
        "accuracy": _notebook_accuracy, "confusion": _notebook_confusion,
        "age_counts": age_value_counts, "rules": census_notebook_tree_rules,
        "new_record": census_notebook_new_record,
    })
    return census_tree_notebook_predictions(spark, folder)


def census_forest_notebook_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Notebook variant: 14 fields, 20 trees of depth 5, 42 bins; write the reports under ``out``."""
    out = out or fresh_path(spark, "census-forest-notebook-job")
    write_reports(spark, folder, out, {
        "accuracy": _notebook_forest_accuracy, "confusion": _notebook_forest_confusion,
        "importances": _notebook_forest_importances, "rules": census_notebook_forest_rules,
    })
    return census_forest_notebook_predictions(spark, folder)
