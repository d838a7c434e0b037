"""Looking into the census tree and the survey: feature tests, group rates, population shares and score drift."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.functions.columns import unit_hash
from arborist.operators import profile
from arborist.operators.models import TreeModel, class_probability
from arborist.operators.prepare import number_rows
from arborist.plans import census
from arborist.plans.census import HIGH
from arborist.session import fresh_path, written

# ---------------------------------------------------------------- permutation importance


def own_values(records: DataFrame, columns: list[str], key: str) -> DataFrame:
    """A row per record and column: key, the column's position ``_column``, and ``_own``, where only this column is filled."""
    rows = records.select("*", F.explode(F.array(*[F.lit(k) for k in range(len(columns))])).alias("_column"))
    own = [F.when(F.col("_column") == k, F.col(f"`{c}`")).alias(c) for k, c in enumerate(columns)]
    return rows.select(key, "_column", F.struct(*own).alias("_own"))


def permuted_values(records: DataFrame, columns: list[str], key: str, seed: int) -> DataFrame:
    """Every record with the value that each column gets when it is shuffled: the records' columns and ``shuffled``.

    ``shuffled`` is a struct with a field per column. Records are numbered by
    key, the values of each column by a hash of their own, and equal numbers
    meet, so every value is kept exactly as often as before. Both numberings
    are distributed; no task sees a whole column.
    """
    places = number_rows(records, "_place", [key])
    values = own_values(records, columns, key)
    draw = F.concat_ws(":", "_column", F.col(key).cast("string"))
    dealt = number_rows(values.withColumn("_draw", unit_hash(draw, seed)), "_place", ["_draw", key], within=["_column"])
    own = [F.max(F.when(F.col("_column") == k, F.struct(F.col(f"_own.`{c}`").alias("v"))))["v"].alias(c) for k, c in enumerate(columns)]
    shuffled = dealt.groupBy("_place").agg(*own).select("_place", F.struct(*[f"`{c}`" for c in columns]).alias("shuffled"))
    return places.join(shuffled, "_place").drop("_place")


def permutation_importances(model: TreeModel, records: DataFrame, key: str, seed: int = 100) -> DataFrame:
    """The accuracy that a model loses on ``records`` when one feature is shuffled among them.

    Columns: feature, accuracy, shuffled_accuracy and importance, their
    difference. Without records they are null. All features are scored in one
    pass, in which each record appears once as it is and once per feature.
    """
    features = list(model.spec.features)
    narrow = written(records.select(key, model.spec.label, *features), "permutation-records")
    cases = F.explode(F.array(F.lit(None).cast("string"), *map(F.lit, features))).alias("feature")
    cases = permuted_values(narrow, features, key, seed).select("*", cases)
    replaced = {c: F.when(F.col("feature") == c, F.col(f"shuffled.`{c}`")).otherwise(F.col(c)) for c in features}
    scored = model.score(cases.withColumns(replaced).drop("shuffled"))
    share = F.avg((F.col("prediction") == F.col("indexedLabel")).cast("double"))
    shares = {r.feature: r.share for r in scored.groupBy("feature").agg(share.alias("share")).collect()}
    whole = shares.get(None)
    rows = [(f, whole, shares.get(f), None if whole is None else whole - shares[f]) for f in features]
    return records.sparkSession.createDataFrame(
        rows, "feature string, accuracy double, shuffled_accuracy double, importance double"
    )


def census_permutation_importances(spark: SparkSession, folder: str) -> DataFrame:
    """What each feature is worth to the census tree on the test records, to check its impurity-based importances."""
    model = census.fitted(spark, folder).model
    return permutation_importances(model, census.valid_records(spark, folder).where("batch = 'test'"), "line_id")


# ---------------------------------------------------------------- groups and their subtotals


def census_group_fairness(spark: SparkSession, folder: str) -> DataFrame:
    """How often the census tree selects and errs per sex and race, with subtotals.

    A null stands for all values of a column. Test records are counted once,
    by what they are and what was predicted; the subtotals add up those counts.
    """
    scored = census.scored_test(spark, folder)
    high, chosen = F.col("label") == HIGH, F.col("predicted_label") == HIGH
    counts = scored.groupBy("sex", "race", high.alias("high"), chosen.alias("chosen")).agg(F.count("*").alias("n"))
    sums = counts.cube("sex", "race").agg(
        F.sum("n").alias("n"),
        *[
            F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0)).alias(name)
            for name, condition in {"actual_high": "high", "selected": "chosen", "hits": "high AND chosen"}.items()
        ],
    )
    return sums.select(
        "sex", "race", "n", "actual_high",
        (F.col("selected") / F.col("n")).alias("selection_rate"),
        F.try_divide("hits", "actual_high").alias("true_positive_rate"),
        F.try_divide(F.col("selected") - F.col("hits"), F.col("n") - F.col("actual_high")).alias("false_positive_rate"),
    )


def census_population_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """How many people earn >40K by education and sex, with subtotals; each record stands for `fnlwgt` people.

    A null stands for all values of a column.
    """
    people = F.col("fnlwgt")
    groups = census.valid_records(spark, folder).groupBy("education", "sex").agg(
        F.count("*").alias("records"), F.sum(people).alias("people"),
        F.sum(F.when(F.col("label") == HIGH, people).otherwise(0.0)).alias("high_people"),
    )
    sums = groups.cube("education", "sex").agg(*[F.sum(c).alias(c) for c in ("records", "people", "high_people")])
    return sums.withColumn("high_share", F.try_divide("high_people", "people"))


# ---------------------------------------------------------------- redundant values and fields


def census_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Categories that differ from a more frequent one only in case or outer white space, to merge before training.

    Counted over all valid records and scoring requests. Of equally frequent spellings, the first is the standard.
    """
    fields = census.read_codebook(spark, folder).categorical
    tables = [census.valid_records(spark, folder), census.requests(spark, folder)]
    long = reduce(DataFrame.unionByName, [profile.long_fields(t, fields) for t in tables]).where("value IS NOT NULL")
    counts = long.groupBy("field", "value").agg(F.count("*").alias("n"))
    counts = counts.withColumn("_same", F.lower(F.btrim("value", F.lit(" \t\n\r\v\f"))))
    best = counts.groupBy("field", "_same").agg(F.min(F.struct((-F.col("n")).alias("n"), "value")).alias("best"))
    best = best.select("field", "_same", F.col("best.value").alias("standard"), (-F.col("best.n")).alias("standard_n"))
    return counts.join(best, ["field", "_same"]).where("value <> standard").select("field", "value", "standard", "n", "standard_n")


def coded_pairs(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Every record's values x and y of each two fields a and b, given by position; a field also pairs with itself.

    Values are 64-bit hashes: numbers group several times faster than text, and
    the chance that any two of a million values share one is below 1e-7.
    """
    kinds = dict(records.dtypes)
    # Adding 0.0 makes -0.0 and 0.0 one number.
    values = [F.col(f"`{f}`") + F.lit(0.0) if kinds[f] == "double" else F.col(f"`{f}`") for f in fields]
    hashes = F.array(*[F.xxhash64(v.isNull(), v) for v in values]).alias("_hashes")
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in range(len(fields)) for b in range(a, len(fields))]
    long = records.select(hashes).select("_hashes", F.inline(F.array(*pairs)))
    return long.select("a", "b", F.get("_hashes", "a").alias("x"), F.get("_hashes", "b").alias("y"))


def associations(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """How much of each field's uncertainty goes when another one is known: (field, given, explained), from 0 to 1.

    One pass counts the values of every field and pair of fields; a sum of
    n ln n for each of them is all that entropies need. A field with a single
    value has no uncertainty and a null result, as all have without records.
    """
    counts = coded_pairs(records, fields).groupBy("a", "b", "x", "y").agg(F.count("*").alias("n"))
    sums = counts.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.log("n")).alias("nlogn")).collect()
    spread = {frozenset((fields[r.a], fields[r.b])): r.nlogn for r in sums}
    whole = sums[0].n * math.log(sums[0].n) if sums else 0.0
    rows = []
    for field, given in permutations(fields, 2):
        explained = None
        # A constant field's sum equals the whole but for rounding.
        if sums and whole - spread[frozenset((field,))] > 1e-9 * whole:
            left = spread[frozenset((given,))] - spread[frozenset((field, given))]
            explained = min(1.0, 1 - left / (whole - spread[frozenset((field,))]))
            explained = 0.0 if explained < 1e-9 else explained
        rows.append((field, given, explained))
    return records.sparkSession.createDataFrame(rows, "field string, given string, explained double")


def census_field_associations(spark: SparkSession, folder: str) -> DataFrame:
    """How far each survey field determines each other one among the train records, to find redundant features."""
    fields = [f for f in census.read_codebook(spark, folder).names if f != "fnlwgt"]
    return associations(census.valid_records(spark, folder).where("batch = 'train'"), fields)


# ---------------------------------------------------------------- drift of scores

BANDS = 10
#: Shares below this count as it, so that a band that one side lacks has a finite weight.
LEAST_SHARE = 0.0001


def monday_of(moment: Column) -> Column:
    """The Monday (UTC) of a timestamp's week, whatever the session's time zone."""
    days = F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int")
    # Day 0 of the epoch was a Thursday.
    return F.date_add(F.lit("1970-01-01").cast("date"), days - F.pmod(days + 3, F.lit(7)))


def score_band(probability: Column) -> Column:
    """The tenth of [0, 1] that a probability falls into, from 0; each begins at its lower end."""
    return reduce(lambda a, b: a + b, [(probability >= k / BANDS).cast("int") for k in range(1, BANDS)])


def drift_index(counts: Column, reference: list[int]) -> Column:
    """Population stability index of an array of counts per band against reference counts; null without any counts."""
    total, all_reference = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b), max(1, sum(reference))
    terms = []
    for band, n in enumerate(reference):
        actual = F.greatest(F.get(counts, F.lit(band)) / F.when(total > 0, total), F.lit(LEAST_SHARE))
        actual = F.when(total > 0, actual)
        expected = max(n / all_reference, LEAST_SHARE)
        terms.append((actual - expected) * F.log(actual / expected))
    return reduce(lambda a, b: a + b, terms)


def weekly_monitor(model: TreeModel, train: DataFrame, requests: DataFrame) -> DataFrame:
    """Per week of request time: requests, rejects, and how the scores compare with those of the train records.

    Columns: week_start, requests, rejected, high_share, mean_p_high and psi.
    """
    band = score_band(F.col("p_high")).alias("band")
    p_high = class_probability("probability", model.class_index(HIGH)).alias("p_high")
    found = {r.band: r["count"] for r in model.score(train).select(p_high).groupBy(band).count().collect()}
    reference = [found.get(k, 0) for k in range(BANDS)]

    week = monday_of(F.col("requested_at")).alias("week_start")
    usable = census.scorable(requests, model.spec)
    rejected = requests.where(~usable).groupBy(week).agg(F.count("*").alias("rejected"))
    scored = model.score(requests.where(usable)).select(week, p_high, (F.col("predicted_label") == HIGH).alias("high"))
    weekly = scored.groupBy("week_start").agg(
        F.count("*").alias("scored"), F.avg(F.col("high").cast("double")).alias("high_share"), F.avg("p_high").alias("mean_p_high"),
        F.array(*[F.count_if(score_band(F.col("p_high")) == k) for k in range(BANDS)]).alias("bands"),
    )
    # A row per week on both sides.
    rejects, total = F.coalesce("rejected", F.lit(0)), F.coalesce("scored", F.lit(0))
    return weekly.join(rejected, "week_start", "full").select(
        "week_start", (total + rejects).alias("requests"), rejects.alias("rejected"), "high_share", "mean_p_high",
        drift_index(F.col("bands"), reference).alias("psi"),
    )


def census_scoring_monitor_job(
    spark: SparkSession, folder: str, out: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Watch the deployed census tree week by week; writes the table under ``out/weekly``.

    With ``model_path`` the saved model is watched, otherwise the one fitted on the train records.
    """
    out = out or fresh_path(spark, "scoring-monitor")
    model = census.load_or_fit_tree(spark, folder, model_path, f"{out}/model")
    train = census.valid_records(spark, folder).where("batch = 'train'")
    weekly_monitor(model, train, census.requests(spark, folder)).write.parquet(f"{out}/weekly")
    return spark.read.parquet(f"{out}/weekly")
