"""Credit default beyond a single tree's verdict: which model to use, and where to cut its scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.operators import explain
from arborist.operators.models import class_probability
from arborist.operators.ranking import area_under_curve, threshold_curve
from arborist.operators.selection import Candidate, held_out_scores, mean_auc
from arborist.plans.credit import LABEL, SPEC, credit_model, eligible_clients
from arborist.session import fresh_path

#: In the order of preference at equal performance: simple before large, shallow before deep.
CANDIDATES = (*(Candidate(depth) for depth in (3, 5, 10)), *(Candidate(depth, trees=50) for depth in (5, 10)))
DEFAULTED = f"{LABEL} = 1"


def with_default_risk(model, clients: DataFrame) -> DataFrame:
    """Clients with ``risk``, the model's probability that they default."""
    return model.score(clients).withColumn("risk", class_probability("probability", model.class_index("1")))


def credit_default_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """What each cutoff on the credit tree's default probability would catch among the test clients, and at what cost.

    Few clients default, so the tree's own verdict at one half flags hardly anyone.
    """
    model, clients = credit_model(spark, folder)
    scored = with_default_risk(model, clients.where("split = 'test'"))
    return threshold_curve(scored, "risk", F.expr(DEFAULTED))


def credit_default_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's risk of default by the credit tree, and which columns raise or lower it by how much.

    A client's risk is that of all train clients (``base``) plus the
    contributions of the columns that the tree asks about on the client's path.
    """
    model, clients = credit_model(spark, folder)
    described, _ = explain.tree_tables(spark, model, {})
    reasons = explain.leaf_contributions(described, model.spec, model.class_index("1"))
    reasons = reasons.select(F.col("leaf_index").alias("leaf"), "base", F.col("share").alias("probability"), "features", "contributions")
    # One row per leaf.
    scored = model.score(clients).select("ID", "leaf").join(F.broadcast(reasons), "leaf")
    return scored.select("ID", "base", "probability", "features", "contributions")


def credit_model_selection_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compare trees and forests by five-fold cross-validation, and judge the best one on the test clients.

    Candidates are ranked by how well they order clients by risk, so the few
    defaults count as much as the rest. The winner is fitted anew on all train
    clients and saved under ``out/model``; only then are the test clients
    scored, once. Returns one row per candidate, as written to ``out/candidates``.
    Without a fold that has both classes, no candidate is chosen.
    """
    out = out or fresh_path(spark, "credit-model-selection")
    clients = eligible_clients(spark, folder)
    train = clients.where("split = 'train'")
    means = {r.candidate: r.mean_auc for r in mean_auc(held_out_scores(train, SPEC, CANDIDATES, "1", "ID")).collect()}
    judged = [k for k in range(len(CANDIDATES)) if means.get(k) is not None]
    best = max(judged, key=lambda k: (means[k], -k), default=None)
    test_auc = None
    if best is not None:
        model = CANDIDATES[best].fit(train, SPEC, "ID")
        model.save(f"{out}/model")
        scored = with_default_risk(model, clients.where("split = 'test'"))
        test_auc = next((r.auc for r in area_under_curve(scored, "risk", F.expr(DEFAULTED), ["split"]).collect()), None)
    rows = [
        ("tree" if c.trees == 1 else "forest", c.max_depth, means.get(k), k == best, test_auc if k == best else None)
        for k, c in enumerate(CANDIDATES)
    ]
    schema = "model string, max_depth int, mean_auc double, chosen boolean, test_auc double"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out}/candidates")
    return spark.read.parquet(f"{out}/candidates")
