"""arborist: tree classifiers on Spark, from raw delimited text to explained models.

The library prepares tables, trains decision trees and random forests with
``pyspark.ml``, scores and evaluates them, and explains them (importances,
node tables, decision rules, partial dependence, surrogate trees). Every
public function takes and returns DataFrames; only model-sized values reach
the Spark driver.
"""

from arborist.spec import FeatureSpec

__all__ = ["FeatureSpec"]
