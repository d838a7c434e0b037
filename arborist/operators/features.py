"""Feature encoding with stock ``pyspark.ml`` stages.

One multi-column ``StringIndexer`` indexes every categorical field in a
single pass; its fitted labels are the category dictionaries, exposed as a
small table. ``handle_invalid='keep'`` gives unseen and null values the extra
index k, which a tree then treats as one more category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arborist.spec import FeatureSpec

UNSEEN = "<unseen>"


def index_column(field: str) -> str:
    return f"{field}__idx"


def fit_category_indexer(train: DataFrame, fields: Sequence[str], handle_invalid: str = "keep") -> StringIndexerModel:
    """Fit one frequency-ordered dictionary per field (ties alphabetical)."""
    return StringIndexer(
        inputCols=list(fields),
        outputCols=[index_column(f) for f in fields],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    ).fit(train)


def fit_label_indexer(train: DataFrame, label: str, output: str = "indexedLabel", handle_invalid: str = "keep") -> StringIndexerModel:
    """Label values to 0..k-1, most frequent first."""
    return StringIndexer(inputCol=label, outputCol=output, stringOrderType="frequencyDesc", handleInvalid=handle_invalid).fit(train)


def assembler(spec: FeatureSpec, output: str = "features") -> VectorAssembler:
    """Categorical indexes first, then continuous values, in spec order."""
    cols = [index_column(c) for c in spec.categorical] + list(spec.continuous)
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid="error")


def featurizer(spec: FeatureSpec, train: DataFrame, handle_invalid: str = "keep", label_output: str = "indexedLabel") -> PipelineModel:
    """Fitted stages that turn a cleaned table into ``features`` (and ``indexedLabel``
    when the label column is present; the label stage skips itself otherwise).

    The label indexer is fitted strictly, so the classifier sees exactly the
    training classes; call ``relax_label_indexer`` before scoring rows whose
    label may be unseen.
    """
    stages = []
    if spec.categorical:
        stages.append(fit_category_indexer(train, spec.categorical, handle_invalid))
    if spec.label is not None:
        stages.append(fit_label_indexer(train, spec.label, label_output, handle_invalid="error"))
    stages.append(assembler(spec))
    return PipelineModel(stages)


def relax_label_indexer(model: PipelineModel) -> PipelineModel:
    """Let the fitted label indexer give an unseen label the extra index instead of failing."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and stage.isSet("inputCol"):
            stage.setHandleInvalid("keep")
    return model


def category_labels(model: PipelineModel) -> dict[str, list[str]]:
    """Field -> dictionary (index order) of the fitted category indexer."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and stage.isSet("inputCols"):
            return dict(zip(stage.getInputCols(), [list(a) for a in stage.labelsArray]))
    return {}


def label_values(model: PipelineModel) -> list[str]:
    """Label dictionary of the fitted label indexer, in index order."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and stage.isSet("inputCol"):
            return list(stage.labelsArray[0])
    raise ValueError("the pipeline has no label indexer")


def dictionary_table(spark: SparkSession, labels: dict[str, list[str]]) -> DataFrame:
    """(field, idx, value) of fitted dictionaries, plus the unseen index k per field."""
    rows = []
    for field, values in labels.items():
        rows.extend((field, float(i), v) for i, v in enumerate(values))
        rows.append((field, float(len(values)), UNSEEN))
    schema = T.StructType([
        T.StructField("field", T.StringType()),
        T.StructField("idx", T.DoubleType()),
        T.StructField("value", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def bins_needed(labels: dict[str, list[str]], minimum: int, unseen_slot: bool = True) -> int:
    """Smallest ``maxBins`` >= minimum that holds every categorical feature's values."""
    extra = 1 if unseen_slot else 0
    return max([minimum] + [len(v) + extra for v in labels.values()])


def one_hot(df: DataFrame, index_col: str, output: str, drop_last: bool = True):
    """k-1 indicator vector of an index column; the last category is all zeros."""
    return OneHotEncoder(inputCols=[index_col], outputCols=[output], dropLast=drop_last, handleInvalid="error").fit(df)


def decoder(labels: Sequence[str], input_col: str = "prediction", output: str = "predicted_label") -> IndexToString:
    """Predicted index back to its label text."""
    return IndexToString(inputCol=input_col, outputCol=output, labels=list(labels))


def slot_table(spark: SparkSession, spec: FeatureSpec) -> DataFrame:
    """(slot, field, kind) of the feature vector."""
    schema = T.StructType([
        T.StructField("slot", T.IntegerType()),
        T.StructField("field", T.StringType()),
        T.StructField("kind", T.StringType()),
    ])
    return spark.createDataFrame(spec.slots(), schema)


def index_of(values: Sequence[str], value: str) -> int | None:
    try:
        return list(values).index(value)
    except ValueError:
        return None


def lit_array(values: Sequence) -> "F.Column":
    return F.array(*[F.lit(v) for v in values])
