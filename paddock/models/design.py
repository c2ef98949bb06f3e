"""Model inputs as Spark ML pipelines over the unencoded era rows.

Models never see the wide indicator columns: each categorical family is
indexed with the vocabulary learned from the era table and one-hot encoded
into a sparse vector (`StringIndexerModel` + `OneHotEncoder(dropLast=True)`
with the indexer keeping NULL or unseen levels in the dropped last slot,
so such a level encodes as all zeros).  The
encoders travel inside the fitted `PipelineModel`, which therefore scores
any table of raw rows on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.sql import DataFrame

from paddock.operators.encoding import Vocabulary

NUMERIC = ("age", "avg_laptime")


def feature_names(vocabulary: Vocabulary, numeric: Sequence[str] = NUMERIC) -> list[str]:
    return list(numeric) + vocabulary.keys()


def encoder_stages(vocabulary: Vocabulary, numeric: Sequence[str] = NUMERIC,
                   zero_fill: bool = False, output: str = "raw_features") -> list:
    """Index, one-hot encode and assemble the families and the numerics.

    With `zero_fill`, a missing numeric becomes 0.0 (the forest study's
    rule); otherwise rows with missing numerics must be filtered before."""
    stages: list = []
    families = [f for f, lvls in vocabulary.levels.items() if lvls]
    for fam in families:
        stages.append(StringIndexerModel.from_labels(
            list(vocabulary.levels[fam]), inputCol=fam, outputCol=f"{fam}__idx", handleInvalid="keep"))
    if families:
        stages.append(OneHotEncoder(inputCols=[f"{f}__idx" for f in families],
                                    outputCols=[f"{f}__vec" for f in families],
                                    dropLast=True, handleInvalid="error"))
    nums = list(numeric)
    if zero_fill:
        fills = ", ".join(f"coalesce(cast(`{c}` AS double), 0D) AS `{c}__num`" for c in nums)
        stages.append(SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__"))
        nums = [f"{c}__num" for c in nums]
    stages.append(VectorAssembler(inputCols=nums + [f"{f}__vec" for f in families],
                                  outputCol=output, handleInvalid="error"))
    return stages


def fit_pipeline(prefix: Sequence, train: DataFrame, kept: Sequence[int], estimator,
                 raw: str = "raw_features") -> PipelineModel:
    """Fit encoder stages + slicer (dropping constant features) + estimator."""
    slicer = VectorSlicer(inputCol=raw, outputCol="features", indices=list(kept))
    return Pipeline(stages=[*prefix, slicer, estimator]).fit(train)
