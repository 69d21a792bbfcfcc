"""Linear models with many categorical features: fitted by MLlib, and applied as one SQL expression.

The estimator is trained on all rows. The fitted coefficients and the encoding are then inlined into SQL,
so prediction needs no feature vectors and stays within whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NULL_CATEGORY = "null"


def fit_linear(
    df: DataFrame,
    estimator: Estimator,
    numbers: Sequence[str],
    codes: Sequence[str] = (),
    link: str = "{}",
) -> SQLTransformer | None:
    """Fit a linear model and return a persistable transformer that adds a ``prediction`` column.

    Features are SQL expressions. ``numbers`` are numeric features, with null treated as 0. ``codes`` are
    integer categorical features. Each category, including null, gets its own coefficient, and categories
    unseen in training contribute 0. ``link`` is a SQL template applied to the weighted sum.
    Returns None if ``df`` is empty.
    """
    if df.isEmpty():
        return None
    numbers = [f"coalesce(double({sql}), 0)" for sql in numbers]
    numeric_cols = {f"_number{i}": F.expr(sql) for i, sql in enumerate(numbers)}
    categorical_cols = {
        f"_code{i}": F.expr(f"coalesce(string({sql}), '{_NULL_CATEGORY}')")
        for i, sql in enumerate(codes)
    }
    stages = [
        *_build_feature_stages(list(numeric_cols), list(categorical_cols)),
        estimator,
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        df.withColumns(numeric_cols | categorical_cols)
    )
    prediction_sql = link.format(_weighted_sum_sql(pipeline_model, numbers, codes))
    return SQLTransformer(
        statement=f"SELECT *, {prediction_sql} AS prediction FROM __THIS__"
    )


def _build_feature_stages(numbers: list[str], codes: list[str]) -> list:
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in codes] for suffix in ("index", "indicators")
    )
    # Only observed categories are one-hot encoded. An all-zero feature would break the exact solver.
    encoding_stages = [
        StringIndexer(inputCols=codes, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
    ]
    assembler = VectorAssembler(
        inputCols=[*numbers, *one_hot_cols], outputCol="features"
    )
    return [*encoding_stages, assembler] if codes else [assembler]


def _weighted_sum_sql(
    pipeline_model: PipelineModel, numbers: Sequence[str], codes: Sequence[str]
) -> str:
    indexer = pipeline_model.stages[0]
    linear_model = pipeline_model.stages[-1]
    weights = (f"{weight}D" for weight in linear_model.coefficients.toArray().tolist())
    terms = [
        f"{linear_model.intercept}D",
        *(f"{next(weights)} * {sql}" for sql in numbers),
    ]
    for i, sql in enumerate(codes):
        # Categories are ordered by descending frequency, so the map lookup finds common ones first.
        category_weights = {label: next(weights) for label in indexer.labelsArray[i]}
        null_weight = category_weights.pop(_NULL_CATEGORY, "0D")
        entries = ", ".join(
            f"{code}L, {weight}" for code, weight in category_weights.items()
        )
        lookup_sql = (
            f"try_element_at(CAST(map({entries}) AS map<bigint, double>), {sql})"
        )
        terms.append(f"IF({sql} IS NULL, {null_weight}, coalesce({lookup_sql}, 0))")
    return " + ".join(terms)
