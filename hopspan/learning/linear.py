"""Convert fitted linear models to SQL expressions."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel


def linear_model_to_sql(model: LinearRegressionModel | LogisticRegressionModel) -> str:
    """Return SQL for the model's linear predictor over the array column `features`."""
    terms = [
        f"{float(weight)!r}D * features[{i}]"
        for i, weight in enumerate(model.coefficients)
    ]
    return " + ".join([f"{float(model.intercept)!r}D", *terms])
