"""A logistic regression model that is saved as JSON and scored with a column expression."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, lit

from firstlight.models.evaluation import save_json
from firstlight.sources.files import Folder

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class Classifier:
    """A binary logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        regularisation: float = 0.01,
    ) -> "Classifier":
        """Fit to a boolean ``label``, using the smoothed base rate if either class is missing."""
        positives, negatives = df.agg(count_if(label), count_if(~col(label))).first()
        if not (positives and negatives):
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(df)
        model = LogisticRegression(regParam=regularisation, tol=1e-5).fit(
            assembled.select("features", col(label).cast("double").alias("label"))
        )
        return cls(
            model.intercept,
            dict(zip(features, model.coefficients.tolist(), strict=True)),
        )

    def save(self, folder: Folder) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        save_json(folder, MODEL_FILE, asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> "Classifier":
        """Load the model saved in ``folder``."""
        return cls(**folder.read_json(MODEL_FILE))

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        terms = (weight * col(name) for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
