"""Credit default model: unregularised logistic regression on the raw features."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from riskflow.literals import create_literal_df
from riskflow.model.dataset import feature_array
from riskflow.schema import FEATURE_COLUMNS, LABEL_COL
from riskflow.sql_text import quoted
from riskflow.storage.filesystem import Location

MAX_ITERATIONS = 10
TOLERANCE = 1e-6
DECISION_THRESHOLD = 0.5


def predicted_label(
    probability_col: str = "probability", threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 where the probability is strictly above the threshold, else 0."""
    return (col(probability_col) > threshold).cast("int")


@dataclass(frozen=True)
class DefaultModel:
    """Fitted coefficients on the original feature scale, and the mean log loss after each iteration.

    Single-class training data yields an untrained model, which has no intercept and scores every row as null.
    """

    intercept: float | None
    coefficients: dict[str, float]
    losses: list[float]

    def probability(self) -> Column:
        """Return the probability of default, or null if any feature is null. Pure SQL, so it supports streaming."""
        if self.intercept is None:
            return lit(None).cast("double")
        terms = (
            f"({coefficient!r}D) * {quoted(name)}"
            for name, coefficient in self.coefficients.items()
        )
        return expr(f"1 / (1 + exp(-(({self.intercept!r}D) + {' + '.join(terms)})))")

    def score(self, accounts: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns."""
        return accounts.withColumn("probability", self.probability()).withColumn(
            "prediction", predicted_label()
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and coefficients as a DataFrame with one row per term."""
        terms = (
            {}
            if self.intercept is None
            else {"intercept": self.intercept} | self.coefficients
        )
        return create_literal_df(
            spark, terms.items(), "term string, coefficient double"
        )

    @classmethod
    def from_terms(cls, terms_df: DataFrame) -> "DefaultModel":
        """Rebuild a model from the output of :meth:`terms`."""
        coefficients = dict(
            terms_df.select("term", "coefficient").orderBy("term").collect()
        )
        return cls(coefficients.pop("intercept", None), coefficients, [])

    def loss_history(self, spark: SparkSession) -> DataFrame:
        """Return the log loss per iteration. Iteration 0 is the intercept-only model."""
        return create_literal_df(
            spark, enumerate(self.losses), "iteration int, log_loss double"
        )

    def save(self, path: Location) -> None:
        path.create_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, path: Location) -> "DefaultModel":
        return cls(**json.loads(path.read_text()))


def fit(
    train_df: DataFrame,
    feature_cols: Sequence[str] = FEATURE_COLUMNS,
    label: str = LABEL_COL,
    weight: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DefaultModel:
    """Fit the model. Rows must have no null features and a label of 0 or 1.

    ``weight`` names an optional sample weight column.
    """
    untrained_model = DefaultModel(None, {}, [])
    if train_df.isEmpty():
        return untrained_model
    assembled_df = train_df.select(
        array_to_vector(feature_array(feature_cols)).alias("features"),
        col(label).alias("label"),
        (col(weight) if weight else lit(1)).alias("weight"),
    )
    estimator = LogisticRegression(
        maxIter=max_iterations,
        tol=TOLERANCE,
        regParam=0.0,
        family="binomial",
        weightCol="weight",
    )
    model = estimator.fit(assembled_df)
    if math.isinf(model.intercept):
        return untrained_model
    coefficients = dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    return DefaultModel(
        model.intercept, coefficients, list(model.summary.objectiveHistory)
    )
