"""Models that predict employer type, sector and salary where the keyword rules give no result.

Text is featurized with the hashing trick, which bounds the model size without dropping any words.
Training runs until the loss converges.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    avg,
    col,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    sort_array,
    transform,
    when,
    xxhash64,
)

from civicroles.functions.expressions import constant
from civicroles.functions.text import or_empty, words
from civicroles.operators import softmax

HOLDOUT_MODULUS = 5
TOLERANCE = 1e-3
# Training should stop well before this limit; a fit that reaches it is reported as not converged.
MAX_ITERATIONS = 1000
MAX_WEIGHTS = 2**24

_CONVERGENCE_PARAMS = {"tol": TOLERANCE, "maxIter": MAX_ITERATIONS}


def hash_width(rows: DataFrame, num_vectors: int = 1) -> int:
    """Return the number of hash features: at least twice the distinct ``terms``, capped to limit model size."""
    num_terms = (
        rows.select(explode("terms").alias("term"))
        .agg(approx_count_distinct("term"))
        .first()[0]
    )
    return 2 ** min(2 * num_terms + 255, (MAX_WEIGHTS - 1) // num_vectors).bit_length()


def prefix_terms(name: str, terms: Column) -> Column:
    """Format each term as 'name:term', so the same word is a separate feature in each column."""
    return transform(terms, lambda term: concat(lit(f"{name}:"), term))


@dataclass(frozen=True)
class Learner(ABC):
    """Base class for models that predict one column of ``jobs`` from other columns."""

    name: str
    label: str
    """SQL expression for the target value, null for unlabelled rows."""
    prediction: str
    texts: Sequence[str]
    """Text feature columns, tokenized into words."""
    categories: Sequence[str] = ()
    """Categorical feature columns, each used as a single term."""

    def examples(self, jobs: DataFrame) -> DataFrame:
        """Return each row's ``terms`` and ``label``, with a ``held_out`` flag based on the hash of its id."""
        terms = [
            words(or_empty(self.texts[0])),
            *(prefix_terms(name, words(or_empty(name))) for name in self.texts[1:]),
            *(
                prefix_terms(name, array(lower(or_empty(col(name).cast("string")))))
                for name in self.categories
            ),
        ]
        is_held_out = col("label").isNotNull() & (
            pmod(xxhash64("id"), lit(HOLDOUT_MODULUS)) == 0
        )
        labelled = jobs.select(
            "id", expr(self.label).alias("label"), concat(*terms).alias("terms")
        )
        return labelled.withColumn("held_out", is_held_out)

    def fit(self, examples: DataFrame) -> PipelineModel:
        """Train on the labelled examples outside the holdout set."""
        train_df = examples.filter("label is not null and not held_out")
        if train_df.isEmpty():
            raise ValueError(f"{self.name} needs training rows")
        return PipelineModel(self._fit_stages(train_df))

    def convergence(self, model: PipelineModel) -> dict[str, Column]:
        """Return the ``iterations`` count and ``converged`` flag of a freshly trained model."""
        iterations = model.stages[1].summary.totalIterations
        return {
            "iterations": lit(iterations),
            "converged": lit(iterations < MAX_ITERATIONS),
        }

    def predict(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Return a prediction for every example, along with its ``label`` and ``held_out`` flag."""
        return model.transform(examples).select(
            "id", "label", "held_out", *self._predictions()
        )

    @abstractmethod
    def quality(self) -> Mapping[str, Column]:
        """Return aggregate expressions that compute holdout evaluation metrics from scored rows."""

    @abstractmethod
    def _fit_stages(self, train_df: DataFrame) -> list: ...

    @abstractmethod
    def _predictions(self) -> list[Column]: ...


class Classifier(Learner):
    """Multinomial logistic regression that reports the predicted class's probability as ``confidence``."""

    def quality(self) -> Mapping[str, Column]:
        is_correct = when(
            col("held_out"), (col("label") == col(self.prediction)).cast("double")
        )
        return {
            "held_out_rows": count_if("held_out"),
            "accuracy": avg(is_correct),
            "mean_confidence": avg(when(col("held_out"), col("confidence"))),
        }

    def _fit_stages(self, train_df: DataFrame) -> list:
        classes = train_df.agg(sort_array(collect_set("label"))).first()[0]
        class_index = (
            array_position(constant(classes, "array<string>"), col("label")) - 1
        )
        hashing_tf = _build_hashing_tf(train_df, len(classes))
        regression = LogisticRegression(
            labelCol="class_no",
            family="multinomial",
            regParam=0.04,
            **_CONVERGENCE_PARAMS,
        )
        features_df = hashing_tf.transform(train_df).withColumn("class_no", class_index)
        return [
            hashing_tf,
            softmax.fit(
                regression, features_df, hashing_tf.getNumFeatures(), len(classes)
            ),
            IndexToString(
                inputCol="prediction", outputCol=self.prediction, labels=classes
            ),
        ]

    def _predictions(self) -> list[Column]:
        return [
            col(self.prediction),
            F.round(array_max(vector_to_array("probability")), 6).alias("confidence"),
        ]


class Regressor(Learner):
    """Ridge regression on the log of a positive target, so feature effects are multiplicative, not additive."""

    def quality(self) -> Mapping[str, Column]:
        abs_error = when(col("held_out"), F.abs(col("label") - col(self.prediction)))
        return {
            "held_out_rows": count_if("held_out"),
            "mean_absolute_error": avg(abs_error),
        }

    def _fit_stages(self, train_df: DataFrame) -> list:
        hashing_tf = _build_hashing_tf(train_df, 1)
        regression = LinearRegression(
            labelCol="log_label", solver="l-bfgs", regParam=0.01, **_CONVERGENCE_PARAMS
        )
        return [
            hashing_tf,
            regression.fit(
                hashing_tf.transform(train_df).withColumn("log_label", log("label"))
            ),
        ]

    def _predictions(self) -> list[Column]:
        clamped = least(greatest("prediction", lit(0.0)), lit(700.0))
        return [F.round(exp(clamped), 2).alias(self.prediction)]


def _build_hashing_tf(train_df: DataFrame, num_vectors: int) -> HashingTF:
    return HashingTF(
        numFeatures=hash_width(train_df, num_vectors),
        binary=True,
        inputCol="terms",
        outputCol="features",
    )


ORG_TYPE_CLASSIFIER = Classifier(
    name="org_type",
    label="if(organization_type in ('federal', 'state', 'local', 'nonprofit'), organization_type, null)",
    prediction="predicted_type",
    texts=("description", "organization", "title"),
)

SECTOR_CLASSIFIER = Classifier(
    name="sector",
    label="nullif(sector, '')",
    prediction="predicted_sector",
    texts=("description", "title"),
)

# Yearly amounts below 10,000 are mislabelled hourly or monthly pay.
SALARY = Regressor(
    name="salary",
    label="if(salary_max >= 10000 and salary_basis in ('annual', 'Per Year'), salary_max, null)",
    prediction="predicted_salary",
    texts=("title",),
    categories=(
        "pay_grade",
        "sector",
        "organization_type",
        "location_state",
        "employment_type",
        "experience_level",
    ),
)

LEARNERS = {
    learner.name: learner
    for learner in (ORG_TYPE_CLASSIFIER, SECTOR_CLASSIFIER, SALARY)
}
