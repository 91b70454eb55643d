"""Model training and batch scoring of later table versions."""

from pyspark.ml import PipelineModel

from civicroles.operators.learning import Learner
from civicroles.sources.scratch import staging
from civicroles.sources.tables import Written
from civicroles.sources.warehouse import Warehouse


def train(warehouse: Warehouse, learner: Learner) -> Written:
    """Train and save a new version of ``models/<name>``, and write its predictions with holdout metrics."""
    with staging(warehouse.spark) as stage:
        examples = stage(learner.examples(warehouse.read_spread("jobs")))
        model = learner.fit(examples)
        warehouse.table(f"models/{learner.name}").save(model.save)
        predictions_table = warehouse.table(f"predictions/{learner.name}")
        metrics = {**learner.quality(), **learner.convergence(model)}
        return predictions_table.replace(
            learner.predict(model, examples), "train", metrics
        )


def score(warehouse: Warehouse, learner: Learner) -> Written:
    """Score the current ``jobs`` table with the latest saved model and write the predictions."""
    model_version = warehouse.table(f"models/{learner.name}").latest()
    if not model_version:
        raise FileNotFoundError(
            f"no {learner.name} model has been trained in {warehouse.root}"
        )
    predictions = learner.predict(
        PipelineModel.load(model_version.path),
        learner.examples(warehouse.read_spread("jobs")),
    )
    return warehouse.table(f"predictions/{learner.name}").replace(
        predictions, "score", learner.quality()
    )
