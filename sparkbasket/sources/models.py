"""Model persistence: fitted ``pyspark.ml`` models and pipelines saved with everything they need to
predict (vocabularies, class labels, coefficients) and loaded back."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.util import MLReadable


def persist_model(model, path: str, overwrite: bool = False):
    """Save ``model`` (any ``pyspark.ml`` model or pipeline model) to ``path``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str, model_class: type[MLReadable] = PipelineModel):
    """Load a model saved by ``persist_model``; pass the model's class for a single stage."""
    return model_class.load(path)
