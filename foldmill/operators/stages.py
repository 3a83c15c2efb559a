"""Base classes that let plain dataclasses serve as `pyspark.ml` pipeline stages."""

from __future__ import annotations

from pyspark.ml import Estimator, Model


class Stage(Estimator):
    """An estimator that learns statistics from a DataFrame. Dataclass fields hold its parameters."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class FittedStage(Model):
    """A model that transforms a DataFrame using the fitted statistics in its dataclass fields."""

    def __post_init__(self) -> None:
        Model.__init__(self)
