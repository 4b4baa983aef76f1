"""Recommender algorithms. Each is a frozen dataclass of hyperparameters whose ``fit`` returns a DataFrame-backed model."""

from basketrec.models.base import Model, Recommender, TrainingData, UnsuitableRatings
from basketrec.models.baseline import Baseline
from basketrec.models.factorization import (
    BiasedFactorization,
    GradientBaseline,
    ImplicitFactorization,
    NonNegativeFactorization,
)
from basketrec.models.neighbours import CENTRINGS, Neighbours

# The eleven rating predictors compared in a study, with their default hyperparameters.
RATING_PREDICTORS: tuple[Recommender, ...] = (
    Baseline(),
    *map(Neighbours, CENTRINGS),
    BiasedFactorization(),
    ImplicitFactorization(),
    NonNegativeFactorization(),
)

__all__ = [
    "RATING_PREDICTORS",
    "Baseline",
    "BiasedFactorization",
    "GradientBaseline",
    "ImplicitFactorization",
    "Model",
    "Neighbours",
    "NonNegativeFactorization",
    "Recommender",
    "TrainingData",
    "UnsuitableRatings",
]
