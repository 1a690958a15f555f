"""Tree ensemble hyperparameters and the search grid used for tuning."""

from dataclasses import dataclass
from itertools import product

from pitchcast.schema import BOOSTING, FOREST

# Hyperparameters for each model family. Ties between families go to the one listed first.
PARAMETERS = {
    FOREST: ("max_depth", "min_samples_split", "n_estimators"),
    BOOSTING: ("learning_rate", "max_depth", "n_estimators"),
}
PARAMETER_COLUMNS = ("n_estimators", "max_depth", "min_samples_split", "learning_rate")
SETTING_COLUMNS = ("family", *PARAMETER_COLUMNS)


@dataclass(frozen=True)
class Hyperparameters:
    """Training settings for an ensemble. A ``max_depth`` of None means unlimited depth."""

    family: str
    n_estimators: int
    max_depth: int | None
    min_samples_split: int | None = None
    learning_rate: float | None = None

    @property
    def parameters(self) -> dict[str, float | None]:
        """The hyperparameters that apply to this model family."""
        return {name: getattr(self, name) for name in PARAMETERS[self.family]}


def forest(
    n_estimators: int, max_depth: int | None, min_samples_split: int = 2
) -> Hyperparameters:
    """Return hyperparameters for a random forest with balanced class weights."""
    return Hyperparameters(
        FOREST, n_estimators, max_depth, min_samples_split=min_samples_split
    )


def boosting(
    n_estimators: int, max_depth: int, learning_rate: float = 0.1
) -> Hyperparameters:
    """Return hyperparameters for gradient-boosted trees with log loss."""
    return Hyperparameters(
        BOOSTING, n_estimators, max_depth, learning_rate=learning_rate
    )


FOREST_GRID = tuple(
    forest(n_estimators, max_depth, min_samples_split)
    for max_depth, min_samples_split, n_estimators in product(
        (8, 12, None), (2, 5), (100, 200)
    )
)
BOOSTING_GRID = tuple(
    boosting(n_estimators, max_depth, learning_rate)
    for learning_rate, max_depth, n_estimators in product(
        (0.05, 0.1), (3, 5), (100, 200)
    )
)
GRID = FOREST_GRID + BOOSTING_GRID
