"""Champion/challenger model promotion based on test AUC."""

from __future__ import annotations

from tallycart.model import scoring, single_fit
from tallycart.model.boosting import Settings
from tallycart.model.registry import ModelRegistry
from tallycart.model.splits import FIT, TEST, VALIDATION, TrainingSet
from tallycart.operators.monitoring import roc_auc
from tallycart.runtime import map_concurrently


def train_and_promote(
    registry: ModelRegistry, training_set: TrainingSet, settings: Settings
) -> tuple[int, int]:
    """Train and register a challenger, and promote it if its test AUC is strictly above the served version's.

    Returns the previously served version and the challenger version. Promotion is the last step, so a
    failed or interrupted release does not affect the model's consumers.
    """
    champion = registry.served_version()
    challenger = registry.register(
        single_fit.fit_node_table(training_set.part(FIT, VALIDATION), settings)
    )

    def evaluate_version(version: int) -> float | None:
        auc = (
            roc_auc(
                scoring.score(training_set.part(TEST), registry.load(version)), by=()
            )
            .first()
            .auc
        )
        registry.record_test_auc(version, auc)
        return auc

    aucs = map_concurrently(
        training_set.rows.sparkSession, evaluate_version, (champion, challenger)
    )
    if None not in aucs.values() and aucs[challenger] > aucs[champion]:
        registry.serve(challenger)
    return champion, challenger
