"""How models are fitted over folds."""

from threading import Barrier

from ledgerfold.operators.models import FOLDS_AT_ONCE, for_folds
from ledgerfold.plans import default_models


def test_folds_are_handled_side_by_side_and_kept_in_order():
    together = Barrier(FOLDS_AT_ONCE, timeout=20)  # breaks when a fold waits for the one before

    def work(fold: int) -> int:
        together.wait()
        return fold * fold

    assert for_folds(4, work) == [0, 1, 4, 9]


def test_forests_keep_the_node_of_each_row(spark):
    assert default_models.forest().getCacheNodeIds()
