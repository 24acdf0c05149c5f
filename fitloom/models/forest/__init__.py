"""Random forests of unpruned Gini trees for a boolean label, based on PLANET (Panda et al., 2009).

Unpruned trees grow with the data, so the forest is stored as distributed tables rather than on one
machine. Spark aggregations split the roots and every node too large for a task (the trunk). The
rows of each remaining node are then shuffled to a single task, which builds that node's subtree.
Spark ML's forest is unsuitable because it limits depth to 30 and does not track out-of-bag rows.
"""

from fitloom.models.forest.diagnostics import (
    gini_importance,
    out_of_bag_confusion,
    permutation_importance,
    tree_table,
)
from fitloom.models.forest.model import Forest
from fitloom.models.forest.spec import ForestSpec

__all__ = [
    "Forest",
    "ForestSpec",
    "gini_importance",
    "out_of_bag_confusion",
    "permutation_importance",
    "tree_table",
]
