"""Small model settings for tests that do not depend on the number of trees."""

from dataclasses import replace

from txnlens.models.boosting import TreeSettings

SMALL_TREE_SETTINGS = TreeSettings(
    trees=6, max_depth=4, learning_rate=0.3, min_leaf_rows=20
)
