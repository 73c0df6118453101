"""A pretrained tree ensemble stored as a table, with one row per two-split tree."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridomen.errors import InputError
from gridomen.execution import collect_bounded
from gridomen.functions.numeric import literal_structs
from gridomen.operators.scaling import SCALED

MAX_TREES = 100_000


@dataclass(frozen=True, order=True)
class Tree:
    """A tree with two splits and four leaves. A feature is low if below its cut, otherwise high."""

    tree_id: int
    feature_a: str
    cut_a: float
    feature_b: str
    cut_b: float
    leaf_ll: float
    leaf_lh: float
    leaf_hl: float
    leaf_hh: float


TREE_COLUMNS = [field.name for field in fields(Tree)]

_TREE_FIELDS = (
    "feature_a int, cut_a double, feature_b int, cut_b double, "
    "leaf_ll double, leaf_lh double, leaf_hl double, leaf_hh double"
)


def _leaf_value_sql(a: str, b: str) -> str:
    """Build SQL for the leaf value of ``tree`` given feature values ``a`` and ``b``."""
    low, high = (
        f"if({b} < tree.cut_b, tree.leaf_{side}l, tree.leaf_{side}h)" for side in "lh"
    )
    return f"if({a} < tree.cut_a, {low}, {high})"


_ROW_LEAF_SQL = _leaf_value_sql(
    f"{SCALED}[tree.feature_a]", f"{SCALED}[tree.feature_b]"
)
_PROBABILITY_SQL = f"1D / (1D + exp(-aggregate(trees, 0D, (margin, tree) -> margin + {_ROW_LEAF_SQL})))"


@dataclass(frozen=True)
class TreeTableModel:
    """A tree ensemble embedded in the query plan as a literal, so scoring needs no join or shuffle."""

    trees: tuple[Tree, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> "TreeTableModel":
        """Load the trees, sorted so that their floating-point sum is deterministic."""
        sql_types = {int: "bigint", str: "string", float: "double"}
        typed = table.selectExpr(
            *(f"{sql_types[field.type]}({field.name})" for field in fields(Tree))
        )
        rows = collect_bounded(typed, MAX_TREES, "trees in the stored model")
        if any(value is None for row in rows for value in row):
            raise InputError("the stored model has empty cells")
        return cls(tuple(sorted(Tree(*row) for row in rows)))

    @property
    def features(self) -> list[str]:
        """Sorted names of the features used in at least one split."""
        return sorted(
            {name for tree in self.trees for name in (tree.feature_a, tree.feature_b)}
        )

    def score_scaled(self, df: DataFrame) -> DataFrame:
        """Add ``p_outage``, the sigmoid of the summed tree outputs."""
        return (
            self._with_trees(df, self.features)
            .withColumn("p_outage", expr(_PROBABILITY_SQL))
            .drop("trees")
        )

    def explain_scaled(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``baseline`` (the summed tree outputs when every feature is 0) and ``contributions``.

        Contributions are the exact Shapley values of the ``features`` in ``scaled``. They are additive
        across trees, and a two-split tree has only two feature permutations to average over.
        """
        a = f"{SCALED}[tree.feature_a]"
        b = f"{SCALED}[tree.feature_b]"
        joint_effect = f"{_leaf_value_sql(a, b)} - {_leaf_value_sql('0', '0')}"
        effect_diff = f"({_leaf_value_sql(a, '0')} - {_leaf_value_sql('0', b)})"
        contribution = f"if(tree.feature_a = n, {joint_effect} + {effect_diff}, 0) + if(tree.feature_b = n, {joint_effect} - {effect_diff}, 0)"
        return self._with_trees(df, features).selectExpr(
            "* EXCEPT (trees)",
            f"aggregate(trees, 0D, (total, tree) -> total + {_leaf_value_sql('0', '0')}) AS baseline",
            f"transform({SCALED}, (value, n) -> aggregate(trees, 0D, (total, tree) -> total + {contribution}) / 2)"
            " AS contributions",
        )

    def _with_trees(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        feature_index = {name: index for index, name in enumerate(features)}
        indexed_trees = (
            asdict(tree)
            | {
                "feature_a": feature_index[tree.feature_a],
                "feature_b": feature_index[tree.feature_b],
            }
            for tree in self.trees
        )
        return df.withColumn("trees", literal_structs(indexed_trees, _TREE_FIELDS))
