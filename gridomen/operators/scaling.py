"""Feature preprocessing: drop near-constant features, correct skew and standardise.

A ``FeatureTransform`` records whether a feature is Box-Cox transformed, and the centre and spread
then used to standardise it. Statistics for the raw and transformed values are computed in the
same pass, so choosing between them needs no second scan.

Scaled values are stored in one array column, ``scaled``, alongside the raw columns. This keeps the
query plan the same size regardless of the number of features.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    posexplode_outer,
    skewness,
    stddev_pop,
    struct,
    try_divide,
    when,
    zip_with,
)

from gridomen.errors import require_columns
from gridomen.functions.numeric import TOLERANCE, box_cox, denoised, literal_structs
from gridomen.operators.batches import Batches
from gridomen.operators.ordering import running_total
from gridomen.settings import Scaling

SCALED = "scaled"


@dataclass(frozen=True)
class FeatureTransform:
    """Scaling parameters for one feature. A ``spread`` of zero maps every value to zero."""

    box_cox: bool
    centre: float
    spread: float


@dataclass(frozen=True)
class FittedScaler:
    """A scaler holding the selected features, in order, and their fitted transforms."""

    recipes: Mapping[str, FeatureTransform]
    box_cox_lambda: float

    @classmethod
    def fit(
        cls, examples: DataFrame, columns: Sequence[str], scaling: Scaling
    ) -> "FittedScaler":
        """Fit the transforms on all ``examples`` in a single aggregation with a row per feature."""
        stats = _FeatureStatistics(scaling)
        feature_stats = (
            _unpivot_features(examples, columns)
            .groupBy("position")
            .agg(stats.kept(), stats.recipe())
        )
        transforms = {
            columns[position]: FeatureTransform(*params)
            for position, is_selected, params in sorted(feature_stats.collect())
            if is_selected
        }
        return cls(transforms, scaling.box_cox_lambda)

    @property
    def features(self) -> list[str]:
        """The selected feature names, in order."""
        return list(self.recipes)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``scaled`` by applying the fitted transforms to ``df``, without refitting."""
        require_columns(df.columns, self.features, "the table to scale")
        transforms = literal_structs(
            map(asdict, self.recipes.values()),
            "box_cox boolean, centre double, spread double",
        )
        return df.withColumn(
            SCALED, _scaled(self.features, transforms, self.box_cox_lambda)
        )


class BatchScaler:
    """Scales the given features of every batch by that batch's own statistics."""

    def __init__(self, columns: Sequence[str], scaling: Scaling) -> None:
        self._columns = columns
        self._recipe = _FeatureStatistics(scaling).recipe().alias("recipe")
        self._scaled = _scaled(columns, col("recipes"), scaling.box_cox_lambda).alias(
            SCALED
        )

    def transform(self, batches: Batches) -> DataFrame:
        """Return the rows with ``scaled`` and ``batch_rows``, the row count of their batch."""
        require_columns(batches.rows.columns, self._columns, "the table to scale")
        transforms = (
            _unpivot_features(batches.rows, self._columns, batches.key)
            .groupBy(batches.key, "position")
            .agg(expr("count(*) AS batch_rows"), self._recipe)
            .groupBy(batches.key, "batch_rows")
            .agg(
                expr(
                    "sort_array(collect_list(struct(position, recipe))).recipe AS recipes"
                )
            )
        )
        with_transforms = batches.with_summary(transforms)
        return with_transforms.select(*batches.rows.columns, "batch_rows", self._scaled)


def unpack_scaled_features(
    scaled_features: Sequence[str], columns: Sequence[str]
) -> list[Column]:
    """Unpack ``scaled`` into one column per name in ``columns``, with null for missing features."""
    element_exprs = {
        name: f"{SCALED}[{position}]" for position, name in enumerate(scaled_features)
    }
    return [
        expr(f"{element_exprs.get(name, 'double(NULL)')} AS `{name}`")
        for name in columns
    ]


def profile_features(
    examples: DataFrame, columns: Sequence[str], scaling: Scaling
) -> DataFrame:
    """Return one row per feature with the statistics that determine its preprocessing."""
    stats = _FeatureStatistics(scaling)
    by_feature = _unpivot_features(examples, columns).groupBy("position")
    return by_feature.agg(
        get(lit(list(columns)), "position").alias("feature"),
        count("*").alias("examples"),
        stats.zeros.alias("zeros"),
        stats.ones.alias("ones"),
        avg("value").alias("mean"),
        when(stats.flat, 0.0).otherwise(stddev_pop("value")).alias("deviation"),
        when(~stats.flat, denoised(skewness("value"))).alias("skewness"),
        stats.kept().alias("kept"),
        (~stats.flat & stats.skewed()).alias("skewed"),
    ).drop("position")


def assign_device_ids(df: DataFrame) -> DataFrame:
    """Assign each distinct ``dev_name`` a zero-based sequential ``dev_id`` in code point order."""
    return running_total(
        df.select("dev_name").distinct(), ["dev_name"], lit(1), "dev_id"
    )


class _FeatureStatistics:
    """Aggregate expressions over the ``value`` column of one unpivoted feature."""

    def __init__(self, scaling: Scaling) -> None:
        self.scaling = scaling
        self.value = col("value")
        self.zeros = count_if(self.value == 0)
        self.ones = count_if(F.abs(self.value - 1) <= TOLERANCE)
        self.flat = F.max(self.value) - F.min(self.value) <= TOLERANCE

    def kept(self) -> Column:
        if not self.scaling.drop_near_constant:
            return lit(True)
        return (
            greatest(self.zeros, self.ones) / count("*")
            < self.scaling.near_constant_share
        )

    def skewed(self) -> Column:
        if not self.scaling.correct_skew:
            return lit(False)
        return F.abs(skewness(self.value)) >= self.scaling.skew_limit

    def recipe(self) -> Column:
        use_box_cox = ~self.flat & self.skewed()
        centre, spread = lit(0.0), lit(1.0)
        if self.scaling.standardize:
            transformed = box_cox(self.value, self.scaling.box_cox_lambda)
            centre = when(use_box_cox, avg(transformed)).otherwise(avg(self.value))
            spread = (
                when(self.flat, 0.0)
                .when(use_box_cox, stddev_pop(transformed))
                .otherwise(stddev_pop(self.value))
            )
        return struct(
            use_box_cox.alias("box_cox"), centre.alias("centre"), spread.alias("spread")
        )


def _feature_array(columns: Sequence[str]) -> Column:
    return expr(
        f"cast(array({', '.join(f'`{name}`' for name in columns)}) AS array<double>)"
    )


def _unpivot_features(df: DataFrame, columns: Sequence[str], *keys: str) -> DataFrame:
    return df.select(
        *keys, posexplode_outer(_feature_array(columns)).alias("position", "value")
    )


def _scaled(
    columns: Sequence[str], transforms: Column, box_cox_lambda: float
) -> Column:
    def scale_value(value: Column, params: Column) -> Column:
        transformed = when(params["box_cox"], box_cox(value, box_cox_lambda)).otherwise(
            value
        )
        return coalesce(
            try_divide(transformed - params["centre"], params["spread"]), lit(0.0)
        )

    return F.transform(
        zip_with(_feature_array(columns), transforms, scale_value), denoised
    )
