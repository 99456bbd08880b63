"""The exploratory analysis of the clean table, as the numbers behind each chart."""

import threading
from collections.abc import Callable, Sequence
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.operators import association, categories, distributions, impact, maps
from rentframe.operators.cleaning import add_any_flag
from rentframe.operators.distributions import View, apply_transforms
from rentframe.operators.preprocessing import Preprocessor, log_transform
from rentframe.operators.profiling import describe
from rentframe.operators.quantiles import QUARTILES, GroupedValues
from rentframe.operators.tally import WEIGHT, Tally
from rentframe.plans import rental
from rentframe.plans.cleaning import read_clean_csv
from rentframe.plans.features import build_features
from rentframe.plans.rental import PRICE
from rentframe.session import map_concurrently
from rentframe.sources.tables import create_small_table, write_table

Value = TypeVar("Value")

PRICE_VIEWS = {
    "plain": View(),
    "clipped": View(clip=(0.05, 0.95)),
    "log": View(log=True),
}
FEATURE_VIEWS = {"plain": View(), "clipped": View(clip=(0.01, 0.99))}
MAP_VIEW = View(clip=(0.05, 0.99), log=True)

# As many points as a chart can draw without hiding most of them.
MAP_SAMPLE_SIZE = 5_000

IMPACT_CATEGORIES = (
    *rental.COUNTS,
    rental.YEAR,
    rental.MONTH,
    rental.ZONE,
    rental.CONDITION,
)
CHART_CATEGORIES = (*IMPACT_CATEGORIES, rental.ELAPSED_MONTHS, *rental.AMENITIES)

# The quantiles of the clean columns that the charts ask for.
_CLIPS = [
    view.clip
    for view in (*PRICE_VIEWS.values(), *FEATURE_VIEWS.values(), MAP_VIEW)
    if view.clip
]
_QUANTILE_LEVELS = (*QUARTILES.values(), *(level for clip in _CLIPS for level in clip))


class _Lazy(Generic[Value]):
    """A value that is computed at its first use, by whichever thread comes first."""

    def __init__(self, compute: Callable[[], Value]):
        self._compute = compute
        self._lock = threading.Lock()
        self._value: Value | None = None

    def __call__(self) -> Value:
        with self._lock:
            if self._value is None:
                self._value = self._compute()
            return self._value


class Analysis:
    """The charts of one stored clean table. Work that several of them need is done once.

    If `tallied`, the table's values are counted first, and whatever looks at one column at a time reads those counts
    instead of the ads. That pays if most charts are wanted.
    """

    def __init__(self, clean_ads: DataFrame, tallied: bool = False):
        self._ads = clean_ads
        self._tally = (
            Tally(clean_ads, clean_ads.drop(rental.ROW_ID).columns, _QUANTILE_LEVELS)
            if tallied
            else None
        )
        self._weight = WEIGHT if tallied else None
        if tallied:
            self._for_measures = self._for_categories = _Lazy(
                lambda: self._fit(rental.NUMERIC_FEATURES)
            )
        else:
            # Each column is prepared on its own, so a chart fits only the columns that it shows.
            self._for_measures = _Lazy(lambda: self._fit(rental.MEASURES))
            self._for_categories = _Lazy(lambda: self._fit(rental.COUNTS))
        self._prices = _Lazy(
            lambda: apply_transforms(self._values([PRICE]), PRICE_VIEWS)
        )
        self._points = _Lazy(self.price_map)

    def describe_clean(self) -> DataFrame:
        """Summary statistics of every column but the id."""
        return describe(self._ads.drop(rental.ROW_ID), self._tally)

    def correlation_matrix(self) -> DataFrame:
        """Correlations of the numeric features and the rent as they are, which outliers all but erase."""
        return association.correlation_matrix(
            self._ads, [*rental.NUMERIC_FEATURES, PRICE]
        )

    def price_histograms(self) -> DataFrame:
        """Histograms of the rent as it is, clipped and logged."""
        return distributions.histogram(self._prices()).drop("column_name")

    def density_curve(self) -> DataFrame:
        """The density curves that go over the rent histograms."""
        return distributions.density_curve(
            self._prices(), counted=self._tally is not None
        ).drop("column_name")

    def feature_histograms(self) -> DataFrame:
        """Histograms of the numeric features as they are, clipped and, for the standardised ones, prepared."""
        return self._of_feature_variants(distributions.histogram)

    def feature_density_curves(self) -> DataFrame:
        """The density curves that go over the feature histograms, also on those histograms' scale."""
        return self._of_feature_variants(distributions.density_over_histogram)

    def feature_correlation(self) -> DataFrame:
        """Correlations after logging, capping and scaling, which show the useful and the redundant features."""
        return association.correlation_matrix(
            self._for_measures().transform(self._ads), [*rental.MEASURES, PRICE]
        )

    def top_categories(self) -> DataFrame:
        """The bars of the categorical features, the capped counts among them."""
        rows = self._for_categories().transform(self._rows_of(CHART_CATEGORIES))
        return categories.top_categories(rows, CHART_CATEGORIES, weight=self._weight)

    def flag_median_impact(self) -> DataFrame:
        """The amenities ranked by how far the median log rent of ads that have them lies from the overall one."""
        ads = add_any_flag(log_transform(self._ads, [PRICE]), rental.LUXURY)
        return impact.flag_median_impact(
            ads, [*rental.AMENITIES, rental.LUXURY.name], PRICE
        )

    def category_median_impact(self) -> DataFrame:
        """For each value of the categorical features, how far its median log rent lies from the overall one."""
        return impact.category_median_impact(
            self._for_categories().transform(self._ads), IMPACT_CATEGORIES, PRICE
        )

    def geo_points(self) -> DataFrame:
        """Each ad's position with its clipped and logged rent."""
        return self._points()

    def price_map(self, sample_size: int | None = None) -> DataFrame:
        """`geo_points`, or a repeatable sample of them that keeps the colours of the whole map."""
        ids = [name for name in self._ads.columns if name == rental.ROW_ID]
        return maps.map_points(
            self._ads,
            rental.COORDINATES,
            PRICE,
            MAP_VIEW,
            ids,
            sample_size,
            self._tally,
        )

    def geo_cells(self) -> DataFrame:
        """The ads and their mean clipped log rent at each position."""
        return maps.map_cells(self._points())

    def write_report(self, folder: str) -> DataFrame:
        """Store every chart as a table of its name, replacing earlier ones, and return (report, n_rows)."""
        tallied = self if self._tally else Analysis(self._ads, tallied=True)
        charts = [
            tallied.feature_histograms,
            tallied.describe_clean,
            tallied.density_curve,
            tallied.correlation_matrix,
            tallied.flag_median_impact,
            tallied.geo_points,
            tallied.category_median_impact,
            tallied.price_histograms,
            tallied.top_categories,
            tallied.feature_correlation,
            tallied.geo_cells,
        ]

        def store(chart: Callable[[], DataFrame]) -> tuple[str, int]:
            return (
                chart.__name__,
                write_table(chart(), f"{folder}/{chart.__name__}").count(),
            )

        spark = self._ads.sparkSession
        return create_small_table(
            spark,
            map_concurrently(spark, store, charts),
            "report string, n_rows bigint",
        )

    def _rows_of(self, names: Sequence[str]) -> DataFrame:
        """Rows that hold the values of each of these columns, though not necessarily side by side."""
        return self._tally.rows(names) if self._tally else self._ads

    def _values(self, names: Sequence[str]) -> GroupedValues:
        return (
            self._tally.numbers(names)
            if self._tally
            else GroupedValues.of_columns(self._ads, names)
        )

    def _prepared_measures(self) -> GroupedValues:
        rows = self._for_measures().transform(self._rows_of(rental.MEASURES))
        return GroupedValues.of_columns(rows, rental.MEASURES, weight=self._weight)

    def _fit(self, names: Sequence[str]) -> Preprocessor:
        """The preprocessing of these columns and of the rent, which is only logged and so needs no rows."""
        return build_features(
            self._rows_of(names),
            rental.PREPROCESSING.only([*names, PRICE]),
            self._weight,
        )[1]

    def _of_feature_variants(
        self, chart: Callable[[GroupedValues], DataFrame]
    ) -> DataFrame:
        variants = [
            lambda: apply_transforms(
                self._values(rental.NUMERIC_FEATURES), FEATURE_VIEWS
            ),
            lambda: apply_transforms(self._prepared_measures(), {"prepared": View()}),
        ]
        if self._tally:
            as_given, prepared = (values() for values in variants)
            return chart(as_given.beside(prepared))
        as_given, prepared = map_concurrently(
            self._ads.sparkSession, lambda values: chart(values()), variants
        )
        return as_given.unionByName(prepared)


def analyse_csv(spark: SparkSession, clean_csv: str, report: str) -> DataFrame:
    """Store the report of a folder of clean CSV files, and return its `findings`."""
    Analysis(read_clean_csv(spark, clean_csv)).write_report(report)
    return read_report_summary(spark, report)


def read_report_summary(spark: SparkSession, report: str) -> DataFrame:
    """A row per clean column from a stored report: its summary, and how it goes with the rent where that applies."""

    def stored(chart: str) -> DataFrame:
        return spark.read.parquet(f"{report}/{chart}")

    def with_rent(chart: str, name: str) -> DataFrame:
        return (
            stored(chart)
            .where(F.col("column_y") == PRICE)
            .selectExpr("column_x AS column_name", f"corr AS {name}")
        )

    return (
        stored("describe_clean")
        .select("column_name", "n", "mean", "median", "n_unique", "top_value")
        .join(with_rent("correlation_matrix", "corr_plain"), "column_name", "left")
        .join(with_rent("feature_correlation", "corr_prepared"), "column_name", "left")
        .join(
            stored("flag_median_impact").select("column_name", "impact_pct"),
            "column_name",
            "left",
        )
        .withColumn("n_map_points", F.lit(stored("geo_points").count()).cast("bigint"))
    )
