"""Feature preprocessing: fitted on the development set, saved, and applied to the holdout set without refitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.operators import preprocessing
from rentframe.operators.cleaning import clean
from rentframe.operators.preprocessing import PreprocessingSettings, Preprocessor
from rentframe.plans.cleaning import filter_priced
from rentframe.plans.features import (
    build_training_features,
    prepare_new_ads,
    write_features,
)
from rentframe.plans.rental import (
    CLEANING,
    CONDITION,
    COUNTS,
    HOLDOUT_ID,
    MEASURES,
    PLACE_HIERARCHY,
    PREPROCESSING,
    PRICE,
    ROW_ID,
    ZONE,
)
from rentframe.queries.inputs import (
    clean_table,
    store_preprocessing,
    materialize_clean_table,
)
from rentframe.sources.tables import read_table, write_table
from rentframe.sources.workspace import new_shared_path

_CAPPING_ONLY = PreprocessingSettings(cap=COUNTS)
_SCALING_ONLY = PreprocessingSettings(standardize=MEASURES)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table with log-transformed skewed columns, capped outliers, z-scores and a luxury flag."""
    features, _ = write_features(
        materialize_clean_table(spark, data_dir), new_shared_path(spark, "features")
    )
    return features


def model_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model training table: priced ads with the redundant features dropped."""
    features, _ = build_training_features(materialize_clean_table(spark, data_dir))
    return write_table(features, new_shared_path(spark, "model_input"))


def fit_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the capping bounds and scaling parameters, then reload and return them."""
    return _fit_and_load_preprocessor(spark, data_dir).parameters(spark)


def apply_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the holdout set and transform it with the saved parameters fitted on the development set."""
    return prepare_new_ads(
        read_table(spark, data_dir, "holdout_listings"),
        _fit_and_load_preprocessor(spark, data_dir),
    )


def holdout_fit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the fitted parameters on the holdout set, reporting clipped values and the resulting centre and spread."""
    return _fit_and_load_preprocessor(spark, data_dir).audit(
        _clean_holdout(spark, data_dir)
    )


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ln(1 + x) to the skewed columns of the clean table."""
    return preprocessing.log_transform(
        clean_table(spark, data_dir, ROW_ID, *PREPROCESSING.log), PREPROCESSING.log
    )


def cap_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the room and garage counts of the clean table at their 1st and 99th percentiles."""
    ads = materialize_clean_table(spark, data_dir, ROW_ID, *COUNTS)
    return Preprocessor.fit(ads, _CAPPING_ONLY).transform(ads)


def cap_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the room and garage counts of the holdout set at the bounds fitted on the development set."""
    preprocessor = Preprocessor.fit(
        clean_table(spark, data_dir, *COUNTS), _CAPPING_ONLY
    )
    return preprocessor.transform(
        _clean_holdout(spark, data_dir).select(HOLDOUT_ID, *COUNTS)
    )


def scale_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the continuous features of the clean table to z-scores."""
    ads = materialize_clean_table(spark, data_dir, ROW_ID, *MEASURES)
    return Preprocessor.fit(ads, _SCALING_ONLY).transform(ads)


def scale_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the continuous features of the holdout set with the parameters fitted on the development set."""
    preprocessor = Preprocessor.fit(
        clean_table(spark, data_dir, *MEASURES), _SCALING_ONLY
    )
    return preprocessor.transform(
        _clean_holdout(spark, data_dir).select(HOLDOUT_ID, *MEASURES)
    )


def _fit_and_load_preprocessor(spark: SparkSession, data_dir: str) -> Preprocessor:
    return Preprocessor.load(spark, store_preprocessing(spark, data_dir))


def _clean_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_table(spark, data_dir, "holdout_listings"), CLEANING)
