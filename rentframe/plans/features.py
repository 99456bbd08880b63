"""Build features for analysis and modelling from the clean table.

Fitting scans the clean table more than once, so pass a materialised table.
"""

import logging

from pyspark.sql import DataFrame

from rentframe.functions.names import column
from rentframe.operators.cleaning import CleaningSettings, clean
from rentframe.operators.preprocessing import PreprocessingSettings, Preprocessor
from rentframe.operators.tally import WEIGHT, Tally
from rentframe.plans.rental import (
    CLEANING,
    MODEL_PREPROCESSING,
    NUMERIC_FEATURES,
    PREPROCESSING,
    PRICE,
    REDUNDANT_FEATURES,
)
from rentframe.sources.tables import write_table

logger = logging.getLogger(__name__)


def build_features(
    clean_ads: DataFrame,
    settings: PreprocessingSettings = PREPROCESSING,
    weight_column: str | None = None,
) -> tuple[DataFrame, Preprocessor]:
    """Log-transform, cap, standardise and add the luxury flag. Return the features and the fitted preprocessor."""
    preprocessor = Preprocessor.fit(clean_ads, settings, weight_column)
    return preprocessor.transform(clean_ads), preprocessor


def write_features(
    clean_ads: DataFrame, folder: str, settings: PreprocessingSettings = PREPROCESSING
) -> tuple[DataFrame, Preprocessor]:
    """Run `build_features` and write the features, fitted parameters and the flag's true/false counts to `folder`."""
    features, preprocessor = build_features(clean_ads, settings)
    written_features = write_table(features, f"{folder}/features")
    preprocessor.save(written_features.sparkSession, folder)
    if settings.any_flag and settings.any_flag.name in written_features.columns:
        flag_counts = write_table(
            written_features.groupBy(column(settings.any_flag.name)).count(),
            f"{folder}/flag_counts",
        )
        logger.info(
            "Ads by %s: %s", settings.any_flag.name, dict(flag_counts.collect())
        )
    return written_features, preprocessor


def prepare_new_ads(
    raw_ads: DataFrame,
    preprocessor: Preprocessor,
    settings: CleaningSettings = CLEANING,
) -> DataFrame:
    """Clean and transform batch or streaming raw ads row by row, without deduplicating or refitting."""
    return preprocessor.transform(clean(raw_ads, settings))


def build_training_features(
    clean_ads: DataFrame, value_counts: Tally | None = None
) -> tuple[DataFrame, Preprocessor]:
    """Build model training features, dropping unpriced ads and redundant columns.

    The preprocessor is fitted before unpriced ads are filtered out. If `value_counts` is given for the numeric
    features, it is fitted on those counts without scanning the ads.
    """
    if value_counts:
        _, preprocessor = build_features(
            value_counts.rows(NUMERIC_FEATURES), MODEL_PREPROCESSING, WEIGHT
        )
        features = preprocessor.transform(clean_ads)
    else:
        features, preprocessor = build_features(clean_ads, MODEL_PREPROCESSING)
    return (
        features.where(column(PRICE).isNotNull()).drop(*REDUNDANT_FEATURES),
        preprocessor,
    )
