"""Streaming inference on departures using a saved classifier."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from offblock.ml.models import (
    CLASSIFIERS,
    Learner,
    fit,
    load_model,
    save_model,
    with_score,
)
from offblock.plans.features import PREDICTION_LEAD
from offblock.plans.flights import DEPARTURE
from offblock.streaming.live import LiveTable


def publish_model(
    train_df: DataFrame, model_path: str, learner: Learner = CLASSIFIERS["tree"]
) -> None:
    """Train and save a delay classifier, so that scoring uses the same model across restarts."""
    save_model(fit(learner, train_df), model_path)


def score_departures(encoded_df: DataFrame, model_path: str, folder: str) -> LiveTable:
    """Compute each encoded departure's delay probability and the time staff would use the prediction.

    The model reads only the feature vector; the label is passed through for later evaluation.
    """
    prediction_time = timestamp_seconds(unix_seconds(DEPARTURE) - PREDICTION_LEAD)
    scored_df = with_score(encoded_df, load_model(model_path)).select(
        "flight_id",
        prediction_time.alias("predict_at_utc"),
        "label",
        "score",
        "prediction",
    )
    return LiveTable.appending(scored_df, folder)
