"""Retrain the model and promote the new version only if it outperforms the current one."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt

from reelpick.operators.als import AlsParams
from reelpick.operators.factors import FactorModel
from reelpick.operators.ratings import distinct_rated_pairs
from reelpick.operators.records import rating_events
from reelpick.operators.skew import join_skewed_with_aggregate
from reelpick.plans.models import copy_model, load_model
from reelpick.plans.training import train_model
from reelpick.sources import tables
from reelpick.sources.scratch import scratch_scope
from reelpick.sources.store import Store
from reelpick.sources.topics import read_topic_batch

log = logging.getLogger(__name__)


@scratch_scope()
def promote_model(
    store: Store,
    recording: str,
    model: Store,
    challenger: Store,
    out: Store,
    *,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Train a challenger, evaluate it against the current model on recorded live ratings, and publish the better one.

    The challenger is trained only on stored ratings and saved to `challenger`. The test set contains the messages that
    both models can score and whose (uid, mid) pair is not in the stored ratings. Promotion requires a strictly lower
    RMSE, so an empty test set retains the current model. The selected model is published to `out` atomically.

    Returns both predictions for each test message. The metrics and the decision are appended to the `promotions` table.
    """
    if challenger.root in (model.root, out.root):
        raise ValueError("the new model must be saved apart from the one in use")
    current_model = load_model(model)
    train_model(store, challenger, params=params)
    events = rating_events(
        read_topic_batch(out.spark, recording, tables.RATING_MESSAGES)
    )
    predictions = _predict_unseen(
        events, store.read(tables.RATINGS), current_model, load_model(challenger)
    )
    predictions = out.replace(tables.TRIAL_PREDICTIONS, predictions)

    old_rmse, new_rmse = (
        sqrt(avg((col("score") - col(f"{version}_prediction")) ** 2))
        for version in ("old", "new")
    )
    metrics = predictions.agg(
        count("*").alias("n_test"),
        old_rmse.alias("old_rmse"),
        new_rmse.alias("new_rmse"),
        coalesce(new_rmse < old_rmse, lit(False)).alias("promoted"),
    )
    outcome = out.append(tables.PROMOTIONS, metrics).first()
    log.info(
        "on %s test messages the old RMSE is %s and the new one %s; promoted: %s",
        *outcome,
    )
    copy_model(challenger if outcome.promoted else model, out)
    return predictions.withColumn("promoted", lit(outcome.promoted))


def _predict_unseen(
    events: DataFrame,
    ratings: DataFrame,
    current_model: FactorModel,
    challenger_model: FactorModel,
) -> DataFrame:
    """Add both models' predictions to events whose (uid, mid) pair is not in `ratings`, scoring each distinct pair once."""
    pairs = distinct_rated_pairs(events).join(
        distinct_rated_pairs(ratings), ["uid", "mid"], "left_anti"
    )
    pairs = current_model.predict(pairs, "inner").withColumnRenamed(
        "prediction", "old_prediction"
    )
    pairs = challenger_model.predict(pairs, "inner").withColumnRenamed(
        "prediction", "new_prediction"
    )
    return join_skewed_with_aggregate(events, pairs, ["uid", "mid"])
