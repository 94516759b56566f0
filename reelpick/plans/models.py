"""Save and load a latent-factor model as three tables: user factors, movie factors and parameters.

The parameters are written last and act as the commit marker for the factors, so an interrupted save leaves the
previous model active.
"""

from dataclasses import asdict
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame

from reelpick.operators.als import AlsParams
from reelpick.operators.factors import FactorModel, filter_valid_factors
from reelpick.sources import tables
from reelpick.sources.store import Store

_SAVE_LABEL = "model-"


class IncompleteModelError(RuntimeError):
    """The user and movie factors come from different training runs, so their dot products would be meaningless."""


def save_model(out: Store, model: FactorModel, params: AlsParams) -> FactorModel:
    """Save the model and return a copy backed by the saved tables."""
    params_df = out.spark.createDataFrame(
        pa.Table.from_pylist([asdict(params)]), tables.MODEL_PARAMS.schema
    )
    writer = out.once(f"{_SAVE_LABEL}{uuid4().hex}")
    user_factors, movie_factors = writer.replace_all(
        {tables.FITTED_USERS: model.users, tables.FITTED_MOVIES: model.movies}
    )
    writer.replace(tables.MODEL_PARAMS, params_df)
    return FactorModel(user_factors, movie_factors)


def copy_model(model_store: Store, out: Store) -> None:
    """Copy the saved model to `out`, unless the source and destination are the same store."""
    if out.root != model_store.root:
        committed_store = exclude_incomplete_saves(model_store)
        factors = FactorModel(
            committed_store.read(tables.FITTED_USERS),
            committed_store.read(tables.FITTED_MOVIES),
        )
        save_model(out, factors, load_params(committed_store))


def exclude_incomplete_saves(model_store: Store) -> Store:
    """Return a view of the store that excludes factors from in-progress or interrupted saves."""
    started_labels = model_store.labels(tables.USER_FACTORS) | model_store.labels(
        tables.MOVIE_FACTORS
    )
    uncommitted_labels = started_labels - model_store.labels(tables.MODEL_PARAMS)
    return model_store.without(
        {label for label in uncommitted_labels if label.startswith(_SAVE_LABEL)}
    )


def load_params(model_store: Store) -> AlsParams:
    """Load the model's saved parameters, or return the defaults if none were saved."""
    if not model_store.has(tables.MODEL_PARAMS):
        return AlsParams()
    return AlsParams(**model_store.read(tables.MODEL_PARAMS).first().asDict())


def load_model(model_store: Store) -> FactorModel:
    """Load a snapshot of the saved model, dropping vectors with the wrong dimension or non-finite values."""
    model_store = exclude_incomplete_saves(model_store)
    if (
        len(
            {
                model_store.origin(table)
                for table in (
                    tables.USER_FACTORS,
                    tables.MOVIE_FACTORS,
                    tables.MODEL_PARAMS,
                )
            }
        )
        > 1
    ):
        raise IncompleteModelError(
            f"the tables of the model in {model_store.root} were not saved together; train it again"
        )
    rank = load_params(model_store).rank
    return FactorModel(
        filter_valid_factors(model_store.read(tables.USER_FACTORS), rank),
        filter_valid_factors(model_store.read(tables.MOVIE_FACTORS), rank),
    )


def load_movie_factors(model_store: Store) -> DataFrame:
    """Load only the movie factors, dropping invalid vectors as `load_model` does."""
    model_store = exclude_incomplete_saves(model_store)
    return filter_valid_factors(
        model_store.read(tables.MOVIE_FACTORS), load_params(model_store).rank
    )
