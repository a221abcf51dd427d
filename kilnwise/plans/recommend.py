"""Optimisation-stage jobs: candidate scoring, per-lot search and request serving."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnwise.operators import features as FT
from kilnwise.operators import search as S
from kilnwise.operators.lots import lot_columns
from kilnwise.operators.model import spread
from kilnwise.operators.ranges import safe_ranges
from kilnwise.plans.modeling import load_latest
from kilnwise.plans.prepare import lot_table, split_lot_dataset
from kilnwise.schemas import feature_names
from kilnwise.sources import store, tables
from kilnwise.sources.workspace import new_run_dir

SEARCH_SEED = 2024
N_TRIALS = 60


def tunable_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The process settings open to search, from the channel catalog and the names of the readings' channels."""
    columns = lot_columns(tables.readings(spark, data_dir).columns)
    return FT.tunable_features_table(spark, tables.sensor_tags(spark, data_dir), columns)


def _setup(spark: SparkSession, data_dir: str, split: str | None = None, model_id: str | None = None, model_dir: str | None = None):
    """Lots (optionally one split), the latest model and train-split bounds."""
    lots = spread(split_lot_dataset(spark, data_dir)).checkpoint(eager=True)
    tunable = [f for f, _ in FT.tunable_features(tables.sensor_tags(spark, data_dir), lots.columns)]
    bounds = S.train_bounds(lots.where(F.col("split") == "train"), tunable)
    model = load_latest(spark, model_dir or data_dir, model_id)
    chosen = lots if split is None else lots.where(F.col("split") == F.lit(store.canonical_split(split)))
    return chosen.drop("split", "stratum"), model, bounds


def score_candidate_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    lots, model, bounds = _setup(spark, data_dir)
    return S.score_candidates(lots, model, bounds, N_TRIALS, SEARCH_SEED)


def search_best_settings(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    lots, model, bounds = _setup(spark, data_dir, split)
    trials = S.search_trials(lots, model, bounds, N_TRIALS, SEARCH_SEED)
    return S.best_settings(trials, list(bounds))


def optimal_setting_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot and setting, the value range among the lot's best search trials."""
    lots, model, bounds = _setup(spark, data_dir)
    trials = S.search_trials(lots, model, bounds, N_TRIALS, SEARCH_SEED)
    return S.optimal_ranges(trials, list(bounds))


def safe_setting_ranges(spark: SparkSession, data_dir: str, max_defect_rate: float | None = None) -> DataFrame:
    """Per lot, a range for every tunable setting; no combination inside them is predicted above the limit.

    The limit is ``max_defect_rate``, or what the model predicts for the lot's own settings. The ranges
    contain the best settings that the search finds.
    """
    lots, model, bounds = _setup(spark, data_dir)
    best = S.best_settings(S.search_trials(lots, model, bounds, N_TRIALS, SEARCH_SEED), list(bounds))
    named = best.select(S.LOT, S.PRED, "baseline_prediction", *(F.col(f).alias(f"best_{f}") for f in bounds))
    return safe_ranges(lots.join(named, S.LOT), model, bounds, max_defect_rate)


def recommend_settings(
    spark: SparkSession, data_dir: str, split: str | None = None, out_dir: str | None = None,
    model_id: str | None = None, model_dir: str | None = None,
) -> DataFrame:
    """The search result of every lot, best first; written as a report under the model_id.

    ``model_dir`` is a folder with models of one's own training; the latest counts unless named.
    """
    lots, model, bounds = _setup(spark, data_dir, split, model_id, model_dir)
    best = S.best_settings(S.search_trials(lots, model, bounds, N_TRIALS, SEARCH_SEED), list(bounds))
    out_dir = out_dir or new_run_dir(spark, "recommend")
    name = f"{store.canonical_split(split)}_optimization" if split else "optimization"
    path = store.write_report(best, out_dir, model.model_id, name)
    return spark.read.parquet(path).orderBy(S.PRED, S.LOT)


def select_requested_lots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests resolved to known lots; requests with none are written as errors."""
    requests = tables.requests(spark, data_dir)
    lots = lot_table(spark, data_dir)
    selected = S.select_requested_lots(requests, lots).cache()
    out_dir = out_dir or new_run_dir(spark, "requests")
    S.unanswerable_requests(requests, lots).write.mode("overwrite").parquet(os.path.join(out_dir, "errors"))
    return selected


def lot_base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lots = lot_table(spark, data_dir)
    selected = S.select_requested_lots(tables.requests(spark, data_dir), lots)
    return S.lot_base_rows(selected, lots, feature_names())


def request_answerer(spark: SparkSession, data_dir: str) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """A function from request rows to their answers and the requests that name no known lot.

    Lots, model and bounds are read once. Only the distinct lots that the requests
    name are searched; their results are then laid out per request.
    """
    lots, model, bounds = _setup(spark, data_dir)

    def answer(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        selected = S.select_requested_lots(requests, lots).checkpoint()
        wanted = lots.join(selected.select(S.LOT).distinct(), S.LOT, "left_semi")
        best = S.best_settings(S.search_trials(wanted, model, bounds, N_TRIALS, SEARCH_SEED), list(bounds))
        answers = selected.join(best, S.LOT).select(
            "request_id", "position", S.LOT, S.PRED, "baseline_prediction", "improvement", *bounds
        )
        return answers, S.unanswerable_requests(requests, lots)

    return answer


def recommend_for_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    requests = tables.requests(spark, data_dir)
    answers, errors = request_answerer(spark, data_dir)(requests)
    out_dir = out_dir or new_run_dir(spark, "requests")
    errors.write.mode("overwrite").parquet(os.path.join(out_dir, "errors"))
    return answers
