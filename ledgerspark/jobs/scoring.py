"""Train the payment holiday propensity model and store its scores."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from ledgerspark.models import propensity
from ledgerspark.scratch import ScratchDir
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import DEALS, HOLIDAY_SCORES, HOLIDAYS


def score_holiday_propensity(warehouse: Warehouse, cutoff: date) -> str:
    """Train on deals that start before `cutoff`, score the holdout deals and log their mean squared error.

    Each run saves its model to a separate directory, whose path is logged and returned.
    """
    with warehouse.log.run(
        HOLIDAY_SCORES.process_name, cutoff=cutoff
    ) as run, ScratchDir(warehouse.spark) as scratch:
        features = scratch.save(
            propensity.build_deal_features(
                warehouse.read(DEALS), warehouse.read(HOLIDAYS)
            )
        )
        is_train = col("effective_from_date") < cutoff
        model_path = f"{warehouse.root}/models/holiday_propensity/{run.log_id}"
        propensity.fit(features.filter(is_train)).save(model_path)
        # Reload the model to drop its training summary, which references the session and may fail task serialization.
        scores = propensity.score(
            PipelineModel.load(model_path), features.filter(~is_train)
        )
        run.rows_loaded = warehouse.replace(HOLIDAY_SCORES, scores)
        mse = propensity.mean_squared_error(warehouse.read(HOLIDAY_SCORES))
        run.details.update(model=model_path, mean_squared_error=mse)
    return model_path
