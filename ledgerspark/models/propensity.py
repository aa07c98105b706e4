"""Payment holiday propensity model: logistic regression on a loan's type, product, department and amount."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from ledgerspark.operators.dedup import keep_first
from ledgerspark.operators.merge import union_all
from ledgerspark.tables import DEALS

LOG_DEAL_SUM_SQL = "ln(1 + abs(double(deal_sum)))"
# Feature hashing keeps the model size fixed and needs no special handling for unseen categories.
NUM_FEATURES = 1 << 14
# L2 penalty, as the precision of a normal prior on each coefficient. Shrinks small departments' effects towards zero.
PRIOR_PRECISION = 10.0


def build_deal_features(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the first version of each deal, with `had_holiday` indicating whether it ever had a payment holiday."""
    versions = deals.select(
        "row_seq", *DEALS.key, "deal_type_cd", "product_rk", "department_rk", "deal_sum"
    )
    earliest = keep_first(
        versions.dropna(subset=DEALS.key),
        ["deal_rk"],
        struct("effective_from_date", "row_seq"),
    )
    holiday_flags = (
        holidays.select("deal_rk").distinct().withColumn("had_holiday", lit(True))
    )
    return (
        earliest.join(holiday_flags, "deal_rk", "left")
        .fillna({"had_holiday": False})
        .drop("row_seq")
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit on `build_deal_features` output. Preprocessing is in the pipeline, so a saved model can score it directly."""
    row_count, mean_log_sum = training.selectExpr(
        "count(*)", f"coalesce(avg({LOG_DEAL_SUM_SQL}), 0D)"
    ).first()
    feature_sql = f"""
        select *,
               upper(trim(deal_type_cd)) as deal_type,
               string(product_rk) as product,
               string(department_rk) as department,
               coalesce({LOG_DEAL_SUM_SQL} - double('{mean_log_sum}'), 0D) as log_sum
        from __THIS__
    """
    # Laplace smoothing: one featureless row per class keeps scores within (0, 1), and at 0.5 with no training data.
    smoothing_rows = training.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 as had_holiday"
    )
    examples = union_all([training, smoothing_rows]).withColumn(
        "label", col("had_holiday").cast("double")
    )
    stages = [
        SQLTransformer(statement=feature_sql),
        FeatureHasher(
            inputCols=["deal_type", "product", "department", "log_sum"],
            outputCol="features",
            numFeatures=NUM_FEATURES,
        ),
        LogisticRegression(
            regParam=PRIOR_PRECISION / (row_count + 2), standardization=False, tol=1e-5
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict the probability of a payment holiday for each deal."""
    return model.transform(features).select(
        "deal_rk", "had_holiday", vector_to_array("probability")[1].alias("score")
    )


def mean_squared_error(scores: DataFrame) -> float | None:
    return scores.selectExpr("avg(pow(score - double(had_holiday), 2))").first()[0]
