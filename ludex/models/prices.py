"""Predict a title's typical list price from its attributes."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.hardware import (
    clean_cpu_text,
    cpu_level,
    cpu_tier,
    size_in_gigabytes,
)
from ludex.functions.text import company_key
from ludex.models.supervised import TitleModel
from ludex.schemas import LIST_PRICE

FEATURE_BUCKETS = 512
# Ridge penalty as a pseudo-count of titles. It shrinks weights towards zero, so small publishers have little effect.
PRIOR_TITLES = 5
# Bound on the predicted log price that keeps exp() from underflowing or overflowing.
_MAX_LOG_PRICE = 700.0


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


class PriceModel(TitleModel):
    """Ridge regression on log price, solved in one pass with the normal equations."""

    fields = (
        LIST_PRICE,
        "release_date",
        "publisher",
        "game_tag",
        "minimum_ram",
        "minimum_rom",
        "minimum_cpu",
    )
    metric = "mean_absolute_log_error"

    def label(self) -> Column:
        return F.col(LIST_PRICE)

    def is_labelled(self) -> Column:
        return F.col("label") > 0

    def inputs(self) -> dict[str, Column]:
        """Return categorical features and numeric features centered on a typical title (zero if unparseable)."""
        year = F.regexp_substr("release_date", F.lit("[0-9]{4}")).try_cast("double")
        numeric_features = {
            "age": (2020 - year) / 10,
            "ram": F.log1p(size_in_gigabytes(F.col("minimum_ram"))) - 1.9,
            "disk": F.log1p(size_in_gigabytes(F.col("minimum_rom"))) - 2.4,
            "cpu": cpu_level(cpu_tier(clean_cpu_text(F.col("minimum_cpu")))) - 1.0,
        }
        return {
            **{
                name: F.zeroifnull(_clamp(feature, -3.0, 3.0))
                for name, feature in numeric_features.items()
            },
            "tag": F.col("game_tag"),
            "company": company_key(F.col("publisher")),
        }

    def fit(self, examples: DataFrame) -> PipelineModel:
        # Clip outliers, such as prices in another currency or with a misparsed separator, using the 1.5 * IQR rule.
        log_price_df = examples.withColumn("target", F.log("label"))
        q1, q3 = log_price_df.approxQuantile("target", [0.25, 0.75], 0.001)
        iqr_margin = 1.5 * (q3 - q1)
        clipped_df = log_price_df.withColumn(
            "target", _clamp(F.col("target"), q1 - iqr_margin, q3 + iqr_margin)
        )
        hasher = FeatureHasher(
            inputCols=list(self.inputs()),
            outputCol="features",
            numFeatures=FEATURE_BUCKETS,
        )
        reg_param = PRIOR_TITLES / examples.count()
        regression = LinearRegression(
            labelCol="target",
            regParam=reg_param,
            standardization=False,
            solver="normal",
        )
        return PipelineModel([hasher, regression.fit(hasher.transform(clipped_df))])

    def prediction(self) -> Column:
        return F.exp(_clamp(F.col("prediction"), -_MAX_LOG_PRICE, _MAX_LOG_PRICE))

    def evaluate(self, train: DataFrame, test: DataFrame) -> tuple[float, float]:
        (median,) = train.approxQuantile("label", [0.5], 0.0001)
        errors = [
            F.abs(F.log(prediction) - F.log("label"))
            for prediction in (F.col("predicted"), F.lit(median))
        ]
        return tuple(test.agg(*map(F.avg, errors)).first())
