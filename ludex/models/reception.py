"""Predict the probability that a title is positively reviewed."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.reviews import is_positive
from ludex.functions.text import company_key, words
from ludex.models.supervised import TitleModel

TOKEN_BUCKETS = 2**16
RIDGE = 0.03
MAX_ITERATIONS = 20
DECISION_THRESHOLD = 0.5

_CATEGORICAL_COLUMNS = ("developer", "publisher", "game_tag")


class ReceptionModel(TitleModel):
    """Logistic regression on hashed tokens from the description, developer, publisher and tag."""

    fields = ("review_summary", "description", *_CATEGORICAL_COLUMNS)
    metric = "area_under_roc"

    def label(self) -> Column:
        return is_positive(F.col("review_summary"))

    def inputs(self) -> dict[str, Column]:
        category_tokens = [
            F.concat_ws(":", F.lit(name), company_key(F.col(name)))
            for name in _CATEGORICAL_COLUMNS
        ]
        return {
            "tokens": F.concat(words(F.col("description")), F.array(*category_tokens))
        }

    def fit(self, examples: DataFrame) -> PipelineModel:
        hasher = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=TOKEN_BUCKETS,
            binary=True,
        )
        # Skip standardization so that rare tokens, which have the least data, are regularized most.
        regression = LogisticRegression(
            labelCol="target",
            family="binomial",
            regParam=RIDGE,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        train_df = examples.withColumn("target", F.col("label").cast("double"))
        return PipelineModel([hasher, regression.fit(hasher.transform(train_df))])

    def prediction(self) -> Column:
        return vector_to_array(F.col("probability"))[1]

    def evaluate(self, train: DataFrame, test: DataFrame) -> tuple[float, float]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="predicted", labelCol="target"
        )
        return (
            evaluator.evaluate(
                test.withColumn("target", F.col("label").cast("double"))
            ),
            DECISION_THRESHOLD,
        )
