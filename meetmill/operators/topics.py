"""Predict a call's main topic from its transcript."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, desc, lit, when

from meetmill.functions.lexemes import analyze_text
from meetmill.operators.common import filter_extracted
from meetmill.session import scratch_tables

# Words are hashed into a fixed number of features, so model size does not depend on the data.
NUM_FEATURES = 2**17
# Features are sparse, so add-one smoothing would outweigh the observed word counts in a small training set.
_SMOOTHING = 0.01


def call_transcripts(calls: DataFrame) -> DataFrame:
    """Return extracted calls that have a non-empty transcript, with the transcript as ``text``."""
    texts = filter_extracted(calls).selectExpr(
        "id", "call_date", "transcript_data.transcript_text AS text"
    )
    return texts.filter("text != ''")


def with_labels(calls: DataFrame, topics: DataFrame) -> DataFrame:
    """Add each call's first topic as ``label``; null if it has none."""
    labels = (
        topics.filter("topic_order = 0")
        .groupBy(col("call_id").alias("id"))
        .agg(F.min("title").alias("label"))
    )
    return calls.join(labels, "id", "left")


def _most_frequent(df: DataFrame, value: Column, limit: int) -> DataFrame:
    """Return the most frequent values, breaking ties by ascending value so that training is deterministic."""
    counts = df.select(value.alias("value")).dropna().groupBy("value").count()
    return counts.orderBy(desc("count"), "value").limit(limit)


def _words() -> Column:
    return analyze_text("text").alias("words")


@dataclass(frozen=True)
class TopicModel:
    """Complement naive Bayes over word counts. It trains in one pass and is robust to class imbalance."""

    stages: PipelineModel

    @classmethod
    def train(cls, examples: DataFrame, max_classes: int = 10) -> TopicModel:
        """Train a classifier for the ``max_classes`` most frequent labels on rows of ``text`` and ``label``."""
        labels = [
            row["value"]
            for row in _most_frequent(examples, col("label"), max_classes).collect()
        ]
        if not labels:
            null_predictor = SQLTransformer(
                statement="SELECT *, string(NULL) AS predicted_topic FROM __THIS__"
            )
            return cls(PipelineModel([null_predictor]))
        label_index = (array_position(lit(labels), col("label")) - 1).alias("class")
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=NUM_FEATURES
        )
        classifier = NaiveBayes(
            labelCol="class",
            modelType="complement",
            smoothing=_SMOOTHING,
            probabilityCol="",
            rawPredictionCol="",
        )
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted_topic", labels=labels
        )
        with scratch_tables(examples.sparkSession) as persist:
            training = persist(
                examples.filter(col("label").isin(labels)).select(_words(), label_index)
            )
            return cls(
                PipelineModel(
                    [
                        hashing_tf,
                        classifier.fit(hashing_tf.transform(training)),
                        label_converter,
                    ]
                )
            )

    @classmethod
    def load(cls, path: str) -> TopicModel:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.stages.save(path)

    def predict(self, transcripts: DataFrame) -> DataFrame:
        """Add the ``predicted_topic`` of each ``text``; null if the model had no labelled training data."""
        predictions = self.stages.transform(transcripts.select("*", _words()))
        return predictions.select(*transcripts.columns, "predicted_topic")


def tagging_accuracy(predictions: DataFrame, model: TopicModel) -> DataFrame:
    """Return one row with the total call count, plus the count and accuracy for calls whose label is a model class."""
    label_converter = model.stages.stages[-1]
    is_known_label = col("label").isin(
        label_converter.getLabels()
        if isinstance(label_converter, IndexToString)
        else []
    )
    is_correct = when(
        is_known_label, (col("label") == col("predicted_topic")).cast("int")
    )
    return predictions.agg(
        count("*").alias("calls"),
        count(is_correct).alias("judged_calls"),
        avg(is_correct).alias("accuracy"),
    )
