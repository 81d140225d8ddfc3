"""Ingest call documents exactly once, validating each on arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when
from pyspark.sql.streaming import StreamingQuery

from meetmill.operators.documents import parse_documents
from meetmill.schemas import INT, LONG, TEXT, build_struct
from meetmill.streaming.arrivals import start

INTAKE = build_struct(
    load_seq=LONG, file_name=TEXT, id=LONG, reason=TEXT, body_length=INT, body=TEXT
)


def start_intake(
    deliveries: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Append every incoming document to the intake table, with its raw text and its id or rejection reason."""
    validated = parse_documents(deliveries).withColumns(
        {"id": when(col("reason").isNull(), col("id")), "body_length": length("body")}
    )
    writer = (
        validated.select(INTAKE.names)
        .writeStream.format("parquet")
        .option("path", f"{root}/intake")
    )
    return start(writer, f"{root}/_checkpoints/intake", interval)


def read_intake(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(INTAKE).parquet(f"{root}/intake")
