"""Parquet persistence for model dataclasses that hold one Arrow ``table`` plus settings."""

import json
from dataclasses import fields
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from playledger.sources import filesystem


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write the table as Parquet and other fields as JSON. ``path`` must not contain a model."""
    settings = {field.name: getattr(model, field.name) for field in fields(model)}
    table_df = spark.createDataFrame(settings.pop("table"))
    indexed_df = table_df.withColumn("_row", F.monotonically_increasing_id())
    indexed_df.coalesce(1).write.parquet(filesystem.join(path, "table"))
    settings_df = spark.range(1, numPartitions=1).select(F.lit(json.dumps(settings)))
    settings_df.write.text(filesystem.join(path, "settings"))


def load_model(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the fields of a saved model as a dict."""
    table = spark.read.parquet(filesystem.join(path, "table")).toArrow()
    settings = json.loads(spark.read.text(filesystem.join(path, "settings")).first()[0])
    return {"table": table.sort_by("_row").drop_columns("_row"), **settings}
