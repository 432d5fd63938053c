"""Predict from a board snapshot whether the game will soon top out (be lost)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.boards.reports import with_profile
from playledger.functions.hashing import is_held_out
from playledger.functions.tiers import GAME_SCORING_SCHEME
from playledger.models.logistic import LogisticModel, train_classifier
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Version
from playledger.sources.tables import BOARD_CELLS, BOARDS

_REG_PARAM = 0.02


def board_features(boards: DataFrame, cells: DataFrame) -> DataFrame:
    """Return fill, height, hole, bumpiness and speed features with the ``topped_out`` label."""
    return with_profile(boards, cells).select(
        "board_id",
        "topped_out",
        "n_cells",
        "max_height",
        "n_holes",
        F.log1p("n_holes").alias("log_holes"),
        F.log1p("bumpiness").alias("log_bumpiness"),
        GAME_SCORING_SCHEME.standing(F.col("lines_total"))["interval_ms"].alias(
            "interval_ms"
        ),
    )


def run_topout_training(
    spark: SparkSession, boards: str, cells: str, output: str
) -> Version:
    """Train on the labelled boards that are not held out, then score every board."""
    examples = board_features(
        BOARDS.read(spark, boards), BOARD_CELLS.read(spark, cells)
    )
    examples = examples.withColumn("held_out", is_held_out(F.col("board_id")))
    return train_classifier(
        examples, "board_id", "topped_out", "risk", _REG_PARAM, output
    )


def score_boards(
    model_version: Version, boards: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return ``board_id, risk`` for new boards using a model from `run_topout_training`."""
    risk = LogisticModel.read(model_version).score()
    return board_features(boards, cells).select("board_id", risk.alias("risk"))


def topout_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled boards and return each board's probability of topping out soon."""
    input_paths = BOARDS.path(data_dir), BOARD_CELLS.path(data_dir)
    model_version = run_topout_training(
        spark, *input_paths, scratch_folder(spark, "topout-model")
    )
    return model_version.read("scores").drop("topped_out")
