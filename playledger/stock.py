"""Stock balances with a capacity limit, using the same bounds check as piece movement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.folds import bounded_balance
from playledger.plans.timeline import Timeline
from playledger.sources.tables import LINEITEM

OPENING_STOCK = 100
CAPACITY = 200

_LINE_NUMBER_UPPER_BOUND = 2**31


def stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock per product from shipments and returns, rejecting out-of-bounds movements."""
    quantity = F.col("l_quantity")
    # Any quantity above capacity is rejected, so capping it does not change the result.
    capped_quantity = F.least(quantity, F.lit(CAPACITY + 1)).cast("long")
    movements = (
        LINEITEM.load(spark, data_dir)
        .dropna(subset=["l_partkey", "l_shipdate"])
        .where((quantity > 0) & (quantity % 1 == 0))
        .select(
            "l_partkey",
            "l_shipdate",
            "l_orderkey",
            F.coalesce("l_linenumber", F.lit(_LINE_NUMBER_UPPER_BOUND)).alias("line"),
            F.when(F.col("l_returnflag") == "R", capped_quantity)
            .otherwise(-capped_quantity)
            .alias("change"),
        )
    )
    timeline = Timeline.of(
        movements, ["l_partkey"], movements.columns[1:], repeats="count"
    )
    return bounded_balance(timeline, F.col("change"), OPENING_STOCK, 0, CAPACITY)
