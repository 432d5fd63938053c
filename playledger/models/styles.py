"""Cluster players into play styles by their distribution of key presses."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.constants import constant_table
from playledger.games.events import INPUT_EVENTS, is_type
from playledger.sources.scratch import scratch_folder, staged
from playledger.sources.store import Store, Version
from playledger.sources.tables import GAME_EVENTS

N_STYLES = 4

# Input event types counted in each share column.
SHARES = {
    "side_share": ("left", "right"),
    "rotate_share": ("rotate",),
    "soft_share": ("soft_drop",),
    "hard_share": ("hard_drop",),
}

# k-means can converge to a poor local optimum, so run it with several seeds.
_SEEDS = (1, 2, 3, 4)


def key_shares(events: DataFrame) -> DataFrame:
    """Return each player's ``n_inputs`` and the share of each input category."""
    inputs = (
        events.where(is_type(*INPUT_EVENTS))
        .select("event_id", "player_id", "event_type")
        .distinct()
    )
    shares = (
        F.avg(is_type(*event_types).cast("int")).alias(name)
        for name, event_types in SHARES.items()
    )
    return inputs.groupBy("player_id").agg(F.count("*").alias("n_inputs"), *shares)


def fit_centres(shares: DataFrame) -> list[list[float]]:
    """Return the centres of the lowest-cost k-means run, sorted to keep style numbers stable."""
    if shares.isEmpty():
        return [[1 / len(SHARES)] * len(SHARES)]
    vectors = VectorAssembler(inputCols=list(SHARES), outputCol="features").transform(
        shares
    )

    @inheritable_thread_target(shares.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=N_STYLES, seed=seed, maxIter=50).fit(vectors)

    with ThreadPoolExecutor(len(_SEEDS)) as pool:
        best_model = min(
            pool.map(fit_kmeans, _SEEDS), key=lambda model: model.summary.trainingCost
        )
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def assign_styles(centres: DataFrame, shares: DataFrame) -> DataFrame:
    """Add the ``style_no`` of the nearest stored centre to rows from `key_shares`."""
    distances = (
        F.struct(
            sum((F.col(name) - centre[name]) ** 2 for name in SHARES).alias("distance"),
            F.lit(centre.style_no).alias("style_no"),
        )
        for centre in centres.take(N_STYLES)
    )
    return shares.withColumn("style_no", F.array_min(F.array(*distances)).style_no)


def run_style_clustering(spark: SparkSession, events: str, output: str) -> Version:
    """Publish the cluster ``centres`` and a ``players`` table of input shares and styles."""
    player_shares = key_shares(GAME_EVENTS.read(spark, events))
    with staged(player_shares) as shares, Store(spark, output).publish() as version:
        centre_rows = [
            (style_no, *centre) for style_no, centre in enumerate(fit_centres(shares))
        ]
        centres = version.write(
            "centres", constant_table(spark, ["style_no", *SHARES], centre_rows)
        )
        version.write("players", assign_styles(centres, shares))
    return version


def play_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's input shares and assigned play style."""
    output = scratch_folder(spark, "play-styles")
    return run_style_clustering(spark, GAME_EVENTS.path(data_dir), output).read(
        "players"
    )
