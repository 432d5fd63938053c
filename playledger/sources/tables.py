"""Input table schemas, with batch and streaming readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playledger import settings
from playledger.sources import filesystem

# By default Spark ignores files over a week older than the newest, which can skip copied files.
_MAX_FILE_AGE = "100000d"


@dataclass(frozen=True)
class Table:
    """A Parquet input with an explicit schema, so that no job depends on schema inference."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return filesystem.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or folder with this table's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the table from ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def stream(
        self, spark: SparkSession, path: str, at_once: bool = False
    ) -> DataFrame:
        """Stream the Parquet files that arrive at ``path``, regardless of file age.

        Each micro-batch has a byte limit, unless ``at_once`` is set to read all available files.
        """
        if filesystem.is_file(spark, path):
            # The file source requires a folder or a glob, so wrap the file name in a glob.
            folder, _, name = path.rpartition("/")
            path = f"{folder or '.'}/{{{name}}}"
        rate_limit = (
            {} if at_once else {"maxBytesPerTrigger": settings.trigger_bytes(spark)}
        )
        reader = spark.readStream.schema(self.schema).options(
            maxFileAge=_MAX_FILE_AGE, **rate_limit
        )
        return reader.parquet(path)


_TIMESTAMP_FIELDS = "ts timestamp_ntz, received_at timestamp_ntz"
_PIECE_FIELDS = "kind string, shape array<array<int>>, pos int, lane int"

GAME_EVENTS = Table(
    "game_events",
    f"event_id bigint, player_id bigint, {_TIMESTAMP_FIELDS}, event_type string, dt_ms int, "
    "kind string, cleared int, app_version string",
)
PASSWORD_ATTEMPTS = Table(
    "password_attempts",
    f"attempt_id bigint, prompt_id bigint, player_id bigint, {_TIMESTAMP_FIELDS}, "
    "channel string, candidate string",
)
CONSOLE_LINES = Table(
    "console_lines",
    f"line_id bigint, session_id bigint, player_id bigint, {_TIMESTAMP_FIELDS}, line_text string",
)
CONSOLE_FILES = Table(
    "console_files",
    "file_id bigint, player_id bigint, received_at timestamp_ntz, body binary",
)
PLAYERS = Table(
    "players",
    "player_id bigint, handle string, platform string, joined_at timestamp_ntz, is_bot boolean",
)
BOARDS = Table(
    "boards",
    "board_id bigint, player_id bigint, saved_at timestamp_ntz, score bigint, "
    f"lines_total bigint, {_PIECE_FIELDS}, next_kind string, topped_out boolean",
)
BOARD_CELLS = Table("board_cells", "board_id bigint, pos int, lane int, kind string")
PIECE_CLAIMS = Table(
    "piece_claims",
    f"claim_id bigint, board_id bigint, {_TIMESTAMP_FIELDS}, {_PIECE_FIELDS}",
)
CELL_WRITES = Table(
    "cell_writes",
    f"write_id bigint, board_id bigint, {_TIMESTAMP_FIELDS}, pos int, lane int, kind string",
)
PIECE_LOCKS = Table(
    "piece_locks",
    f"lock_id bigint, recording_id bigint, player_id bigint, move_no int, {_PIECE_FIELDS}",
)
PIECE_KINDS = Table(
    "piece_kinds",
    "kind string, shape array<array<int>>, colour struct<r:int,g:int,b:int>",
)
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
LINEITEM = Table(
    "lineitem",
    "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
    "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
)
SHOP_EVENTS = Table(
    "events", "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
)
