"""Generate small tables of edge-case rows. All data, including passwords and chat, is synthetic.

Each log is skewed so that key 1 holds a third of the rows, and has one heavily duplicated row.
Timestamps are coarse-grained so that ties and exact boundary values are common.
"""

from datetime import datetime, timedelta
from random import Random

from playledger.sources import tables as t

INT_MAX = 2**31 - 1

SHAPES = {
    "I": [[1, 1, 1, 1]],
    "J": [[1, 0, 0], [1, 1, 1]],
    "L": [[0, 0, 1], [1, 1, 1]],
    "O": [[1, 1], [1, 1]],
    "S": [[0, 1, 1], [1, 1, 0]],
    "T": [[0, 1, 0], [1, 1, 1]],
    "Z": [[1, 1, 0], [0, 1, 1]],
}
_EDGE_CASE_SHAPES = [
    None,
    [],
    [[]],
    [[0, 0]],
    [None, [1], [], [None, 2, -1]],
    [[0, 0, 0], [0, 0, 1], [0, 0, 1]],
    [[1] * 10] * 5,
    [[1] * 10],
    [[1] * 5] * 2,
    [[1] * 11],
    [[1]] * 23,
    [[1], [0], [0], [1]],
    [[0] * 70 + [1]],
]
_KINDS = [*SHAPES, *SHAPES, "i", "X", " T", "."]
_EVENT_TYPES = [
    *["lock"] * 14,
    *["left", "right", "left", "rotate"] * 3,
    *["start", "restart", "soft_drop", "hard_drop", "other_key", "game_over", "quit"],
    *[None, "LOCK", "start ", ""],
]
_PLATFORMS = [None, "", " ", "Desktop ", "desktop", "\tkiosk", "KİOSK", "unknown"]
_VALID_PASSWORDS = [
    "Spark#42",
    "Spark#42\n",
    "Spark#x٣",
    "Other!77x",
    "Aa1!" * 50,
    "Wide#ab\U0001d7d8",
]
_INVALID_PASSWORDS = [
    *[
        None,
        "",
        "\n",
        "Spa#42",
        "Spar#42\n",
        "spark#42",
        "SPARK#42",
        "Spark#xy",
        "Spark942",
    ],
    *[
        "Spark #42",
        "Spark#42\r\n",
        "Spark#42\n\n",
        "Spark#42가",
        "Spa#4\U0001f600\U0001f600",
    ],
]
_TEXTS = [
    *[
        None,
        "",
        " ",
        "hello",
        "안녕",
        "%s {0} \\n",
        "a\rb",
        "a\nb",
        "a\u2028b",
        "\ufeffmark",
        "a\tb",
    ],
    *[
        "!QUIT",
        " !quit",
        "! q u\ti t",
        "quit",
        "！quit",
        "!quİt",
        "e\u0301",
        "é",
        "\x00",
    ],
    *["my Spark#42", "Spark#42\tSpark#42 Other!77x\n", "Spark#42,", "\U0001f600"] * 3,
]
_FILE_BODIES = [
    *[
        None,
        b"",
        b"\n",
        b"\r\n\r",
        b"a",
        b"a\n\nb\r\nc\rd",
        b"!quit",
        b"a\n!quit\r\nb\n!quit\n",
    ],
    *[
        b"\xef\xbb\xbf!quit\nx",
        b"\xff",
        b"!quit\n\xc3",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        b"\x00\t\n",
    ],
    "가\u0085나\u2028다\x0b\n !quit\n".encode(),
]

# Just before midnight at a week boundary, within a DST gap in some time zones, and a week later.
_BASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 23, 59),
    datetime(2025, 3, 9, 2, 15),
    datetime(2025, 3, 16, 12),
]
_DELAYS = [
    *[timedelta(0), timedelta(seconds=10), timedelta(minutes=20), timedelta(hours=1)]
    * 4,
    *[timedelta(hours=1, microseconds=1), timedelta(days=6)],
]


class _DataGenerator(Random):
    def key(self, n_keys: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randrange(-2, n_keys)

    def times(self) -> dict:
        offset = timedelta(seconds=30) * self.randrange(5)
        ts = (
            self.choice(_BASE_TIMESTAMPS)
            + offset
            + timedelta(milliseconds=400) * self.randrange(9)
        )
        return {"ts": ts, "received_at": ts + self.choice(_DELAYS)}

    def coordinate(self, size: int) -> int:
        if self.random() < 0.06:
            return self.choice([-INT_MAX - 1, INT_MAX, -70, 64])
        return self.randrange(-2, size)

    def piece(self, depth: int = 20) -> dict:
        shapes = _EDGE_CASE_SHAPES if self.random() < 0.3 else list(SHAPES.values())
        return {
            "kind": self.choice(_KINDS),
            "shape": self.choice(shapes),
            "pos": self.coordinate(depth),
            "lane": self.choice([0, 5]) if self.random() < 0.3 else self.coordinate(10),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 80
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def log(self, id_column: str, n_rows: int, make_row) -> list[dict]:
        ids = self.sample(range(-5, 3 * n_rows), n_rows)
        return self.with_repeats(
            [{id_column: i, **self.times(), **make_row(self)} for i in ids]
        )


def _make_event(dice: _DataGenerator) -> dict:
    return {
        "player_id": dice.key(40),
        "event_type": dice.choice(_EVENT_TYPES),
        "dt_ms": dice.choice(
            [None, -5, 0, 1, 100, 100, 300, 400, 400, 730, 799, 800, INT_MAX]
        ),
        "kind": dice.choice([*_KINDS, None]),
        "cleared": dice.choice([*[0, 1, 2, 3, 4] * 8, None, -1, 5, 25, INT_MAX]),
        "app_version": dice.choice(["1.0", "1.0 ", "2", None]),
    }


def _make_attempt(dice: _DataGenerator) -> dict:
    prompt_id, rare_passwords = dice.key(90), [f"Chain#{dice.randrange(40):03}"] * 6
    is_valid = dice.random() < (0.01 if prompt_id == 1 else 0.45)
    return {
        "prompt_id": prompt_id,
        "player_id": dice.key(150),
        "channel": dice.choice(["terminal", "Terminal", "script", None]),
        "candidate": dice.choice(
            _VALID_PASSWORDS + rare_passwords if is_valid else _INVALID_PASSWORDS
        ),
    }


def _make_line(dice: _DataGenerator) -> dict:
    session_id = dice.key(40)
    is_quit = dice.random() < (0.01 if session_id == 1 else 0.1)
    return {
        "session_id": session_id,
        "player_id": dice.choice([None, dice.key(40), dice.key(40)]),
        "line_text": "!quit" if is_quit else dice.choice(_TEXTS),
    }


def _make_claim(dice: _DataGenerator) -> dict:
    if dice.random() < 0.2:
        return {
            "board_id": 1,
            "shape": SHAPES["O"],
            "pos": 1,
            "lane": dice.randrange(3),
        }
    return {"board_id": dice.key(50), **dice.piece()}


def _write(dice: _DataGenerator) -> dict:
    cell = (
        (1, 2, 1)
        if dice.random() < 0.2
        else (dice.key(50), *map(dice.coordinate, (21, 11)))
    )
    return {
        **dict(zip(("board_id", "pos", "lane"), cell)),
        "kind": dice.choice([None, *"ITTi"]),
    }


def _make_lock(dice: _DataGenerator) -> dict:
    foreign_keys = {"recording_id": dice.key(25), "player_id": dice.key(9)}
    return {**foreign_keys, "move_no": dice.randrange(-1, 60), **dice.piece()}


def _make_board(dice: _DataGenerator, board_id: int) -> dict:
    return {
        "board_id": board_id,
        "player_id": dice.key(45),
        "saved_at": dice.choice(_BASE_TIMESTAMPS),
        "score": dice.choice([0, 700, 2**40]),
        "lines_total": dice.choice([0, 9, 10, 135, 2**35]),
        **dice.piece(depth=6),
        "next_kind": dice.choice([*_KINDS, None]),
        "topped_out": dice.choice([None, True, False]),
    }


def _make_cells(dice: _DataGenerator, board_id: int) -> list[dict]:
    cells = []
    for pos in [
        -1,
        *range(dice.choice([0, 8, 12, 16, 21]) if board_id != 1 else 14, 21),
    ]:
        density = dice.choice([0, 0.2, 0.6, 0.9, 1])
        lanes = (lane for lane in range(-1, 11) if dice.random() < density)
        cells += [
            {
                "board_id": board_id,
                "pos": pos,
                "lane": lane,
                "kind": dice.choice(_KINDS),
            }
            for lane in lanes
        ]
    return cells


def _make_player(dice: _DataGenerator, player_id: int) -> dict:
    return {
        "player_id": player_id,
        "handle": dice.choice([None, "ann", "bo"]),
        "platform": dice.choice(_PLATFORMS),
        "joined_at": dice.choice([*_BASE_TIMESTAMPS, datetime(1969, 12, 31, 23)]),
        "is_bot": dice.choice([None, True, False, False]),
    }


def _make_movement(dice: _DataGenerator) -> dict:
    edge_cases = [None, float("nan"), float("inf"), -3.0, 0.0, 2.5, 1e30, 200.0, 201.0]
    return {
        "l_orderkey": dice.randrange(4),
        "l_partkey": dice.choice([None, *[dice.key(20)] * 9]),
        "l_linenumber": dice.choice([None, 1, 2, INT_MAX]),
        "l_quantity": (
            dice.choice(edge_cases)
            if dice.random() < 0.15
            else float(dice.randrange(1, 90))
        ),
        "l_returnflag": dice.choice(["R", "R", "R", "r", "N", None]),
        "l_shipdate": dice.choice([None, *_BASE_TIMESTAMPS * 3]),
    }


def _make_booking_fields(dice: _DataGenerator) -> dict:
    suppliers = [None, *[dice.key(6)] * 9]
    statuses = ["F", "O", "O", "O", "f", None]
    return {"l_suppkey": dice.choice(suppliers), "l_linestatus": dice.choice(statuses)}


def _make_booking(dice: _DataGenerator) -> dict:
    ship_date = datetime(2024, 12, 31) - timedelta(
        dice.choice([0, 1, 2, 58, 59, 60, 120, 303, 304, 365])
    )
    qty = dice.choice([1.0, 2.0, 3.0, 3.0, 7.0, 20.0] * 9 + [96.0, 97.0, 200.0])
    overrides = {
        "l_partkey": dice.randrange(192),
        "l_quantity": qty,
        "l_shipdate": ship_date,
    }
    return (
        _make_movement(dice)
        | _make_booking_fields(dice)
        | overrides
        | {"l_suppkey": dice.choice([7, 8])}
    )


def _make_shop_event(dice: _DataGenerator) -> dict:
    offset = timedelta(hours=12) * dice.randrange(30) + timedelta(
        microseconds=dice.randrange(2)
    )
    return {
        "event_id": dice.randrange(20),
        "ts": dice.choice(
            [None, *[_BASE_TIMESTAMPS[1] - timedelta(days=4) + offset] * 30]
        ),
        "user_id": dice.choice([None, *[dice.key(30)] * 30]),
        "event_type": dice.choice(
            [
                *["view", "click"] * 8,
                *["purchase"] * 3,
                "signup",
                "signup",
                "error",
                "View",
                None,
            ]
        ),
    }


def tables(seed: int) -> dict[t.Table, list[dict]]:
    dice = _DataGenerator(seed)
    colours = [{"r": 1, "g": 2, "b": 3}, {"r": None, "g": 0, "b": None}]
    rows_by_table = {
        t.GAME_EVENTS: dice.log("event_id", 1200, _make_event),
        t.PASSWORD_ATTEMPTS: dice.log("attempt_id", 500, _make_attempt),
        t.CONSOLE_LINES: dice.log("line_id", 400, _make_line),
        t.PIECE_CLAIMS: dice.log("claim_id", 500, _make_claim),
        t.CELL_WRITES: dice.log("write_id", 900, _write),
        t.PIECE_LOCKS: dice.log("lock_id", 1800, _make_lock),
        t.BOARDS: [_make_board(dice, board_id) for board_id in range(120)],
        t.BOARD_CELLS: dice.with_repeats(
            [c for b in range(-2, 110) for c in _make_cells(dice, b)]
        ),
        t.PLAYERS: [
            _make_player(dice, player_id)
            for player_id in range(-1, 60)
            if player_id % 7
        ],
        t.LINEITEM: dice.with_repeats([_make_movement(dice) for _ in range(500)]),
        t.PIECE_KINDS: [
            {"kind": kind, "shape": shape, "colour": dice.choice(colours)}
            for kind, shape in SHAPES.items()
        ],
        t.CONSOLE_FILES: [
            {"file_id": file_id, "received_at": _BASE_TIMESTAMPS[0], "body": body}
            for file_id, body in enumerate(_FILE_BODIES, start=-1)
        ],
        t.CONVERSATIONS: [
            {"conv_id": 1, "turn": dice.choice([None, 0]), "role": role, "text": text}
            for role in (None, "user", "user")
            for text in _TEXTS
        ],
    }
    rows_by_table[t.LINEITEM] = [
        row | _make_booking_fields(dice) for row in rows_by_table[t.LINEITEM]
    ]
    rows_by_table[t.LINEITEM] += dice.with_repeats(
        [_make_booking(dice) for _ in range(600)]
    )
    rows_by_table[t.SHOP_EVENTS] = dice.with_repeats(
        [_make_shop_event(dice) for _ in range(900)]
    )
    return rows_by_table
