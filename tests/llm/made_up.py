"""Helpers for building small test corpora. All texts, names and insults are synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.tasks import arrow_schema

SYLLABLES = {
    "north": "sk tr ald orn eth und grim vik str holm".split(),
    "south": "la mi ño ra ció pe sa lo que é".split(),
    "east": "가 나 다 라 마 바 사 아 자 하".split(),
}

EDGE_CASE_TEXTS = [
    *[
        None,
        None,
        "",
        "",
        " ",
        "\n\n\n\n",
        "!!!",
        "???",
        "\x00",
        "12345",
        "x",
        "X",
        "É",
        "é",
    ],
    *["one two", "One, TWO!", "\U0001f600 smile \U0001f600", "é J̌ İstanbul ΟΔΟΣ"],
    *[
        "tab\tand\r\nreturn\x0b\x0c\x1c\x85  end.",
        "it's they'LL 'S. a.., b!? <|endoftext|>.",
    ],
]


def make_sentence(rng: Random, n_words: int = 10, lang: str = "north") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def make_prose(rng: Random, n_lines: int = 6, lang: str = "north") -> str:
    return "\n".join(
        make_sentence(rng, rng.randint(5, 15), lang) for _ in range(n_lines)
    )


def make_long_text(rng: Random) -> str:
    """Generate a text larger than the block size that tasks process."""
    return make_prose(rng, 17_000)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def word_matches(text: str | None) -> list[re.Match]:
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def words(text: str | None) -> tuple[str, ...]:
    return tuple(match[0] for match in word_matches(text))


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa_schema))
    return df.repartition(3, pa_schema.names[0])


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with operators' output or internal columns."""
    internal_names = ["row", "n", "key", "lines", "found", "_salt", "dotted.name"]
    return docs.withColumns(
        {name: F.lit("extra") for name in [*internal_names, *names]}
    )
