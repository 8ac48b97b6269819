"""Small test corpora. All words, documents and labels are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.storage.scratch import materialize

SYLLABLES = ["ta", "ne", "ri", "so", "lu", "ma", "ké", "di", "po", "ver", "an", "el"]
# Synthetic insults are one of these two stems followed by any suffix.
INSULT_STEMS = ["grumf", "zöx"]


def create_stored_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from the rows and materialize it as three files."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return materialize(spark.createDataFrame(table).repartition(3))


def with_clashing_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus a dotted column name and a map column."""
    clashing_columns = dict.fromkeys((*column_names, "row", "a.b"), F.lit("mine"))
    return df.withColumns({**clashing_columns, "tags": F.expr("map(1, 2)")})


def assert_columns_preserved(df: DataFrame, *column_names: str) -> None:
    """Assert that the string columns from `with_clashing_columns` are unchanged and all column names are unique."""
    assert {
        value
        for row in df.select(*column_names, "row", "`a.b`").collect()
        for value in row
    } == {"mine"}
    assert len(set(df.columns)) == len(df.columns)


def word(rng: random.Random) -> str:
    """Generate a random word of one to three syllables."""
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    """Generate sentences of four to twelve words, with random line breaks between them."""
    sentences = (
        " ".join(word(rng) for _ in range(rng.randint(4, 12))).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def generate_low_quality_text(rng: random.Random, num_sentences: int) -> str:
    """Generate prose corrupted with all caps, repeated words or symbols."""
    corrupt_word = rng.choice(
        [
            lambda word: word.upper() + "!!",
            lambda word: f"{word} " * 9,
            lambda word: word + " ##",
        ]
    )
    return " ".join(map(corrupt_word, generate_prose(rng, num_sentences).split()))


def insert_insults(rng: random.Random, text: str) -> str:
    """Return the text with three insults inserted at random positions."""
    words = text.split(" ")
    for _ in range(3):
        words.insert(
            rng.randrange(len(words) + 1), rng.choice(INSULT_STEMS) + word(rng)
        )
    return " ".join(words)


def generate_labelled_texts(
    count: int, seed: int = 0
) -> list[tuple[int, str, int, int]]:
    """Generate (doc_id, text, quality, toxic) rows; one in seven is low quality and one in seven is toxic."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        bucket = doc_id % 7
        num_sentences = rng.randint(2, 25)
        text = (
            generate_low_quality_text(rng, num_sentences)
            if bucket == 0
            else generate_prose(rng, num_sentences)
        )
        rows.append(
            (
                doc_id,
                insert_insults(rng, text) if bucket == 1 else text,
                int(bucket != 0),
                int(bucket == 1),
            )
        )
    return rows
