"""Helpers for building small test corpora. All texts, languages and hosts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from musterbook.operators.frames import create_literal_df

SYLLABLES = {
    "north": ["th", "er", "on", "an", "ing", "st", "wh", "ble", "ea", "ly"],
    "south": ["ció", "ña", "do", "os", "ue", "ll", "rra", "mi", "ez", "que"],
    "east": ["жи", "ко", "на", "ст", "ов", "ый", "пр", "ле", "то", "ща"],
}

# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMNS = [
    *(
        "rank",
        "variant",
        "Rank_",
        "item",
        "flags",
        "cut",
        "found",
        "fields",
        "windows",
        "hits",
    ),
    *(
        "row",
        "words",
        "hash",
        "label",
        "draw",
        "host",
        "verdict",
        "duplicate",
        "prediction",
    ),
    *("pieces", "length", "node", "score", "kept", "removed", "a.b"),
]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build ``(doc_id, text)`` rows with null, empty, non-word, very long and duplicate values."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 60)
    texts = [
        None,
        "",
        " \n\t\n",
        "!!! ...",
        "one",
        "\0 İK ß 😀 é\r\n",
        "a" * 3000,
        "ab " * 900,
    ]
    texts.append("\n".join(generate_text(rng, 500) for _ in range(40)))
    duplicate_id_rows = [
        (first_id + 20, duplicate_text),
        (first_id + 20, duplicate_text),
        (first_id + 20, generate_text(rng, 30)),
    ]
    return [
        *enumerate(texts, first_id),
        *duplicate_id_rows,
        (None, generate_text(rng, 40)),
        (None, None),
    ]


def make_docs_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition documents DataFrame; ``extra_schema`` is DDL for extra columns."""
    return create_literal_df(
        spark, rows, f"doc_id bigint, text string, {extra_schema}".rstrip(", ")
    )


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def assert_columns_preserved(rows: list, replaced: tuple[str, ...] = ()) -> None:
    """Assert that the colliding columns are unchanged, except for the outputs in ``replaced``."""
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in {*COLLIDING_COLUMNS} - {*replaced}
    )


def plain_words(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def distinct_sorted_by_id(rows: list[tuple]) -> list[tuple]:
    """Deduplicate the rows and sort them by ID, nulls last."""
    return sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0))
