"""Small synthetic text corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": ["kri", "sto", "vag", "holm", "ørn", "bek", "sk", "und"],
    "south": ["la", "mio", "ta", "ção", "ne", "ri", "bel", "o"],
    "east": ["да", "ми", "ско", "ва", "ный", "ро"],
}
# Column names that the operators use internally, added to test inputs to expose collisions.
CONFLICTING_COLUMNS = """
    doc identity key digest sha256 row_no copies first_id spans lot place stream rank block slot
    fingerprint kept score found ids part offset held_out count salt
""".split()


def prose(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, long or unusually spaced text and null, duplicate or extreme IDs."""
    duplicate_text = prose(901, 90)
    long_text = prose(902, 30_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c "),
        (9004, "12 345 !?"),
        (9005, "ONE"),
        (9006, "  Two\tWords\n"),
        (9007, "no\xa0break \x1c日本語 É\x85 😀\x00"),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, prose(903, 70)),
        (9009, prose(904, 70)),
        (None, prose(903, 70)),
        (None, prose(905, 60)),
        (None, None),
        (-(2**63), prose(906, 60)),
        (2**63 - 2, prose(906, 60)),
        (9010, long_text),
        (9011, "x" * 3_000 + " " + long_text[-2_000:]),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows and add CONFLICTING_COLUMNS."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs = spark.createDataFrame(
        padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return docs.coalesce(num_partitions).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
