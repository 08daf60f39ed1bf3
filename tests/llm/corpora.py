"""Small synthetic corpora, including edge cases that every operator must handle."""

import random

from pyspark.sql.functions import lit

SYLLABLES = ["ba", "ré", "mi", "To", "un", "ß", "ko", "la", "ING", "ñe", "de", "zu"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket row document size rank keep fingerprint component start length ids piece offset"
    " text_hash spans copies words hash node position _key_0"
).split() + ["a.b"]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows(long_words=30_000):
    """Return null, empty, blank and very long texts, duplicate rows, and null and duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "x"),
        (904, generate_text(904, long_words)),
        (905, "z" * 3000),
        (906, "😀 野球    İ\x00 ſ  it's\n\n 'll <|endoftext|> \x1c \u0085 " * 9),
        (907, generate_text(907, 40)),
        (907, generate_text(907, 40)),
        (907, generate_text(908, 40)),
        (None, generate_text(909, 40)),
        (None, None),
        (-(2**63), generate_text(910, 30)),
        (2**63 - 1, generate_text(910, 30)),
    ]


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text[, source]) rows, plus columns with conflicting names."""
    padded = [(*row, None)[:3] for row in rows]
    df = spark.createDataFrame(
        padded, "doc_id bigint, text string, source string"
    ).coalesce(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
