"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import BROADCAST_ROWS_CONF
from tallyhouse.llm.frequent import FREQUENT_DOCUMENTS_CONF

Texts = list[tuple[int | None, str | None]]

# Forces small inputs through the large-scale code paths.
LARGE_SCALE_CONF = {
    BROADCAST_ROWS_CONF: "0",
    FREQUENT_DOCUMENTS_CONF: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.shuffle.partitions": "5",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two",
    "One\ttwo\n",
    "É é 𝄞 no\u00a0break\u2003here \x00 \x1c \x85 日本語 。",
    "a a a a a a a a a a a a",
    "it's  they'll   3.14, x.y,z <|endoftext|> end. \n\n next ,. ' s",
]
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "draw",
    "stretch",
    "size",
    "rank",
    "count",
    "first",
    "hub",
    "block",
    "position",
    "start",
    "a.b",
)


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the word list with random substitutions, deletions and insertions."""
    edited = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocabulary=4
        )
    return edited


def generate_corpus(seed: int, longest: int = 30_000) -> Texts:
    """Generate a corpus with edge cases, a very long text, near-duplicate clusters and chains, and a shared passage."""
    rng = random.Random(seed)
    passage, word_lists = generate_words(rng, 70), [generate_words(rng, longest)]
    for size, num_copies in [(3, 4), (9, 8), (25, 15), (60, 12), (130, 70), (400, 6)]:
        base = generate_words(rng, size)
        word_lists += [
            apply_random_edits(rng, base, rng.randrange(2 + size // 30))
            for _ in range(num_copies)
        ]
    chain = generate_words(rng, 200)
    word_lists += [chain[shift : shift + 100] for shift in range(0, 100, 4)]
    word_lists += [
        generate_words(rng, rng.randrange(30))
        + passage
        + generate_words(rng, rng.randrange(9))
        for _ in range(30)
    ]
    word_lists += [
        generate_words(rng, rng.randrange(1, 70), vocabulary=2) for _ in range(40)
    ]
    texts = [
        "".join(word + rng.choice("     \n\t") for word in words)
        for words in word_lists
    ] + EDGE_CASE_TEXTS * 2
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 10**12), len(texts) - 2)]
    rng.shuffle(ids)
    return list(zip(ids, texts))


def documents(spark: SparkSession, texts: Texts, clashing: bool = True) -> DataFrame:
    columns = {
        "doc_id": [doc_id for doc_id, _ in texts],
        "text": [text for _, text in texts],
    }
    docs = spark.createDataFrame(
        pa.table(columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
    )
    return (
        docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})
        if clashing
        else docs
    )
