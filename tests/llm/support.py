"""Synthetic test corpora and reference implementations of logic shared by several operators."""

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests import models
from tests.support import make_df

# Column names the operators also use, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "rank",
    "variant",
    "row",
    "node",
    "words",
    "spans",
    "size",
    "found",
    "kept",
    "score",
)


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words, deterministically for the given arguments."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], seed: object = "") -> str:
    """Replace the words at the given positions with random words."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = generate_text((seed, position), 1)
    return " ".join(tokens)


# Null, empty, blank, non-ASCII and very long texts; a duplicate row; duplicate and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\r\n "),
    (9004, "Ünïcödé 😀 naïve café 東京\x00 İstanbul"),
    (9005, "\n".join(generate_text(("long", line), 400) for line in range(60))),
    (9006, generate_text("twice", 70)),
    (9006, generate_text("twice", 70)),
    (9007, generate_text("one text", 60)),
    (9007, generate_text("another text", 60)),
    (None, generate_text("twice", 70)),
    (None, None),
    (-5, "word"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, ``extra_schema`` and ``CONFLICTING_COLUMNS``."""
    df = make_df(spark, rows, f"doc_id bigint, text string{extra_schema}")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs"))).coalesce(3)


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split the text on ASCII whitespace, optionally lowercasing A-Z."""
    encoded = (text or "").encode()
    return re.findall(
        r"[^\x20\x09-\x0D]+", (encoded.lower() if lower else encoded).decode()
    )


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    """Return every window of ``width`` consecutive items."""
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def shingle_set(items: Sequence, width: int) -> set[tuple]:
    """Return the distinct shingles. A non-empty sequence shorter than ``width`` is one shingle."""
    return set(sliding_windows(items, min(width, len(items)))) if items else set()


def cluster_by_similarity(sets: Sequence[set], threshold: str) -> list[int]:
    """Cluster by all-pairs Jaccard similarity and return the lowest index in each set's cluster."""
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap)
        >= Fraction(threshold)
    ]
    roots = {node: root for node, root, _ in models.groups(edges)}
    return [roots.get(i, i) for i in range(len(sets))]


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan has an operator that runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search("Python|Pandas|InArrow", plan) is not None
