"""Find passages of documents that copy, exactly or nearly, an item of a benchmark.

Texts are sequences of word shingles. A shingle weighs less the more items have it, so the stock
phrases of a benchmark prove little. Windows of the items' sizes, at every position of a document,
get a SimHash fingerprint. A multi-index finds every item of that size within a Hamming radius, and
the exact share of the item's weight that the window contains then decides.

A window cannot reach the threshold unless its shingles that the benchmark has at all weigh that
share of the lightest item of its size. Only such windows are fingerprinted, which loses nothing
and spares nearly the whole corpus.

A passage that has lost a line, or that quotes only a part of an item, need not resemble the whole
item. So every long run of an item's words, a quote, is also looked up exactly.

Everything is done by built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from siltgate.functions.literals import typed_literal
from siltgate.llm import columns
from siltgate.llm.columns import ROW_KEY, let
from siltgate.llm.simhash import HammingIndex, Tallies
from siltgate.llm.storage import broadcast_if_small, store

# The weight of a shingle that at most one item has.
FULL_WEIGHT = 8


@dataclass(frozen=True)
class Benchmark:
    """A benchmark made ready for the search; see ``prepare_benchmark``.

    ``sizes`` are the different numbers of shingles that its items have, in order, and ``lightest``
    is the least weight of an item of each size. ``quotes`` has the hash and the place of every run
    of ``quote_shingles`` shingles in an item.
    """

    items: DataFrame
    weights: DataFrame
    quotes: DataFrame
    item_count: int
    sizes: list[int]
    lightest: list[int]
    shingle_words: int
    quote_shingles: int
    tallies: Tallies


def prepare_benchmark(
    items: DataFrame, shingle_words: int = 5, quote_words: int = 13
) -> Benchmark:
    """Weigh and fingerprint rows of ``item_id`` and ``text``.

    Case, punctuation and layout are ignored. An item with fewer words than a shingle is too short
    to be evidence and matches nothing. Repeated items count once. A quote is a run of at least
    ``quote_words`` words of one item, and never shorter than a shingle.
    """
    shingles = let(
        columns.normalized_words(columns.text()),
        lambda words: _hash_all_shingles(words, shingle_words),
    )
    distinct = items.select("item_id", shingles.alias("shingles")).distinct()
    numbered = store(distinct.withColumn("item", monotonically_increasing_id()))
    size = F.size("shingles")
    count, total, sizes = (
        numbered.filter(size > 0)
        .agg(F.count("*"), F.sum(size), collect_set(size))
        .first()
    )
    sizes = sorted(sizes) or [1]
    tallies = Tallies.up_to(2 * sizes[-1] * FULL_WEIGHT)

    spread = numbered.select("item", "item_id", explode("shingles").alias("shingle"))
    uses = spread.groupBy("item", "item_id", "shingle").agg(F.count("*").alias("uses"))
    weight = ceil(FULL_WEIGHT / (1 + log2(F.count("*")))).alias("weight")
    weights = broadcast_if_small(store(uses.groupBy("shingle").agg(weight)), total or 0)

    mass = col("weight") * col("uses")
    sums = [F.sum(lanes) for lanes in tallies.of_feature(col("shingle"), mass)]
    weighed = (
        uses.join(weights, "shingle")
        .groupBy("item", "item_id")
        .agg(
            F.sum("uses").cast("int").alias("size"),
            F.sum(mass).alias("item_weight"),
            tallies.fingerprint(sums, F.sum(mass)).alias("item_print"),
            collect_list(struct("shingle", "weight", "uses")).alias("bag"),
        )
    )

    weighed = store(weighed)
    least = dict(weighed.groupBy("size").agg(F.min("item_weight")).collect())
    lightest = [least.get(each, FULL_WEIGHT) for each in sizes]

    run = max(quote_words - shingle_words + 1, 1)
    placed = posexplode(_hash_shingle_runs(col("shingles"), run)).alias(
        "place", "quote"
    )
    quotes = broadcast_if_small(numbered.select("item", placed), total or 0)
    return Benchmark(
        weighed, weights, quotes, count, sizes, lightest, shingle_words, run, tallies
    )


def find_leaks(
    docs: DataFrame,
    benchmark: Benchmark,
    threshold: float = 0.8,
    index: HammingIndex | None = None,
) -> DataFrame:
    """One row per input row: ``doc_id``, whether it is ``contaminated``, and its ``leaks``.

    A window's ``similarity`` is the share of an item's weight that it contains. It matches if that
    reaches the threshold, or if it lines up with the item at a quote. A leak names an ``item_id``,
    the first word (``start``) of the most similar match, and its ``similarity``; of equally good
    windows the earliest is taken. A window is cut short at the end of its text. Exact copies and
    quotes are always found. Unless ``index`` is given, its radius is sized to hold 97% of the
    windows that are right on the threshold and as heavy as their item.

    A text that is null or shorter than a shingle is clean. Rows that share an id or have none are
    judged by their own texts, and repeated rows stay repeated.
    """
    leak = struct("item_id", "start", "similarity")
    matches = _find_best_matches(docs, benchmark, threshold, index)
    found = matches.groupBy(ROW_KEY).agg(sort_array(collect_list(leak)).alias("leaks"))
    return (
        docs.select(columns.doc_id(), *columns.row_key())
        .join(found, ROW_KEY, "left")
        .select(
            "doc_id",
            col("leaks").isNotNull().alias("contaminated"),
            coalesce("leaks", array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: Benchmark,
    threshold: float = 0.8,
    index: HammingIndex | None = None,
) -> DataFrame:
    """The rows, unchanged, in which ``find_leaks`` finds nothing."""
    matches = _find_best_matches(docs, benchmark, threshold, index).select(ROW_KEY)
    return (
        columns.with_row_key(docs).join(matches, ROW_KEY, "left_anti").select("row.*")
    )


def _find_best_matches(
    docs: DataFrame, benchmark: Benchmark, threshold: float, index: HammingIndex | None
) -> DataFrame:
    """Per document and item, the best verified window."""
    # Two equally heavy bags with this share in common have this Jaccard similarity.
    index = index or HammingIndex.for_similarity(threshold / (2 - threshold))
    stretches = _find_candidate_segments(docs, benchmark, threshold)
    near = _find_similar_items(
        _fingerprint_windows(stretches, benchmark, threshold), benchmark, index
    )
    quoted = _find_quoted_items(stretches, benchmark).withColumn("quoted", lit(True))
    candidates = near.withColumn("quoted", lit(False)).unionByName(quoted)

    def common_weight(total: Column, entry: Column) -> Column:
        in_window = F.size("window") - F.size(array_remove("window", entry["shingle"]))
        return total + entry["weight"] * F.least(entry["uses"], in_window)

    def if_matching(similarity: Column) -> Column:
        start = (col("origin") + col("at")).alias("start")
        match = struct((-similarity).alias("negated"), start)
        return when(col("quoted") | (similarity >= threshold), match)

    common = aggregate("bag", lit(0).cast("long"), common_weight)
    best = F.min(let(common / col("item_weight"), if_matching))
    verified = (
        candidates.join(stretches, "stretch")
        .join(
            benchmark.items.select("item", "item_id", "size", "item_weight", "bag"),
            "item",
        )
        .withColumn("window", F.slice("shingles", col("at") + 1, col("size")))
        .groupBy(*ROW_KEY, "item_id")
        .agg(best.alias("best"))
        .select(
            *ROW_KEY,
            "item_id",
            "best.start",
            (-col("best.negated")).alias("similarity"),
        )
    )
    return store(verified.filter(col("similarity").isNotNull()))


def _find_candidate_segments(
    docs: DataFrame, benchmark: Benchmark, threshold: float
) -> DataFrame:
    """The ``shingles`` of the stretches of text that have enough of the benchmark's for a match.

    Stretches are twice as long as the longest item and overlap by half, so every window lies in
    the stretch in whose first half it starts.
    """
    step = benchmark.sizes[-1]
    width = benchmark.shingle_words
    texts = docs.select(*columns.row_key(), columns.text())
    words, at = col("words"), col("at")
    origins = array(at - at % step, at - at % step - step)
    least_known = min(
        threshold * benchmark.sizes[0] / FULL_WEIGHT, benchmark.quote_shingles
    )
    suspects = (
        texts.select(*ROW_KEY, columns.normalized_words(col("text")).alias("words"))
        .withColumn("at", explode(columns.indices(F.size(words) - width + 1)))
        .select(*ROW_KEY, "at", _hash_shingle(words, at, width).alias("shingle"))
        .join(benchmark.weights, "shingle", "left_semi")
        .select(*ROW_KEY, explode(origins).alias("origin"))
        .groupBy(*ROW_KEY, "origin")
        .count()
        .filter((col("origin") >= 0) & (col("count") >= least_known))
        .groupBy(ROW_KEY)
        .agg(collect_list("origin").alias("origins"))
    )
    excerpt = F.slice(words, col("origin") + 1, 2 * step + width - 1)
    stretches = (
        texts.join(store(suspects), ROW_KEY)
        .withColumn("words", columns.normalized_words(col("text")))
        .withColumn("origin", explode("origins"))
        .withColumn(
            "shingles", let(excerpt, lambda some: _hash_all_shingles(some, width))
        )
        .select(*ROW_KEY, "origin", "shingles")
    )
    return store(stretches.withColumn("stretch", monotonically_increasing_id()))


def _fingerprint_windows(
    stretches: DataFrame, benchmark: Benchmark, threshold: float
) -> DataFrame:
    """The ``print`` of every hopeful window, from running sums over its stretch."""
    weight = coalesce("weight", lit(FULL_WEIGHT))
    lanes = benchmark.tallies.of_feature(col("shingle"), weight)
    tallies = {f"tally_{number}": each for number, each in enumerate(lanes)}
    terms = {"weight": weight, "known": coalesce("weight", lit(0)), **tallies}
    so_far = (
        Window.partitionBy("stretch")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = struct(
        "at", *(F.sum(term).over(so_far).alias(n) for n, term in terms.items())
    )
    nothing = struct(
        lit(-1).alias("at"), *(lit(0).cast("long").alias(n) for n in terms)
    )

    sums, at = col("sums"), col("at")
    length = F.size(sums) - 1
    before = sums[at]
    after = sums[F.least(at + col("size"), length)]
    inside = {name: after[name] - before[name] for name in terms}
    fingerprint = benchmark.tallies.fingerprint(
        [inside[n] for n in tallies], inside["weight"]
    )
    # Known not to be null, it is not computed a second time for a null test below the next join.
    fingerprint = coalesce(fingerprint, lit(0)).alias("print")
    sizes = posexplode(typed_literal(benchmark.sizes, "array<int>")).alias(
        "nth", "size"
    )
    lightest = typed_literal(benchmark.lightest, "array<long>")[col("nth")]
    return (
        stretches.select("stretch", posexplode("shingles").alias("at", "shingle"))
        .join(benchmark.weights, "shingle", "left")
        .select("stretch", running.alias("running"))
        .groupBy("stretch")
        .agg(array_prepend(sort_array(collect_list("running")), nothing).alias("sums"))
        .withColumn(
            "at", explode(columns.indices(F.least(length, lit(benchmark.sizes[-1]))))
        )
        .select("*", sizes)
        .filter(inside["known"] / lightest >= threshold)
        .select("stretch", "at", "size", fingerprint)
    )


def _find_similar_items(
    windows: DataFrame, benchmark: Benchmark, index: HammingIndex
) -> DataFrame:
    """Each window with every item of its size whose fingerprint is within the radius."""
    flips = index.flips()
    entries = (
        benchmark.items.select("item", "size", "item_print")
        .withColumn("key", explode(index.keys(col("item_print"))))
        .withColumn("flip", explode(typed_literal(flips, "array<long>")))
        .select(
            "item",
            "size",
            "item_print",
            col("key").bitwiseXOR(col("flip")).alias("key"),
        )
    )
    entries = broadcast_if_small(
        entries, benchmark.item_count * index.blocks * len(flips)
    )
    return (
        windows.withColumn("key", explode(index.keys(col("print"))))
        .join(entries, ["size", "key"])
        .filter(index.reports(col("key"), col("print").bitwiseXOR(col("item_print"))))
        .select("stretch", "at", "item")
    )


def _find_quoted_items(stretches: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Each quoted item with the window that it would fill if the quote went on to both sides."""
    placed = posexplode(
        _hash_shingle_runs(col("shingles"), benchmark.quote_shingles)
    ).alias("at", "quote")
    aligned = greatest(col("at") - col("place"), -col("origin"))
    return (
        stretches.select("stretch", "origin", placed)
        .join(benchmark.quotes, "quote")
        .select("stretch", aligned.alias("at"), "item")
        .filter(col("at").between(0, benchmark.sizes[-1] - 1))
        .distinct()
    )


def _hash_shingle_runs(shingles: Column, length: int) -> Column:
    firsts = columns.indices(F.size(shingles) - length + 1)
    return transform(firsts, lambda at: xxhash64(F.slice(shingles, at + 1, length)))


def _hash_shingle(words: Column, at: Column, width: int) -> Column:
    return xxhash64(*(words[at + step] for step in range(width)))


def _hash_all_shingles(words: Column, width: int) -> Column:
    firsts = columns.indices(F.size(words) - width + 1)
    return transform(firsts, lambda at: _hash_shingle(words, at, width))
