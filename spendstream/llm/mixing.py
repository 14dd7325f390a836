"""Mix the sources of a corpus to target weights, to the word.

Each document gets a random key from a hash of its id. Sorted by that key, a
source is taken from the start until its budget is used up; whole passes come
first if the budget exceeds the source. Where a source is cut depends on prefix
sums of sizes. These are added up per stretch of keys, so no task sorts more
than one stretch, however large a source is. Only ids and sizes are sorted:
texts stay where they are and are compared with the cut of their source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstream.llm.batches import prepare, without
from spendstream.operators.ordered import rank_within_key
from spendstream.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source that one task sorts, on average.
STRETCH = 1 << 17
KEY_BITS = 63


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weights_by_rank(sources: DataFrame, weights: list[int]) -> DataFrame:
    """``source, weight`` for each distinct source: the weights in turn, by code point, null last."""
    ranked = rank_within_key(sources.select("source", F.lit(0).alias("_all")).distinct(), "_all", [F.isnull("source"), "source"])
    turn = F.array(*map(F.lit, weights))[((F.col("rank") - 1) % len(weights)).cast("int")]
    return ranked.select("source", turn.cast("double").alias("weight"))


def set_targets(sources: DataFrame, most: int) -> DataFrame:
    """Add ``target`` to ``source, weight, source_size``: shares of all words by weight, ``most`` times the source at most.

    What a full source can't take goes to the others by weight, until none is
    above its limit. Sources of no weight get nothing.
    """
    limit = F.col("source_size") * F.lit(float(most))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full_before = 0.0, -1
    while True:
        full = limit <= F.col("weight") * level
        n, taken, weight = sources.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == full_before or not weight:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        full_before, level = n, (total - (taken or 0.0)) / weight


def mix_sources(documents: DataFrame, weights: DataFrame, most: int = 3) -> DataFrame:
    """Choose how often, and how far, each document is read so that sources reach their weights.

    ``documents`` has ``doc_id``, ``source`` and ``text``; ``weights`` has one row
    per ``source`` (null is a source too) with its ``weight``. The mix has as many
    words as the documents, and no source counts more than ``most`` times. Adds:

    * ``size``, the words of the text (0 for null), ``source_size`` and the source's ``target``;
    * ``passes``, how often the mix holds the whole text;
    * ``part``, the first words of the text, one blank apart, for the document in
      each source where the budget ends; else null;
    * ``taken``, the words the mix takes from the document.

    The ``taken`` of a source add up to its target, rounded down. Rows equal in id
    and text are cut alike, which can leave fewer words untaken than there are such
    rows. A source without a weight stays out: its target is 0. Columns of the
    added names are replaced, all others stay.
    """
    prepare(documents.sparkSession)
    added = ["size", "source_size", "target", "passes", "part", "taken", "_key", "_tie", "_cut", "_whole", "_words"]
    key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 1)
    docs = without(documents, *added).withColumns({"size": count_words(F.col("text")), "_key": key, "_tie": F.xxhash64("text")})
    rows = cut_lineage(docs.select("source", "_key", "_tie", "size"))

    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    weighed = _by_source(sources, weights.select("source", F.col("weight").cast("double"))).fillna(0.0, ["weight"])
    plan = cut_lineage(_by_source(weighed, _find_cuts(rows, cut_lineage(set_targets(cut_lineage(weighed), most)))))
    own, cut = F.struct("_key", "_tie"), F.col("_cut")
    chosen = _by_source(docs, plan.drop("_rows", "weight")).withColumns(
        {
            "passes": F.coalesce((F.col("_whole") + (own < cut).cast("long")), F.lit(0)).cast("int"),
            "part": F.when((own == cut) & (F.col("_words") > 0), _first_words(F.col("text"), F.col("_words"))),
        }
    )
    taken = F.col("passes") * F.col("size") + count_words(F.col("part"))
    return chosen.withColumn("taken", taken).drop("_key", "_tie", "_cut", "_whole", "_words")


def _find_cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``target``, whole passes, and the key and number of words at which the last pass ends."""
    budget, one_pass = F.floor("target"), F.greatest("source_size", F.lit(1))
    rest = targets.select(
        "source",
        "target",
        F.floor(budget / one_pass).alias("_whole"),
        (budget % one_pass).alias("_rest"),
        F.ceil(F.log2(1 + F.col("_rows") / STRETCH)).cast("int").alias("_bits"),
    )
    placed = _by_source(rows, rest, "inner").withColumn("_stretch", F.expr(f"shiftright(_key, {KEY_BITS} - _bits)"))
    stretches = placed.groupBy("source", "_stretch", "_rest").agg(F.sum("size").alias("_size"))
    ending = _ending(stretches, ["_stretch"]).select("source", "_stretch", "_before")
    inside = placed.alias("p").join(ending.alias("e"), F.expr("p.source <=> e.source and p._stretch = e._stretch"))
    remaining = F.col("_rest") - F.col("_before")
    # The stretch in which the last pass ends holds a bounded share of its source.
    alike = inside.groupBy("p.source", "_key", "_tie", remaining.alias("_rest")).agg(F.sum("size").alias("_size"), F.count(F.lit(1)).alias("_n"))
    words = F.floor((F.col("_rest") - F.col("_before")) / F.col("_n")).alias("_words")
    cuts = _ending(alike, ["_key", "_tie"]).select("source", F.struct("_key", "_tie").alias("_cut"), words)
    return _by_source(rest.select("source", "target", "_whole"), cuts)


def _ending(parts: DataFrame, order: list[str]) -> DataFrame:
    """The part of each source in which its sizes, added up in order, pass ``_rest``; ``_before`` is the sum ahead of it."""
    so_far = F.sum("_size").over(Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    summed = parts.withColumn("_before", so_far - F.col("_size"))
    return summed.where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_size")))


def _by_source(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``source``, null included. Spark sends the right side to every task if it is small enough."""
    renamed = right.withColumnRenamed("source", "_source")
    return left.join(renamed, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _first_words(text: Column, count: Column) -> Column:
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), count.cast("int")), " ")


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row ``doc_id, source, text`` for each time a document is read, in no order."""
    whole = F.array_repeat("text", F.col("passes"))
    return mixed.select("doc_id", "source", F.explode(F.array_compact(F.concat(whole, F.array("part")))).alias("text"))
