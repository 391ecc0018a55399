"""Mixing sources to target weights by weighted fair queueing.

Each source serves its documents in a shuffled order. A document's virtual finish time is the
number of words its source has served up to and including it, divided by the source's weight.
Documents of all sources are then taken in the order of their finish times until the budget, the
total number of words, is spent. A source that runs out starts over, up to ``MAX_REPEATS`` times
in all; what it can't deliver goes to the others by weight.

The order of a source depends only on document ids and a seed, so reruns agree. Defined results:
a NULL text has size 0 and is never taken; a NULL source is a source of its own, last in order;
repeated rows are served one after another like any others; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.text import words
from shoplens.operators.ordering import with_row_index
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import load_table

# Weights given to the sources in order of their names, over and over.
WEIGHTS = (1, 2, 3)
# How often a document can be taken.
MAX_REPEATS = 3
# Copies by which each source may correct the cut.
SETTLING_STEPS = 2
# Rows that one task adds up in order.
ROWS_PER_SLICE = 50_000


def running_total(df: DataFrame, keys: Sequence[str], position: str, ties: Sequence[str],
                  value: str, name: str, slices: int) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the rows of equal ``keys`` up to this one.

    ``position`` (0 to 1) orders the rows, ``ties`` break ties. Each key's rows are cut into
    slices by position; sums within slices and over the slices' totals give the running total,
    so that a key with most of the rows is still added up by many tasks.
    """
    cut = df.withColumn("_slice", F.least(F.floor(F.col(position) * slices), F.lit(slices - 1)))
    group = [*keys, "_slice"]
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(*group).agg(F.sum(value).alias("_total")).select(
        *[F.col(c).alias(f"_of_{c}") for c in group],
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*group).orderBy(position, *ties).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    match = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group]
    return (cut.withColumn(name, F.sum(value).over(inside)).join(totals, match)
            .withColumn(name, F.col(name) + F.col("_before"))
            .drop("_slice", "_before", *[f"_of_{c}" for c in group]))


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> tuple[DataFrame, float]:
    """Weights and target sizes of sources given as (source, source_size).

    Returns the table with ``weight`` and ``target``, and the service level: the words each
    unit of weight receives. A source's target is its weight times the level, or its limit of
    ``max_repeats`` times its size if that is less. The level is raised until all is shared out.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = with_row_index(sources, [F.col("source").asc_nulls_last()], "_row", start=0)
    ranked = ranked.select(
        "source", "source_size", (F.col("source_size") * max_repeats).alias("_limit"),
        F.element_at(cycle, (F.col("_row") % len(weights) + 1).cast("int")).alias("weight"))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, last = 0.0, -1.0
    while total and level > last:
        last = level
        full = F.col("_limit") <= F.col("weight") * last
        spent, open_weight = ranked.agg(
            F.coalesce(F.sum(F.when(full, F.col("_limit"))), F.lit(0)),
            F.sum(F.when(~full, F.col("weight")))).first()
        level = (total - spent) / open_weight
    target = F.least(F.col("weight") * level, F.col("_limit").cast("double"))
    return ranked.withColumn("target", target).drop("_limit"), level


def _nearer_to_target(mix: DataFrame, max_repeats: int) -> DataFrame:
    """Let each source take or give back the one copy that brings it nearest to its target."""
    gaps = mix.groupBy(F.col("source").alias("_source")).agg(
        (F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("_gap"))
    mix = mix.join(gaps, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    step = F.when(F.col("_gap") > 0, 1).otherwise(-1)
    possible = (F.col("copies") + step).between(0, max_repeats) & (F.col("size") > 0)
    off = F.abs(F.abs("_gap") - F.col("size"))
    best = mix.where(possible & (off < F.abs("_gap"))).groupBy("source").agg(
        F.min(F.struct(off.alias("off"), "_u", "_row")).alias("_best"))
    chosen = best.select(F.col("_best._row").alias("_row"), F.lit(1).alias("_chosen"))
    return mix.join(chosen, "_row", "left").withColumn(
        "copies", F.col("copies") + F.coalesce(F.col("_chosen") * step, F.lit(0))).drop("_gap", "_chosen")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source",
                carry: Column | None = None) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns per document its id, ``source``, ``size`` (words), ``source_size``, ``target`` (of
    its source), ``copies`` and ``taken`` (words taken, copies counted). ``carry``, if given, is
    kept as the column ``carried``.

    The cut can fall into a very long document. So each source then takes or gives back a copy
    or two of those documents that bring it nearest to its target.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    more = [] if carry is None else [carry.alias("carried")]
    # Sizes are needed many times; the texts are read once.
    sized = docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
        F.size(words(F.col(text_col))).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("_row"), *more,
    ).withColumn("_u", F.expr(f"pmod(xxhash64({int(seed)}, _id), 1L << 40) / (1L << 40)"))
    sized = sized.checkpoint()
    slices = sized.count() // ROWS_PER_SLICE + 8
    targets, level = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    targets = targets.select(F.col("source").alias("_source"), "source_size", "weight", "target")
    served = running_total(sized, ["source"], "_u", ["_id", "size"], "size", "_served", slices)
    queue = served.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    queue = queue.checkpoint()

    # Every copy with its finish time; those far beyond the level can't be within the budget.
    finish = (F.col("_served") + F.col("_copy") * F.col("source_size")) / F.col("weight")
    copies = (queue.where("size > 0").select(
        "_id", "size", "weight", "source_size", "_served",
        F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("_copy"))
        .select("_id", "size", finish.alias("_finish")))
    end = copies.agg(F.max("_finish")).first()[0] or 1.0
    copies = copies.withColumn("_at", F.col("_finish") / end)
    budget = sized.agg(F.sum("size")).first()[0] or 0
    cut = (running_total(copies, [], "_at", ["_id", "size"], "size", "_sum", slices * max_repeats)
           .where(F.col("_sum") <= budget).agg(F.max("_finish")).first()[0] or 0.0)

    taken = F.floor((F.lit(cut) * F.col("weight") - F.col("_served")) / F.col("source_size")) + 1
    mix = queue.withColumn("copies", F.when(F.col("size") > 0, F.greatest(
        F.lit(0), F.least(F.lit(max_repeats), taken))).otherwise(0).cast("int"))
    for _ in range(SETTLING_STEPS):
        mix = _nearer_to_target(mix, max_repeats)
    return mix.select(F.col("_id").alias(id_col), "source", "size", "source_size", "target",
                      "copies", (F.col("copies") * F.col("size")).alias("taken"),
                      *(["carried"] if more else []))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", **options) -> DataFrame:
    """The documents of the mix with all their columns, repeated as often as they are taken.

    The mix is decided on sizes alone; the texts move once, to meet its result. Rows equal in id,
    text and source come as often as they are taken together.
    """
    key = F.xxhash64(F.col(id_col).cast("string"), F.lit("|"), F.col(source_col), F.lit("|"), F.col(text_col))
    mix = mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, carry=key, **options)
    taken = mix.groupBy(F.col("carried").alias("key")).agg(F.sum("copies").cast("int").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key")).join(taken.where("copies > 0"), "key")
    once = rows.groupBy("key").agg(F.any_value("row").alias("row"), F.max("copies").alias("copies"))
    return once.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def run_source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mix all documents with the default weights."""
    return mix_sources(load_table(spark, input_dir, "documents"))
