"""Removal of passages that repeat across documents.

Documents are sequences of words, however these are laid out in lines. A run of ``MIN_WORDS`` words
that also stands at an earlier place (by document id, then position) is a later copy, unless both overlap.
All words of later copies are deleted, so longer repeated passages go from their first word to their last.

1. Every window of ``MIN_WORDS`` words has an anchor in its first half, chosen by the words there, and
   a seed: the words from the anchor on, half a window long. Equal windows have equal seeds. Neighbouring
   windows mostly share theirs, so seeds are few.
2. Windows whose seed stands at one place only can't be repeated. The others are named by prefix
   doubling: the name of 2n words follows from the names of the n words there and the n after them.
3. Of each name only the first place is looked up. All other places of named windows are later copies,
   but for those that overlap the first.

Defined results: a NULL text stays NULL and an empty one empty; words are separated by ASCII white
space; where a copy is deleted, the line break at one of its ends stays; rows equal in id and text are
one document and treated alike; an empty table stays empty; other columns are kept as they are,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.text import computed_once, words
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import load_table

MIN_WORDS = 50
# One word in so many can be an anchor.
ANCHOR_EVERY = 8
# Small parts of documents are sent to all executors up to this number of them; beyond, texts are shuffled.
BROADCAST_PARTS = 2_000_000
GAP = r"[\x20\x09-\x0D]"
# Stands for a deleted passage while its surroundings are joined; noncharacters aren't used in texts.
CUT = "\uFDD0\uFDD1\uFDD0"


def _seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document ``key`` its seeds, with the first and last start of the windows that have them."""
    reach = min_words // 2
    hashed = computed_once(docs.select("key", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("h")), ["key"], ["h"])
    hashed = hashed.where(F.size("h") >= min_words).withColumn("n", F.size("h"))
    anchors = hashed.withColumn("a", F.expr(
        f"concat(array(-1), filter(sequence(0, n - 1), i -> get(h, i) % {ANCHOR_EVERY} = 0), array(n))"))
    # Windows too far before the next anchor take the word at their middle.
    runs = F.expr(f"""flatten(transform(slice(a, 2, size(a) - 1), (b, i) -> concat(
        if(b - get(a, i) > {reach + 1}, transform(sequence(get(a, i) + 1, b - {reach + 1}),
            s -> struct(s + {reach} as at, s as low, s as high)), array()),
        array(struct(b as at, greatest(get(a, i) + 1, b - {reach}) as low, b as high)))))""")
    run = anchors.select("key", "h", "n", F.explode(runs).alias("r")).where(f"r.low <= n - {min_words}")
    return run.select("key", F.expr(f"xxhash64(slice(h, r.at + 1, {min_words - reach}))").alias("seed"),
                      "r.low", F.expr(f"least(r.high, n - {min_words})").alias("high"))


def _small_side(rows: DataFrame, parts: str) -> DataFrame:
    """Store rows of a document each, and hint their broadcast if they hold few ``parts`` in all."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if (rows.agg(F.sum(F.size(parts))).first()[0] or 0) <= BROADCAST_PARTS else rows


def _shared_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document ``key`` the ``runs`` of starts whose windows may be repeated."""
    seeds = _seeds(docs, min_words)
    shared = seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    # Starts of windows that follow each other make one run: its ends are those without a neighbour.
    ends = seeds.join(shared, "seed").groupBy("key").agg(F.collect_set("low").alias("lows"), F.collect_set("high").alias("highs"))
    return ends.select("key", F.expr("""zip_with(
        array_sort(array_except(lows, transform(highs, x -> x + 1))),
        array_sort(array_except(highs, transform(lows, x -> x - 1))), (a, b) -> struct(a as low, b as high))""").alias("runs"))


def _windows(docs: DataFrame, runs: DataFrame, min_words: int) -> DataFrame:
    """Windows in ``runs``: ``id`` and ``key`` of the document, ``name`` and ``mark``.

    The mark is the window's start. Where the same words start up to a window's length before, in the
    same document, the window overlaps its own copy: it gets a name of its own, and the distance
    stands in the upper half of its mark.
    """
    hashed = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    step = computed_once(docs.join(runs, "key"), ["id", "key", "runs"], [hashed.alias("h")])
    step = step.select("id", "key", F.expr("flatten(transform(runs, r -> sequence(r.low, r.high)))").alias("starts"), F.expr(
        f"transform(runs, r -> slice(h, r.low + 1, r.high - r.low + {min_words}))").alias("h0"))
    levels = range(min_words.bit_length())
    for k in levels[1:]:
        step = step.withColumn(f"h{k}", F.expr(
            f"transform(h{k - 1}, a -> transform(a, (h, i) -> xxhash64(h, get(a, i + {1 << (k - 1)}))))"))
    parts, at = [], 0
    for k in reversed(levels):
        if min_words >> k & 1:
            parts.append(f"get(get(h{k}, r), i + {at})")
            at += 1 << k
    names = F.expr(f"""flatten(transform(h0, (a, r) -> transform(
        slice(a, 1, size(a) - {min_words - 1}), (h, i) -> xxhash64({", ".join(parts)}))))""")
    step = computed_once(step, ["id", "key", "starts"], [names.alias("names")])
    before = f"array_position(slice(names, greatest(i - {min_words - 2}, 1), least(i, {min_words - 1})), x)"
    marked = F.expr(f"""if(size(array_distinct(names)) = size(names),
        zip_with(names, starts, (x, s) -> struct(x as name, bigint(s) as mark)),
        filter(transform(names, (x, i) -> transform(array({before}), p -> if(p = 0,
            struct(x as name, bigint(get(starts, i)) as mark),
            struct(xxhash64(x, key, i) as name, get(starts, i) + shiftleft(bigint(
                get(starts, i) - get(starts, int(greatest(i - {min_words - 2}, 1) + p - 2))), 32) as mark)))[0]),
            w -> shiftright(w.mark, 32) < {min_words}))""")
    return computed_once(step, ["id", "key"], [marked.alias("marked")]).select("id", "key", F.inline("marked"))


def repeated_words(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Words to delete, per document ``key``: ``gone``, ranges from ``low`` to before ``high``, in order."""
    rows = docs.select(F.col(id_col).alias("id"), _key(id_col, text_col).alias("key"),
                       F.col(text_col).alias("text")).where("text is not null")
    runs = _small_side(_shared_runs(rows, min_words), "runs")
    first = _windows(rows, runs, min_words).groupBy("name").agg(F.min(F.struct("id", "key", "mark")).alias("first"))
    marks = first.groupBy("first.key").agg(F.collect_list("first.mark").alias("marks"))
    # First windows stay, and those that overlap a first one with the same words.
    kept = runs.join(marks, "key", "left").select(
        "key", "runs", F.expr("transform(filter(marks, m -> m < 4294967296), m -> int(m))").alias("first"),
        F.expr("filter(marks, m -> m >= 4294967296)").alias("echoes"))
    overlapping = f"""if(size(echoes) > 0, flatten(transform(sequence(1, {min_words - 1}), d -> transform(array_intersect(
        transform(filter(echoes, m -> shiftright(m, 32) = d), m -> int(m & 4294967295) - d), first), s -> s + d))), array())"""
    later = computed_once(kept, ["key"], [F.expr(f"""array_except(flatten(transform(runs, r -> sequence(r.low, r.high))),
        coalesce(concat(first, {overlapping}), array()))""").alias("later")])
    return later.where("size(later) > 0").select("key", F.expr(f"""zip_with(
        filter(later, (s, i) -> i = 0 or s - get(later, i - 1) > {min_words}),
        filter(later, (s, i) -> i = size(later) - 1 or get(later, i + 1) - s > {min_words}),
        (a, b) -> struct(a as low, b + {min_words} as high))""").alias("gone"))


def _key(id_col: str, text_col: str):
    """Identifies a document by id and text."""
    return F.xxhash64(F.col(id_col).cast("string"), F.lit("|"), F.col(text_col))


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Per document ``row`` (all its columns), ``text`` without later copies, ``n_words`` and
    ``n_removed`` (words)."""
    gone = _small_side(repeated_words(docs, min_words, id_col, text_col), "gone")
    rows = docs.select(F.struct("*").alias("row"), _key(id_col, text_col).alias("key"))
    text = F.col("row")[text_col]
    kept = rows.join(gone, "key", "left").withColumn("n_words", F.size(words(text)).cast("long"))
    # Each word with the gap behind it; a gap before the first word is left out.
    parts = F.split(F.regexp_replace(text, f"^{GAP}+", ""), f"(?<={GAP})(?!{GAP})")
    kept = kept.withColumn("parts", F.when(F.col("gone").isNotNull(), parts))
    # What stands between deleted passages; a mark and the gap behind the passage take its place.
    joined = F.array_join(F.expr(f"""transform(sequence(0, size(gone)), i -> transform(
        array(if(i = 0, 0, get(gone, i - 1).high)), a -> concat(
            if(i = 0, '', concat('{CUT}', regexp_extract(get(parts, a - 1), '{GAP}*$', 0))),
            array_join(slice(parts, a + 1, coalesce(get(gone, i).low, size(parts)) - a), '')))[0])""".replace("\\", "\\\\")), "")
    before = f"(?<!{GAP})"
    for pattern, left in ((f"^{CUT}{GAP}*+|{before}{GAP}*+{CUT}{GAP}*+$", ""),
                          (rf"{before}((?=[^\n\S]*+\n){GAP}*+){CUT}{GAP}*+", "$1"), (f"{before}{GAP}*+{CUT}", "")):
        joined = F.regexp_replace(joined, pattern, left)
    removed = F.expr("aggregate(gone, 0L, (n, r) -> n + r.high - r.low)")
    return computed_once(kept, ["row", "n_words"], [
        F.when(F.col("gone").isNull(), text).otherwise(joined).alias("text"), F.coalesce(removed, F.lit(0)).alias("n_removed")])


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, text_col: str = "text") -> DataFrame:
    """The documents with their columns, later copies deleted from the texts; documents of which
    nothing but blanks is left go."""
    kept = without_repeated_runs(docs, min_words, text_col=text_col)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    return kept.where(~F.coalesce(emptied, F.lit(False))).select(
        F.col("row").withField(text_col, F.col("text")).alias("row")).select("row.*")


def run_line_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delete later copies of passages from all documents."""
    return without_repeated_runs(load_table(spark, input_dir, "documents")).select(
        "row.doc_id", "text", "n_words", "n_removed")
