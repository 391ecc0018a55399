"""Near-duplicate documents by b-bit MinHash.

A document's set holds its distinct runs of five words, in lower case. Two documents are linked if
their sets' intersection is at least three quarters of their union; groups are the connected
components of the links.

1. Every text gives 112 minima, each of its set under another hash function. Only their low four
   bits are kept as a signature; the whole minima make 28 band keys, which two linked documents share
   at least once but for about one pair in 40,000 at the very threshold.
2. Documents with equal sets become one class, represented by the smallest id.
3. Classes with a common band key are candidates. Their similarity is estimated from the count of
   equal signature digits, corrected for chance agreement; clearly different pairs go.
4. The remaining pairs make clusters. Within each, links are confirmed on the full sets. A document
   that is already connected isn't compared again, which keeps large groups of copies cheap.
   Clusters beyond a bound are compared in pairs of blocks, so that no task holds a whole one.

Defined results: a text of fewer than five words has one element, the whole text; NULL, empty and
blank texts have none and are linked with nothing; repeated rows are copies of each other; an empty
table gives an empty result; other columns are ignored. Texts are read whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import load_table

SHINGLE = 5
# Links need 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
BANDS, ROWS = 28, 4
HASHES = BANDS * ROWS
# Bits kept of each minimum, and how many fit into a long.
BITS, PER_LONG = 4, 16
# Estimates vary by 0.04 around the similarity; pairs this far below the threshold go.
LEAST_ESTIMATE = 0.57
# Buckets up to this size are compared in pairs; of larger ones all members become one cluster.
PAIRED_BUCKET = 24
# Documents of a cluster that are compared in one group of work.
CLUSTER_BLOCK = 4000
# Words that a worker remembers hashes of.
REMEMBERED = 400_000

_random = np.random.default_rng(20)
MULTIPLIERS = _random.integers(1, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
MIXERS = _random.integers(1, 2**63, 2 * SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


_hashes = WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's distinct runs of five words."""
    # bytes.lower and bytes.split know only ASCII letters and white space.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.array([], np.uint64)
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(h))
    mixed = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ h[k:len(h) - size + 1 + k]) * MIXERS[k]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(elements: np.ndarray) -> np.ndarray:
    """The least 32-bit hash of the elements under each hash function."""
    least = np.full(HASHES, 2**32 - 1, np.uint64)
    for a in range(0, len(elements), 2048):
        products = elements[a:a + 2048] * MULTIPLIERS[:, None]
        np.minimum(least, products.min(axis=1) >> np.uint64(32), out=least)
    return least


def sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sketch rows (doc_id, text): set size and digest, signature and band keys."""
    places = np.uint64(BITS) * np.arange(PER_LONG, dtype=np.uint64)
    for frame in frames:
        sets = [shingles(t) for t in frame["text"]]
        least = np.stack([minima(s) for s in sets]) if sets else np.zeros((0, HASHES), np.uint64)
        low = (least & np.uint64(2**BITS - 1)).reshape(len(sets), -1, PER_LONG) << places
        keys = least.reshape(len(sets), BANDS, ROWS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
        for k in range(ROWS):
            bands = (bands ^ keys[:, :, k]) * MIXERS[k]
            bands ^= bands >> np.uint64(31)
        yield pd.DataFrame({
            "doc_id": frame["doc_id"], "n_shingles": [len(s) for s in sets],
            "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            "signature": list(np.bitwise_or.reduce(low, axis=2).view(np.int64)),
            "bands": list(bands.view(np.int64)),
        })


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity by equal signature digits, corrected for those that agree by chance."""
    ones = f"{int('1' * PER_LONG, 16)}L"
    differing = F.expr(f"""aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0, (n, x) -> n + bit_count(
        (x | shiftrightunsigned(x, 1) | shiftrightunsigned(x, 2) | shiftrightunsigned(x, 3)) & {ones}))""")
    chance = 2.0 ** -BITS
    return (1 - differing / F.lit(HASHES) - chance) / (1 - chance)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): ``node`` and ``component``, its smallest node.

    Each round every node joins its neighbour, or itself, of least hash; joined nodes become one and
    the edges between them vanish. The hash of a long is one-to-one and scatters chains of
    consecutive ids, so the rounds grow with the logarithm of the graph's size.
    """
    links = edges.select(F.xxhash64(F.col("a").cast("long")).alias("a"), F.xxhash64(F.col("b").cast("long")).alias("b"))
    links = links.where("a <> b").distinct().checkpoint()
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn(
        "label", F.xxhash64(F.col("node").cast("long")))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).checkpoint()
        labels = labels.join(joins, labels["label"] == joins["a"], "left").select(
            "node", F.coalesce("to", "label").alias("label")).checkpoint()
        links = (links.join(joins, "a").select(F.col("to").alias("x"), "b")
                 .join(joins.withColumnRenamed("a", "b"), "b").select(F.col("x").alias("a"), F.col("to").alias("b"))
                 .where("a <> b").distinct().checkpoint())
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")


def candidate_pairs(classes: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all classes which may be linked."""
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).where("n > 1")
    members = banded.join(shared, "band").checkpoint()
    # The same few documents meet in many bands; each set of them is compared once.
    small = members.where(F.col("n") <= PAIRED_BUCKET).groupBy("band").agg(
        F.array_sort(F.collect_list("doc_id")).alias("ids")).select("ids").distinct()
    pairs = small.select("ids", F.posexplode("ids").alias("i", "a")).select(
        "a", F.explode(F.expr("slice(ids, i + 2, size(ids))")).alias("b")).distinct()
    signed = classes.select("doc_id", "signature")
    near = (pairs.join(signed.toDF("a", "of_a"), "a").join(signed.toDF("b", "of_b"), "b")
            .where(estimated_similarity("of_a", "of_b") >= LEAST_ESTIMATE).select("a", "b"))
    hubs = members.where((F.col("n") > PAIRED_BUCKET) & (F.col("doc_id") != F.col("hub")))
    return near.unionByName(hubs.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct())


def linked(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect exactly the documents connected by links, found from set to set.

    Starting from any document, all unconnected ones are compared with it at once; those linked are
    connected and compared with the rest in turn.
    """
    sizes = np.array([len(s) for s in sets])
    _, elements = np.unique(np.concatenate(sets), return_inverse=True)
    of = np.repeat(np.arange(len(sets)), sizes)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(elements.max(initial=0) + 1, bool)
    free = np.ones(len(sets), bool)
    rest, rest_of = elements, of
    edges = []
    for first in range(len(sets)):
        if not free[first]:
            continue
        free[first] = False
        queue = [first]
        while queue and free.any():
            at = queue.pop()
            if free[rest_of].sum() * 2 < len(rest):
                left = free[rest_of]
                rest, rest_of = rest[left], rest_of[left]
            own = elements[starts[at]:starts[at + 1]]
            marked[own] = True
            common = np.bincount(rest_of[marked[rest]], minlength=len(sets))
            marked[own] = False
            union = sizes + sizes[at] - common
            for other in np.flatnonzero(free & (100 * common >= SIMILARITY * union)):
                free[other] = False
                queue.append(other)
                edges.append((ids[at], ids[other]))
    return edges


def confirmed_links(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Edges (a, b) between linked documents of the same cluster.

    ``clusters``: node, component. Small clusters share groups of work; a large one is dealt into
    blocks, and each pair of its blocks makes a group.
    """
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / CLUSTER_BLOCK).cast("int").alias("blocks"))
    groups = clusters.count() // (CLUSTER_BLOCK // 4) + 8
    placed = clusters.join(sizes, "component").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    work = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(groups))).otherwise(
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
    rows = docs.select("doc_id", "text").join(
        placed.select(F.col("node").alias("doc_id"), "component", work.alias("work")), "doc_id")

    def confirm(frame: pd.DataFrame) -> pd.DataFrame:
        edges = []
        frame = frame.drop_duplicates(["component", "doc_id", "text"])
        for _, part in frame.groupby("component"):
            edges += linked(part["doc_id"].tolist(), [shingles(t) for t in part["text"]])
        return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")

    return rows.groupBy("work").applyInPandas(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_shingles`` (size of its set), ``component_id`` (smallest id of its
    group) and ``kept`` (it is that smallest)."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = texts.mapInPandas(sketches, "doc_id long, n_shingles long, digest binary, "
                                           "signature array<long>, bands array<long>").checkpoint()
    classes = sketched.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct("doc_id", "signature", "bands")).alias("c")).select("digest", "c.*").checkpoint()
    clusters = components(candidate_pairs(classes)).checkpoint()
    groups = components(confirmed_links(texts, clusters).checkpoint())
    of_class = classes.select("digest", "doc_id").join(
        groups, F.col("doc_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "doc_id").alias("of_class"))
    component = F.coalesce("of_class", "doc_id")
    return sketched.select("doc_id", "n_shingles", "digest").join(of_class, "digest", "left").select(
        F.col("doc_id").alias(id_col), "n_shingles", component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with their columns, one row of each group: that with the smallest id.

    Ids may repeat: rows equal in id and text are one document, others with the same id are not.
    """
    key = F.xxhash64(F.col(id_col).cast("string"), F.lit("|"), F.col(text_col)).alias("key")
    keyed = docs.select(F.col(id_col).alias("id"), key, F.col(text_col).alias("text"))
    groups = near_duplicates(keyed, "key", "text").select("key", "component_id").distinct()
    kept = keyed.select("id", "key").distinct().join(groups, "key").groupBy("component_id").agg(
        F.min(F.struct("id", "key")).alias("first")).select("first.key")
    rows = docs.select(F.struct("*").alias("row"), key).join(kept, "key", "left_semi")
    return rows.dropDuplicates(["key"]).select("row.*")


def run_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group all documents."""
    return near_duplicates(load_table(spark, input_dir, "documents"))
