"""Near duplicates: documents whose sets of five-word shingles overlap by three quarters, grouped exactly.

Candidates come from prefixes.  With shingles in one global order, rare ones
first, two similar documents share some of their first shingles; if a document
adds k - 1 shingles to its prefix, they share k.  A document whose prefix holds
frequent shingles would meet many others, so its prefix is lengthened, and more
shared shingles are asked for, as far as that lowers the estimated cost.

Only components are wanted, so a group of thousands of near copies isn't spelled
out in pairs: each member is first compared with one other, a hub, and then with the hub of
those it shares most with.  Pairs are
then looked for between the groups found so far, and none within them.  Near
copies of one hub share most shingles, so their pairs are looked for by the few
that set each of them apart from the hub.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdclens.llm.texts import Slice, id_and_text, mix, read_documents, saved, slices, word_hashes, word_spans

WORDS = 5
LEAST_PERCENT = 75
"""Least size of the intersection, in percent of the union."""
LONGEST_MATCH = 4
"""Most shared shingles that are asked for before two documents are compared."""
COMPARISON = 8
"""Cost of comparing two documents, in prefix entries read."""
FILTER_BITS = 26
CELL_BITS = 18
"""Shingle frequencies are estimated from counts by hash in a table of this fixed size."""


def _sets(part: Slice) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; one for the whole text if it is shorter."""
    starts, ends, first = word_spans(part)
    words = word_hashes(part, starts, ends)
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        runs = mix(runs + words[k : k + len(runs)])
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= WORDS:
            yield np.unique(runs[a : b - WORDS + 1])
        elif b > a:
            short = np.full(1, b - a, np.uint64)
            for word in words[a:b]:
                short = mix(short + word)
            yield short
        else:
            yield np.zeros(0, np.uint64)


def _node(shingles: np.ndarray) -> int:
    """One number for a set of shingles; documents with the same set are one node."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64)) if len(shingles) else 0


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and at the end the shingles counted by cell."""
    cells, names = np.zeros(1 << CELL_BITS, np.int64), ["doc_id", "row", "n_shingles", "node", "cell", "documents"]
    kind = pa.int64()
    for batch in batches:
        at = 0
        for part in slices(iter([batch])):
            kind, sets = part.ids.type, [*_sets(part)]
            sizes, nodes = [*map(len, sets)], [*map(_node, sets)]
            cells += np.bincount((np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells))
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays([part.ids, batch.column(2).slice(at, len(sizes)), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), none, none], names=names)
            at += len(sizes)
    used = np.flatnonzero(cells)
    none = pa.nulls(len(used), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.nulls(len(used), kind), none, none, none, pa.array(used), pa.array(cells[used])], names=names)


def least_overlap(size: int) -> int:
    """Shingles that a set of this size has in common with any similar one, at least."""
    return -(-LEAST_PERCENT * size // 100)


def prefix(shingles: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The shingles to look for candidates by, their places in the prefix, and how many must be shared.

    Of k shared shingles asked for, the cost is that of reading the entries of
    the prefix, plus that of comparing the documents that have k of them, which
    are a k-th of the entries at most.
    """
    others = documents[(shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    order = np.argsort(others, kind="stable")  # shingles come sorted
    least = least_overlap(len(shingles))
    lengths = len(shingles) - least + np.arange(1, min(LONGEST_MATCH, least) + 1)
    entries = np.cumsum(others[order] - 1)[lengths - 1]
    asked = int((entries * (1 + COMPARISON / np.arange(1, len(lengths) + 1))).argmin()) + 1
    chosen = order[: lengths[asked - 1]]
    places = np.flatnonzero(others[chosen] > 1)  # a cell with a single document holds nothing shared
    return shingles[chosen[places]], places, asked


def _prefixes(documents: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [(_node(s), len(s), *prefix(s, documents)) for s in _sets(part) if len(s)]
            times = [len(f[2]) for f in found]
            if sum(times):
                node, size, asked = (np.repeat(np.array([f[k] for f in found], np.int64), times) for k in (0, 1, 4))
                shingle, place = (np.concatenate([f[k] for f in found]).astype(np.int64) for k in (2, 3))
                yield pa.RecordBatch.from_arrays([pa.array(shingle), pa.array(node), *(pa.array(x.astype(np.int32)) for x in (size, asked, place))], names=["shingle", "node", "size", "asked", "place"])

    return prefixes


def _shared_only(entries: DataFrame) -> DataFrame:
    """The entries whose shingle occurs in several, and some others.

    Most shingles occur once.  Those that don't are marked by hash in a bitmap of
    a fixed size, which spares most of the rest the way through a shuffle.
    """
    bit = F.shiftrightunsigned("shingle", 64 - FILTER_BITS) + 1  # bitmaps count from 1
    shared = entries.groupBy("shingle").agg(F.count("*").alias("entries")).where("entries > 1")
    marked = shared.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in saved(marked, "shared_shingles").collect():
        bitmap[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)

    def marked_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = (batch.column("shingle").to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            yield batch.filter(pa.array(((bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1).astype(bool)))

    return entries.mapInArrow(marked_ones, entries.schema)


def _both_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """Some of the pairs (a, b) at a time, and the two sets of each."""
    for batch in batches:
        at = 0
        for part in slices(iter([batch.select(["a", "a_text"])])):
            pairs = batch.slice(at, len(part.ids))
            at += len(part.ids)
            theirs = (s for other in slices(iter([pairs.select(["b", "b_text"])])) for s in _sets(other))
            yield pairs, zip(_sets(part), theirs, strict=True)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pairs (a, b) of texts, the size of each one's set and of the intersection."""
    for pairs, sets in _both_sets(batches):
        sizes = [(len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))) for a, b in sets]
        yield pa.RecordBatch.from_arrays([pairs.column("a"), pairs.column("b"), *(pa.array(x, pa.int32()) for x in zip(*sizes, strict=True))], names=["a", "b", "a_size", "b_size", "common"])


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text a and its hub b, the shingles that only one of them has, hashed with the hub."""
    for pairs, sets in _both_sets(batches):
        hubs = pairs.column("b").to_numpy().view(np.uint64)
        found = [(np.setdiff1d(b, a, assume_unique=True), np.setdiff1d(a, b, assume_unique=True)) for a, b in sets]
        times = [len(lacks) + len(adds) for lacks, adds in found]
        if sum(times):
            shingle = mix(np.concatenate([part for both in found for part in both]) ^ np.repeat(mix(hubs), times))
            lacking = np.concatenate([np.arange(n) < len(both[0]) for n, both in zip(times, found, strict=True)])
            yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(np.repeat(pairs.column("a").to_numpy(), times)), pa.array(lacking.astype(np.int32))], names=["shingle", "node", "lacking"])


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) with both texts, which take less room on their way there than sets would."""
    both = pairs.select("a", "b")
    for side in ("a", "b"):
        both = both.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"{side}_text")), side)
    return both


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) with a_size, b_size and common."""
    return _with_texts(pairs, texts).mapInArrow(_compare, "a long, b long, a_size int, b_size int, common int")


def _similar(compared: DataFrame) -> DataFrame:
    return compared.where(f"{100 + LEAST_PERCENT} * cast(common as long) >= {LEAST_PERCENT} * (cast(a_size as long) + b_size)").select("a", "b")


def _views(compared: DataFrame) -> DataFrame:
    """For each node compared with a hub, the hub and how many shingles they share; of several hubs, the one most nodes met.

    A node is ``near`` its hub if they share at least half of either set.
    """
    own = compared.select(F.col("b").alias("node"), F.col("b").alias("hub"), *[F.col("b_size").alias(c) for c in ("inside", "own_size", "hub_size")]).distinct()
    views = compared.select(F.col("a").alias("node"), F.col("b").alias("hub"), F.col("common").alias("inside"), F.col("a_size").alias("own_size"), F.col("b_size").alias("hub_size")).union(own)
    met = views.groupBy("hub").agg(F.count("*").alias("nodes"))
    best = views.join(met, "hub").groupBy("node").agg(F.max(F.struct("nodes", "hub", "inside", "own_size", "hub_size")).alias("best"))
    return best.select("node", "best.*").drop("nodes").withColumn("near", F.expr("2 * cast(inside as long) >= greatest(own_size, hub_size)"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the edges (a, b) is connected with, as (node, component).

    Each round a node takes the smallest label around it, and then that node's
    own label, so that chains shorten by half; it ends when nothing changes.
    """
    both = saved(edges.select(F.col("a").alias("node"), "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = saved(both.groupBy("node").agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        around = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy("node").agg(F.min("component").alias("around"))
        lower = labels.join(around, "node").select("node", F.col("component").alias("was"), F.least("component", "around").alias("component"))
        jump = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = saved(lower.join(jump, "component", "left").select("node", "was", F.least("component", F.coalesce("next", "component")).alias("component")), "labels")
        labels = new.select("node", "component")
        if new.where("was != component").isEmpty():
            return labels


def _open(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists that nodes of several groups are in, with each node's group and the list's largest one."""
    entries = entries.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = entries.groupBy("shingle", "component").agg(F.count("*").alias("members"))
    largest = parts.groupBy("shingle").agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1").drop("groups")
    return saved(entries.join(largest, "shingle"), "open_entries")


def _hubs(entries: DataFrame) -> DataFrame:
    """One pair for each node outside its lists' largest groups: with a member of one, of those the one met most often.

    Members that share most with all others come first, such as the original of many copies.
    """
    sizes = entries.groupBy("shingle").agg(F.count("*").alias("nodes"))
    central = entries.join(sizes, "shingle").groupBy("node").agg(F.sum("nodes").alias("weight"))
    weighed = entries.join(central, "node")
    hubs = weighed.where("component = largest").groupBy("shingle").agg(F.max(F.struct("weight", "node", "size", "asked", "most", "component")).alias("hub"))
    met = entries.join(hubs, "shingle").where("component != hub.component").where(_may_be_similar("", "hub."))
    met = met.groupBy("node", "asked", "hub.node", "hub.asked", "hub.weight").agg(F.count("*").alias("shared")).toDF("a", "asked", "b", "b_asked", "weight", "shared")
    return met.where("shared >= least(asked, b_asked)").groupBy("a").agg(F.max_by("b", F.struct("shared", "weight", "b")).alias("b"))


def _may_be_similar(a: str, b: str) -> Column:
    """Whether two sets that share a shingle could overlap enough.

    ``most`` leaves out the shingles before that one which no other prefix has:
    if the other set had them, they would stand in its prefix too.
    """
    size, other, total = F.col(f"{a}size"), F.col(f"{b}size"), F.col(f"{a}size").cast("long") + F.col(f"{b}size")
    return (100 * F.least(size, other).cast("long") >= LEAST_PERCENT * F.greatest(size, other)) & ((100 + LEAST_PERCENT) * F.least(f"{a}most", f"{b}most").cast("long") >= LEAST_PERCENT * total)


def _too_far_apart() -> Column:
    """Whether what two nodes share with the same hub rules out that they are similar.

    Within the hub's set they have no more in common than the lesser of their
    shares in it, and outside of it no more than the lesser of their rests.
    """
    inside = F.least("a_inside", "inside")
    outside = F.least(F.col("a_size") - F.col("a_inside"), F.col("size") - F.col("inside"))
    total = F.col("a_size").cast("long") + F.col("size")
    return F.coalesce((F.col("a_hub") == F.col("hub")) & ((100 + LEAST_PERCENT) * (inside + outside).cast("long") < LEAST_PERCENT * total), F.lit(False))


def _around(entries: DataFrame, views: DataFrame) -> DataFrame:
    """The entries with the hub that each node is near (``around``, else the node itself), and the one that most nodes of the list are near (``usual``)."""
    entries = entries.join(views.drop("own_size", "hub_size"), "node", "left")
    entries = entries.withColumn("around", F.when(F.col("near"), F.col("hub")).otherwise(F.col("node")))
    parts = entries.groupBy("shingle", "around").agg(F.count("*").alias("nodes"))
    most = parts.groupBy("shingle").agg(F.max(F.struct("nodes", "around")).alias("most_near"))
    return entries.join(most.select("shingle", F.col("most_near.around").alias("usual"), F.col("most_near.nodes").alias("usual_nodes")), "shingle")


def _usual_hubs(entries: DataFrame) -> DataFrame:
    """One pair for each node that is in lists with several others near a hub and has not met it: with that hub, of several the one met most often."""
    met = entries.where("usual_nodes > 1 and around != usual and node != usual and (hub is null or hub != usual)")
    met = met.groupBy("node", "usual").agg(F.count("*").alias("shared"))
    return met.groupBy(F.col("node").alias("a")).agg(F.max_by("usual", F.struct("shared", "usual")).alias("b"))


def _by_prefix(entries: DataFrame, views: DataFrame) -> DataFrame:
    """Pairs of nodes from different groups that share enough of their prefixes, except those near the same hub.

    In each shingle's list, the members of the largest group are met by all
    others but not by each other, and so are those near the hub that most are
    near to, so a list of near copies stays short.
    """
    entries = _around(entries, views).withColumn("usual", F.col("around") == F.col("usual"))
    few = entries.where("component != largest")
    a = few.select("shingle", *(F.col(c).alias(f"a_{c}") for c in ("node", "size", "asked", "most", "component", "hub", "inside", "around", "usual")))
    met = a.where("not a_usual").join(entries, "shingle").unionByName(a.where("a_usual").join(entries.where("not usual"), "shingle"))
    met = met.where("a_component != component and a_around != around and (component = largest or a_node < node)")
    met = met.where(_may_be_similar("a_", "") & ~_too_far_apart())
    pairs = met.groupBy(F.least("a_node", "node").alias("a"), F.greatest("a_node", "node").alias("b")).agg(F.count("*").alias("shared"), F.min(F.least("a_asked", "asked")).alias("asked"))
    return pairs.where("shared >= asked").select("a", "b")


def _by_difference(views: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of nodes near the same hub, but from different groups, that may differ from it in the same way.

    Let a node's difference be the shingles that only it or only the hub has.
    Two nodes differ from each other in what is in one difference alone, so to
    be similar they need a certain part of their differences in common: that is
    ``needs`` of both together, in units of 2 * (100 + LEAST_PERCENT) a shingle.
    With rare shingles first, the first common one must leave room for as many.
    """
    near = views.where("near").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = near.groupBy("hub", "component").agg(F.count("*").alias("members"))
    largest = parts.groupBy("hub").agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1").drop("groups")
    differs = F.col("own_size").cast("long") + F.col("hub_size") - 2 * F.col("inside")
    near = near.join(largest, "hub").withColumn("needs", (100 + LEAST_PERCENT) * differs - (100 - LEAST_PERCENT) * F.col("own_size"))
    near = saved(near.select("node", "hub", "component", "largest", "needs", ((100 - LEAST_PERCENT) * F.col("hub_size").cast("long")).alias("linked")), "near_hubs")

    pairs = near.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    entries = saved(_with_texts(pairs, texts).mapInArrow(_differences, "shingle long, node long, lacking int"), "differences")
    nodes = entries.groupBy("shingle").agg(F.count("*").alias("nodes"))
    onwards = Window.partitionBy("node").orderBy(F.desc("nodes"), "shingle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    entries = entries.join(nodes, "shingle").select("shingle", "node", "nodes", F.sum("lacking").over(onwards).alias("lacks"), F.sum(1 - F.col("lacking")).over(onwards).alias("adds"))
    # One of the two is not similar to the hub, or they would be in one group: its needs exceed ``linked``.
    room = F.col("lacks") + F.col("adds")
    enough = F.when(F.col("needs") <= F.col("linked"), 2 * (100 + LEAST_PERCENT) * room > F.col("needs") + F.col("linked")).otherwise(200 * room >= F.col("needs") - F.col("linked"))
    entries = saved(entries.where("nodes > 1").join(near.drop("hub"), "node").where(enough).drop("nodes", "linked"), "difference_entries")
    a = entries.where("component != largest").select("shingle", *(F.col(c).alias(f"a_{c}") for c in ("node", "component", "needs", "lacks", "adds")))
    met = a.join(entries, "shingle").where("a_component != component and (component = largest or a_node < node)")
    met = met.where(2 * (100 + LEAST_PERCENT) * (F.least("a_lacks", "lacks") + F.least("a_adds", "adds")) >= F.col("a_needs") + F.col("needs"))
    return met.select(F.least("a_node", "node").alias("a"), F.greatest("a_node", "node").alias("b")).distinct()


def _between(entries: DataFrame, views: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of nodes from different groups that are worth comparing."""
    return _by_prefix(entries, views).union(_by_difference(views, groups, texts))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Number of distinct shingles of each document, and the smallest doc_id it is linked with over any number of links.

    Words are runs of anything but white space, with A-Z as a-z.  A text of fewer
    than five words is one shingle; one without words has none and is linked
    with nothing, like a null text.  Rows that repeat a doc_id are linked as one
    document is with itself.  A document without links is its own component.
    """
    texts = id_and_text(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    doc_id = dict(docs.dtypes)["doc_id"]
    summary = saved(texts.mapInArrow(_summary, f"doc_id {doc_id}, row long, n_shingles long, node long, cell long, documents long"), "shingle_counts")
    rows = summary.where("cell is null").select("doc_id", "row", "n_shingles", "node")
    cells = summary.where("cell is not null").groupBy("cell").agg(F.sum("documents").alias("documents")).toArrow()
    documents = np.zeros(1 << CELL_BITS, np.int64)
    documents[cells["cell"].to_numpy()] = cells["documents"].to_numpy()

    entries = saved(texts.mapInArrow(_prefixes(documents), "shingle long, node long, size int, asked int, place int"), "prefixes")
    entries = saved(_shared_only(entries).distinct(), "prefix_entries")
    several = entries.groupBy("shingle").agg(F.count("*").alias("nodes")).where("nodes > 1").select("shingle")
    entries = entries.join(several, "shingle")
    alone = F.col("place") - F.row_number().over(Window.partitionBy("node").orderBy("place")) + 1
    entries = entries.select("shingle", "node", "size", "asked", (F.col("size") - alone).cast("int").alias("most"))
    entries = saved(entries.where(f"100 * most >= {LEAST_PERCENT} * size"), "shared_entries")

    firsts = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"), F.min("row").alias("row"))
    known = firsts.join(entries.select("node").distinct(), "node").select("row", "node")
    known = saved(texts.select("row", "text").join(known, "row").dropDuplicates(["row"]).select("node", "text"), "node_texts")
    groups = entries.select("node", F.col("node").alias("component")).distinct()
    compared = saved(_compared(_hubs(_open(entries, groups)), known), "compared")
    groups = components(_similar(compared))
    met = _usual_hubs(_around(_open(entries, groups), saved(_views(compared), "views")))
    compared = compared.union(saved(_compared(met, known), "compared"))
    groups = components(_similar(compared))
    rest = _compared(_between(_open(entries, groups), saved(_views(compared), "views"), groups, known), known)
    groups = components(_similar(compared.union(rest)))
    lowest = firsts.drop("row").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = lowest.join(lowest.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("node", "component_id")
    found = rows.join(lowest, "node", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(read_documents(spark, tables))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that stay when only the smallest doc_id of each group of near duplicates does."""
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti")
