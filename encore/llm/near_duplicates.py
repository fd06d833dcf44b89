"""Near-duplicate documents by a set similarity join along chosen paths.

A document is the set of its word shingles. Equal sets form one class first, so
exact copies cost nothing further. Sixteen independent trees then branch the
classes by three chosen minwise tokens each. The classes of a node are all
compared with each other on short token signatures, those of a large node in
parts; that yields clusters of possible links, and the full sets inside each
cluster decide.
A pair at the threshold of 0.8 meets in a tree with probability 0.8 ** 3, so
all but about one in 10**5 such pairs meet in some tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.joins import join_facts, map_batches
from encore.llm.words import mix, shingles, slices, split_words
from encore.session import checkpointed, table_path

TREES, DEPTH, TOKENS = 16, 3, 64
#: Odd multipliers: each orders the shingle hashes anew, and the first in that order is a minwise token.
MULTIPLIERS = np.random.default_rng(7).integers(0, 2**32, TOKENS, dtype=np.uint32) | np.uint32(1)
#: Classes that one task compares with each other at a time. A larger node is cut into parts, and every two parts are compared.
RUN = 4096
#: Classes of small nodes that a task looks at together.
BATCH_CLASSES = 8192
#: Least share of equal signature tokens to look at the full sets: over four standard errors below 0.8.
MAYBE = 0.58
#: Shingles that one task compares at a time. Larger clusters are cut into blocks.
BLOCK_SHINGLES = 400_000

_SKETCH = "doc_id long, n_shingles long, low long, high long, nodes array<long>, tokens binary"


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text, and their bounds."""
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets, bounds = _distinct(*shingles(split_words(batch["text"]), size))
        counts = np.diff(bounds)
        full, starts = counts > 0, bounds[:-1][counts > 0]
        marks = np.zeros((2, len(counts)), np.uint64)
        minwise = np.zeros((len(counts), TOKENS), np.uint32)
        if len(starts):
            marks[0, full] = np.add.reduceat(mix(sets), starts)
            marks[1, full] = np.bitwise_xor.reduceat(mix(sets + np.uint64(1)), starts)
            short = (sets >> np.uint64(32)).astype(np.uint32)
            for k, by in enumerate(MULTIPLIERS):
                minwise[full, k] = np.minimum.reduceat(short * by, starts)
        nodes = np.repeat(np.arange(TREES, dtype=np.uint64)[None], len(counts), 0)
        for level in range(DEPTH):
            nodes = mix(nodes * np.uint64(0x9E3779B97F4A7C15) + minwise[:, level : TREES * DEPTH : DEPTH])
        tokens = minwise.astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"], pa.array(counts), pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, nodes.size + 1, TREES, dtype=np.int32), nodes.ravel().view(np.int64)),
                pa.array([row.tobytes() for row in tokens], pa.binary()),
            ],
            ["doc_id", "n_shingles", "low", "high", "nodes", "tokens"],
        )


def _root(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = x = parent[parent[x]]
    return x


def _compare(node: np.ndarray, doc: np.ndarray, size: np.ndarray, tokens: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links enough to connect what is similar by signature; rows are sorted by node."""
    ids, of = np.unique(doc, return_inverse=True)
    parent, links = list(range(len(ids))), []
    roots = np.arange(len(ids))
    rows = np.arange(len(node))
    for step in range(1, len(node)):
        rows = rows[rows < len(node) - step]
        rows = rows[node[rows] == node[rows + step]]
        if not len(rows):
            break
        apart = rows[roots[of[rows]] != roots[of[rows + step]]]
        a, b = size[apart], size[apart + step]
        apart = apart[np.minimum(a, b) >= threshold * np.maximum(a, b)]
        apart = apart[(tokens[apart] == tokens[apart + step]).sum(1) >= MAYBE * TOKENS]
        for x, y in zip(of[apart].tolist(), of[apart + step].tolist(), strict=True):
            p, q = _root(parent, x), _root(parent, y)
            if p != q:
                parent[max(p, q)] = min(p, q)
                links.append((x, y))
        if len(apart):
            roots = np.array(parent)
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return [(int(ids[x]), int(ids[y])) for x, y in links]


def _node_links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    held: pa.Table | None = None

    def links(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        node, doc, size = (table[c].to_numpy() for c in ("node", "doc_id", "n_shingles"))
        tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint8).reshape(-1, TOKENS)
        found = _compare(node, doc, size, tokens, threshold)
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        if len(table) < BATCH_CLASSES:
            held = table
            continue
        node = table["node"].to_numpy()
        last = int(np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))[-1])
        held = table.slice(last)
        if last:
            yield links(table.slice(0, last))
    if held is not None and len(held):
        yield links(held)


def _in_parts(nodes: DataFrame) -> DataFrame:
    """Replace each node of more than RUN classes by smaller ones, so that every two of its classes still share one."""
    # At most one node in RUN rows is large.
    large = nodes.groupBy("node").count().where(F.col("count") > RUN).select("node", F.ceil(F.col("count") * 2 / RUN).cast("int").alias("parts"))
    part = F.expr("cast(pmod(xxhash64(doc_id), parts) as int)")
    both = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda at: F.xxhash64("node", F.least(part, at), F.greatest(part, at)))
    node = F.explode(F.when(F.col("parts").isNull(), F.array("node")).otherwise(both)).alias("node")
    return nodes.join(F.broadcast(large), "node", "left").select(node, *[c for c in nodes.columns if c != "node"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets, bounds = _distinct(*shingles(split_words(batch["text"]), size))
        column = pa.array([sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["groups"], column], ["doc_id", "groups", "shingles"])


def _verify(group: pa.Table, threshold: float) -> pa.Table:
    """Walk the graph of exact similarity: each document reached is compared with all not reached yet."""
    group = group.sort_by("doc_id")
    docs = group["doc_id"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(flat, np.cumsum(sizes)[:-1])
    marked = np.zeros(int(flat.max()) + 1, np.uint8)
    left, links = np.arange(len(docs)), []
    while len(left):
        root, reached, left = left[0], [left[0]], left[1:]
        flat = None
        while reached and len(left):
            if flat is None or len(held) > 1.3 * len(left):
                held, flat = left, np.concatenate([own[i] for i in left])
                starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
            x = reached.pop()
            marked[own[x]] = 1
            shared = np.add.reduceat(marked[flat], starts, dtype=np.int64)
            marked[own[x]] = 0
            close = held[shared >= threshold * (sizes[x] + sizes[held] - shared) - 1e-9]
            close = close[np.isin(close, left)]
            if len(close):
                left = left[~np.isin(left, close)]
                reached += close.tolist()
                links += [(docs[i], docs[root]) for i in close]
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def _checked(docs: DataFrame, chosen: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links by full sets within each group of `chosen` (doc_id, groups array<string>)."""
    rows = join_facts(docs.select("doc_id", "text"), chosen, "inner", "4 * size(groups)")
    sets = map_batches(rows, partial(_sets, size=size), "doc_id long, groups array<string>, shingles binary")
    sets = sets.select(F.explode("groups").alias("group"), "doc_id", "shingles")
    return checkpointed(sets.groupBy("group").applyInArrow(lambda x: _verify(x.drop(["group"]), threshold), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `threshold`.

    Takes `doc_id` (long, unique) and `text`; other columns are ignored.
    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable)
    and kept (whether it is the document's own). Words are runs of non-blank
    characters with A-Z as a-z; a text of fewer than `shingle_words` words is
    one shingle. Null, empty and blank texts have no shingles and are linked
    with nothing. An empty table gives no rows.
    """
    sketches = checkpointed(map_batches(docs.select("doc_id", "text"), partial(_sketch, size=shingle_words), _SKETCH))
    full = sketches.where("n_shingles > 0")
    same = ["low", "high", "n_shingles"]
    first = full.groupBy(same).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    first = checkpointed(first.where("copies > 1").drop("copies"))
    members = full.select("doc_id", *same).join(first, same, "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    members = checkpointed(members)
    classes = full.join(members.where("doc_id = class_id").select("doc_id"), "doc_id")

    nodes = _in_parts(classes.select(F.explode("nodes").alias("node"), "doc_id", "n_shingles", "tokens"))
    nodes = nodes.repartition("node").sortWithinPartitions("node", "doc_id")
    maybe = map_batches(nodes, partial(_node_links, threshold=threshold), "a long, b long")
    clusters = checkpointed(connected_components(maybe).withColumnRenamed("node", "doc_id"))

    sized = clusters.join(classes.select("doc_id", "n_shingles"), "doc_id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    sized = checkpointed(sized.join(blocks, "component"))
    block = F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)")
    name = lambda at: F.concat_ws(":", F.col("component"), at)
    everywhere = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda at: name(at))
    # In a cluster of several blocks its smallest ids are compared in every block and so join the blocks' components.
    hubs = sized.where("blocks > 1").groupBy("component").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(True).alias("hub"))
    chosen = sized.join(hubs, "doc_id", "left").select("doc_id", F.when(F.col("hub"), everywhere).otherwise(F.array(name(block))).alias("groups"))
    links = _checked(docs, chosen, shingle_words, threshold)
    found = checkpointed(connected_components(links))
    large = sized.where("blocks > 1")
    if not large.isEmpty():
        # Any link still missing has an end outside its cluster's largest component: compare those with every block.
        now = checkpointed(large.join(found.withColumnRenamed("node", "doc_id").withColumnRenamed("component", "part"), "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id")))
        main = now.groupBy("component", "part").count().groupBy("component").agg(F.max_by("part", "count").alias("main"))
        outside = F.col("part") != F.col("main")
        batches = now.join(main, "component").where(outside).groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("batches"))
        rest = now.join(main, "component").join(batches, "component")
        pairs = lambda at, k: F.concat_ws(":", F.col("component"), at, k)
        own = F.transform(F.sequence(F.lit(0), F.col("batches") - 1), lambda k: pairs(block, k))
        batch = F.expr("cast(pmod(xxhash64(doc_id, 1), batches) as int)")
        guest = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda at: pairs(at, batch))
        chosen = rest.select("doc_id", F.when(outside, F.array_union(own, guest)).otherwise(own).alias("groups"))
        links = links.union(_checked(docs, chosen, shingle_words, threshold))
        found = connected_components(links)
    found = found.select(F.col("node").alias("class_id"), "component")
    ids = members.join(found, "class_id", "left").select("doc_id", F.coalesce("component", "class_id").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles").join(ids, "doc_id", "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.withColumn("kept", F.col("component_id") == F.col("doc_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with its columns unchanged."""
    return join_facts(docs, near_duplicates(docs).where("not kept").select("doc_id"), "left_anti")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), shingle_words=2)
