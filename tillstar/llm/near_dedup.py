"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

Two texts are near duplicates if the weighted Jaccard similarity of their
five-word shingles is at least 0.8; groups are the connected components of
these links.

1. Equal texts collapse to one node.
2. Every text gets 64 consistent weighted samples.  Four samples make a band,
   and texts that agree in a band are candidates.
3. Inside a band's bucket, samples are compared in numpy, and a link is
   proposed only between texts whose agreement makes 0.8 plausible.
4. Proposed links are verified on the whole texts, and components are merged.

A family of thousands of near copies has millions of links.  So at first only
a spanning forest of the most similar pairs is proposed, which joins most of a
family.  Then every remaining plausible link between different components is
checked inside its bucket, so none that could join two groups is left out, and
only links that do join some leave the task.  Buckets are worked on in
parts of a bounded size, every part against every other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.components import connected
from tillstar.llm.hashing import blocks, mix
from tillstar.llm.shingles import RARE_SHARE, Frequencies, find_shingles, sample, similarities
from tillstar.llm.tables import read_table, written

SIMILARITY = 0.8
BANDS, ROWS = 16, 4
# Share of equal samples from which a link is worth verifying: 2.5 standard errors below the limit.
PLAUSIBLE = 0.675
# Members of a bucket that are compared at once.
PART_MEMBERS = 1000
# Nodes whose ids are broadcast at most, 16 bytes each.
BROADCAST_ROWS = 400_000


def _lower_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    return blocks(pc.utf8_lower(texts), 1 << 19)


def _document_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, number of the texts that hold each)."""
    found = np.concatenate([find_shingles(*b[2:]).hash for b in _lower_blocks(texts)] or [np.zeros(0, np.uint64)])
    found.sort()
    heads = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, int)
    return found[heads], np.diff(np.append(heads, len(found)))


def _counts_batch(hashes: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(documents.astype(np.int64))],
                                      names=["hash", "documents"])


def shingle_frequencies(docs: DataFrame, total: int) -> Frequencies:
    """Document frequencies of all shingles in `RARE_SHARE` of all documents, `total` in number.

    First, batches report only the shingles in half that share of their rows.
    A sum of reports misses less than half the share, so every shingle looked
    for reaches the other half, which only a bounded number can.  Then just
    these candidates are counted in all documents.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, documents = _document_counts(batch["text"])
            frequent = documents >= RARE_SHARE / 2 * len(batch)
            yield _counts_batch(hashes[frequent], documents[frequent])

    def counted(rows: DataFrame, share: float) -> pa.Table:
        return (rows.groupBy("hash").agg(F.sum("documents").alias("documents"))
                .where(F.col("documents") >= max(2, share * total)).orderBy("hash").toArrow())

    texts, schema = docs.select("text"), "hash long, documents long"
    candidates = np.sort(counted(texts.mapInArrow(report, schema), RARE_SHARE / 2)["hash"].to_numpy().view(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros(len(candidates), np.int64)
        for batch in batches:
            for block in _lower_blocks(batch["text"]):
                found = find_shingles(*block[2:]).hash
                place = np.minimum(np.searchsorted(candidates, found), len(candidates) - 1)
                documents += np.bincount(place[candidates[place] == found], minlength=len(candidates))
        held = documents > 0
        yield _counts_batch(candidates[held], documents[held])

    if not len(candidates):
        return Frequencies(candidates, np.zeros(0, np.int64), total)
    rows = counted(texts.mapInArrow(count, schema), RARE_SHARE)
    return Frequencies(rows["hash"].to_numpy().view(np.uint64), rows["documents"].to_numpy(), total)


def signatures(texts: DataFrame, frequencies: Frequencies) -> DataFrame:
    """(node, bands, samples) of every text that has words; samples are cut to 16 bits."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Copies in one batch are signed once.
            batch = batch.take(pa.array(np.unique(batch["node"].to_numpy(), return_index=True)[1]))
            for first, end, data, offsets in _lower_blocks(batch["text"]):
                shingles = find_shingles(data, offsets)
                owner, found = sample(shingles, frequencies.weights(shingles), BANDS * ROWS)
                bands = np.zeros((len(found), BANDS), np.uint64)
                for row in range(ROWS):
                    bands = mix(bands * np.uint64(31) + found[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([
                    batch["node"].take(pa.array(first + owner)),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in found.astype(np.uint16)], pa.binary()),
                ], names=["node", "bands", "samples"])

    return (texts.mapInArrow(sign, "node long, bands array<long>, samples binary")
            .groupBy("node").agg(F.first("bands").alias("bands"), F.first("samples").alias("samples")))


def bucket_members(signed: DataFrame) -> DataFrame:
    """(bucket, part, side, band, node, samples) for every bucket with company.

    A bucket of more than `PART_MEMBERS` is dealt into k parts and each pair
    of parts is a unit of work; `side` tells which of its two parts a member
    belongs to, and 0 stands for both in units of a single part.
    """
    member = signed.select("node", F.posexplode("bands").alias("band", "bucket"))
    sizes = written(member.groupBy("bucket").agg(F.count("*").alias("members")).where(F.col("members") > 1), "buckets")
    parts = F.ceil(F.col("members") / PART_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("node", "band"), F.col("parts")).cast("int")
    placed = (
        member.join(sizes.withColumn("parts", parts).drop("members"), "bucket")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("bucket", "band", "node",
                (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("part"),
                F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side")))
    return placed.join(signed.select("node", "samples"), "node")


def spanning_forest(i: np.ndarray, j: np.ndarray, strength: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Indices of the strongest links that connect all groups which (i, j) connect, without a cycle.

    Every group takes its strongest link to another one, groups that are now
    linked merge, and so on; the number of groups at least halves each time.
    """
    label, taken = np.unique(group, return_inverse=True)[1], []
    left = np.argsort(-strength, kind="stable")
    while True:
        left = left[label[i[left]] != label[j[left]]]
        if not len(left):
            return np.unique(np.concatenate(taken)) if taken else left
        ends = np.column_stack([label[i[left]], label[j[left]]])
        own, place = np.unique(ends.ravel(), return_index=True)
        best = place // 2
        taken.append(left[best])
        parent = np.arange(label.max() + 1)
        parent[own] = ends[best].sum(1) - own
        # Two groups that chose each other would form a circle; the smaller one becomes its root.
        mutual = (parent[parent] == np.arange(len(parent))) & (np.arange(len(parent)) < parent)
        parent[mutual] = np.flatnonzero(mutual)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]


def _plausible(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, row, equal samples) of plausible links between members of one unit in different components."""
    bucket, part, side, band, node, component = (
        table[c].to_numpy() for c in ("bucket", "part", "side", "band", "node", "component"))
    samples = np.frombuffer(b"".join(table["samples"].to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)
    found = [np.zeros((0, 3), np.int64)]
    for gap in range(1, len(node)):
        i = np.flatnonzero((bucket[gap:] == bucket[:-gap]) & (part[gap:] == part[:-gap]))
        if not len(i):
            break
        j = i + gap
        apart = (component[i] != component[j]) & ((side[i] == 0) | (side[i] != side[j]))
        i, j = i[apart], j[apart]
        same = samples[i] == samples[j]
        # A pair belongs to the first band it shares, so other buckets leave it out.
        shared = same.reshape(-1, BANDS, ROWS).all(2)
        equal = same.sum(1)
        keep = (equal >= PLAUSIBLE * BANDS * ROWS) & (shared.argmax(1) == band[i])
        found.append(np.column_stack([i[keep], j[keep], equal[keep]]))
    i, j, equal = np.concatenate(found).T
    return i, j, equal


def _by_unit(members: DataFrame, links, schema: str) -> DataFrame:
    """`links(table)` over tables of whole units (a bucket's pair of parts)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            # The last unit may go on in the next batch.
            other = (table["bucket"].to_numpy() != table["bucket"][-1].as_py()) | (
                table["part"].to_numpy() != table["part"][-1].as_py())
            whole = int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0
            rest = table.slice(whole)
            if whole:
                yield links(table.slice(0, whole))
        if rest is not None and rest.num_rows:
            yield links(rest)

    spread = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (members.repartition(spread, "bucket", "part").sortWithinPartitions("bucket", "part")
            .mapInArrow(run, schema))


def _pairs(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    a, b = np.minimum(nodes[i], nodes[j]), np.maximum(nodes[i], nodes[j])
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def strongest_links(members: DataFrame) -> DataFrame:
    """A spanning forest (a, b) of the plausible links, to be verified: fewer links than members."""
    def links(table: pa.Table) -> pa.RecordBatch:
        i, j, equal = _plausible(table)
        kept = spanning_forest(i, j, equal, table["component"].to_numpy())
        return _pairs(table["node"].to_numpy(), i[kept], j[kept])

    return _by_unit(members, links, "a long, b long").distinct()


def joining_links(members: DataFrame, frequencies: Frequencies, limit: float) -> DataFrame:
    """Verified links (a, b) that join different components, found by checking every plausible one.

    The texts come with the members, so links are verified where they are
    found; once two components are joined, further links between them are
    skipped, and the result stays smaller than the number of members.
    """
    def links(table: pa.Table) -> pa.RecordBatch:
        i, j, equal = _plausible(table)
        rows = np.unique(np.append(i, j))
        bags = {}
        for first, end, data, offsets in _lower_blocks(table["text"].combine_chunks().take(pa.array(rows))):
            shingles = find_shingles(data, offsets)
            weights = frequencies.weights(shingles)
            ends = np.searchsorted(shingles.text, np.arange(end - first + 1))
            for row, a, b in zip(rows[first:end].tolist(), ends, ends[1:]):
                bags[row] = shingles.hash[a:b], weights[a:b], float(weights[a:b].sum())
        joined: dict[int, int] = {}

        def root(component: int) -> int:
            while component in joined:
                component = joined[component]
            return component

        components, true = table["component"].to_pylist(), []
        for link in np.argsort(-equal, kind="stable").tolist():
            a, b = int(i[link]), int(j[link])
            left, right = root(components[a]), root(components[b])
            if left == right:
                continue
            (hashes, weights, total), (others, other_weights, other_total) = bags[a], bags[b]
            place = np.minimum(np.searchsorted(hashes, others), len(hashes) - 1)
            shared = float(np.minimum(weights[place], other_weights)[hashes[place] == others].sum())
            if shared >= limit * (total + other_total - shared):
                joined[max(left, right)] = min(left, right)
                true.append(link)
        return _pairs(table["node"].to_numpy(), i[true], j[true])

    return _by_unit(members, links, "a long, b long")


def _verified(links: DataFrame, texts: DataFrame, frequencies: Frequencies, limit: float) -> DataFrame:
    """The links whose whole texts reach the similarity, with it."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = pc.utf8_lower(batch["right"])
            for first, end, data, offsets in _lower_blocks(batch["left"]):
                other = next(blocks(right.slice(first, end - first), 1 << 62))
                bags = [find_shingles(data, offsets), find_shingles(*other[2:])]
                weights = [frequencies.weights(bag) for bag in bags]
                found = similarities(bags[0], weights[0], bags[1], weights[1], end - first)
                near = pa.array(np.flatnonzero(found >= limit) + first)
                yield pa.RecordBatch.from_arrays(
                    [batch["a"].take(near), batch["b"].take(near), pa.array(found[found >= limit])],
                    names=["a", "b", "similarity"])

    return (links.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(verify, "a long, b long, similarity double"))


def _grouped(docs: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, node, group_id, kept) of every row; `kept` marks one `doc_id` and text of each group."""
    # 64-bit text hashes name the nodes.
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("node"))
    wordless = F.coalesce(F.col("text"), F.lit("")).rlike(r"^[ \t\n\x0b\f\r]*$")
    nodes = written(rows.select("doc_id", "node", wordless.alias("wordless")), "nodes")
    frequencies = shingle_frequencies(docs, nodes.count())
    signed = written(signatures(rows.select("node", "text"), frequencies), "signatures")
    members = written(bucket_members(signed), "members")

    proposed = written(strongest_links(members.withColumn("component", F.col("node"))), "proposed")
    # Whoever has a plausible partner is in the forest, so no later link needs other texts.
    wanted = proposed.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = written(nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(wanted, "node"), "chosen")
    small = chosen.count() <= BROADCAST_ROWS
    texts = written(rows.join(F.broadcast(chosen) if small else chosen, ["node", "doc_id"]).select("node", "text"), "texts")
    links = written(_verified(proposed, texts, frequencies, similarity), "links")
    components = connected(links)

    # Only buckets that still hold several components can join any.
    placed = written(members.join(wanted, "node", "left_semi").join(components, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")), "placed")
    mixed = written(placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
                    .where("least < most").select("bucket"), "mixed")
    undecided = placed.join(mixed, "bucket", "left_semi").join(texts, "node")
    more = written(joining_links(undecided, frequencies, similarity), "links")
    components = connected(links.select("a", "b").unionByName(more))

    groups = (nodes.where(~F.col("wordless")).groupBy("node").agg(F.min("doc_id").alias("least"))
              .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    groups = written(groups, "groups")
    first = groups.groupBy("component").agg(F.min(F.struct("least", "node")).alias("first"))
    groups = written(groups.join(first, "component").select("node", "first"), "groups")
    keeps = (F.col("doc_id") == F.col("first.least")) & (F.col("node") == F.col("first.node"))
    return nodes.join(groups, "node", "left").select(
        "doc_id", "node", F.when(F.col("wordless"), F.col("doc_id")).otherwise(F.col("first.least")).alias("group_id"),
        (F.col("wordless") | keeps).alias("kept"))


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`doc_id` and `group_id`, the smallest `doc_id` among the document's near duplicates.

    Equal texts are always duplicates, except that a null text, an empty one
    and one without words are duplicates of nothing and form groups of their
    own.  Rows that repeat a `doc_id` are told apart by their text, an empty
    table gives an empty result, and other columns are not read.
    """
    return _grouped(docs, similarity).select("doc_id", "group_id")


def one_of_each_group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` without near duplicates: of each group one row with the smallest `doc_id` stays.

    Rows that repeat a `doc_id` with another text are decided on their own, and
    of rows that repeat both one stays, also if the text has no words.
    """
    marked = written(_grouped(docs, similarity).groupBy("doc_id", "node")
                     .agg(F.first("kept").alias("kept"), F.count("*").alias("rows"))
                     .where(~F.col("kept") | (F.col("rows") > 1)), "marked")
    small = marked.count() <= BROADCAST_ROWS

    def matched(rows: DataFrame, some: DataFrame, how: str) -> DataFrame:
        same = (rows["doc_id"] == some["doc_id"]) & (F.xxhash64(rows["text"]) == some["node"])
        return rows.join(F.broadcast(some) if small else some, same, how)

    kept = matched(docs, marked.where(~F.col("kept")), "left_anti")
    repeated = marked.where("kept")
    if repeated.isEmpty():
        return kept
    once = matched(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return matched(kept, repeated, "left_anti").unionByName(once)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one to keep."""
    return _grouped(read_table(spark, source_dir, "documents"), SIMILARITY).select("doc_id", "group_id", "kept")
