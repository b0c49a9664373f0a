"""Packing tokenised documents into training sequences by a grouping genetic algorithm.

Every sequence a model trains on costs the same, so documents are packed
whole into as few sequences as possible; only documents longer than a
sequence are cut.  This is bin packing.  A grouping genetic algorithm breeds
packings by handing on whole sequences: a child takes well-filled sequences
from one parent, keeps those of the other parent that share no document with
them, and places the displaced documents by best fit.

Pieces are dealt at random into blocks of a bounded size.  Each block is
evolved on several islands, which are separate tasks.  After each epoch the
best packing of an island migrates to the next island.  The poorly filled
sequences of all blocks are then dissolved and packed together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.pretokens import pretokenizer, tokenizer_file
from tillstar.llm.tables import read_table, written

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
# Pieces that one task packs at once.
BLOCK_PIECES = 4000
ISLANDS, EPOCHS, POPULATION = 2, 2, 16
# Evolution ends when this many generations in a row bring no better packing.
PATIENCE = 40
# A child inherits this share of a parent's sequences, drawn from the fullest half.
INHERITED = 0.15
# Distinct words a task remembers with their ids, about 220 MB.
_VOCABULARY_SIZE = 1_000_000
_TOGETHER = 256


def tokenised_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of at most `capacity` tokens that each document is cut into.

    A document is its ids and a separator.  Columns: doc_id, piece, start,
    length, and ids_crc32 over the piece's ids as little-endian 32-bit numbers.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    separator = np.array([SEPARATOR_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = pretokenizer(tokenizer_json)
        ids, recurring = tokenizer.known, tokenizer.recurring
        for batch in batches:
            texts, rows = pc.fill_null(batch["text"], ""), []
            for first in range(0, len(texts), _TOGETHER):
                words = [tokenizer.split(t) for t in texts[first:first + _TOGETHER].to_pylist()]
                if len(ids) > _VOCABULARY_SIZE:
                    tokenizer.keep_recurring()
                distinct = set().union(*words)
                new = list(distinct.difference(ids))
                recurring |= distinct.difference(new)
                ids.update(zip(new, tokenizer.encode_words(new), strict=True))
                for row, own in enumerate(words, first):
                    data = memoryview(b"".join(map(ids.__getitem__, own)) + separator)
                    for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[at:at + 4 * capacity]
                        rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(rest[0].astype(np.int32)), *map(pa.array, rest[1:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
        # The process goes on to other work, which needs the memory.
        tokenizer.keep_recurring()

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, order: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Place the pieces `order`, largest first, each where it leaves the least room.

    `bins` holds every placed piece's sequence and -1 for the others.  Open
    sequences are kept by free room, and one bit per amount of room says
    whether there are any, so the best fit is the lowest set bit from the
    piece's length upwards.
    """
    bins = bins.copy()
    used = np.bincount(bins[bins >= 0], lengths[bins >= 0]).astype(np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for b in np.flatnonzero((used > 0) & (used < capacity)).tolist():
        with_room[capacity - used[b]].append(b)
        rooms |= 1 << int(capacity - used[b])
    fresh = len(used)
    order = order[np.argsort(-lengths[order], kind="stable")]
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            b, room, fresh = fresh, capacity, fresh + 1
        bins[piece] = b
        if room > length:
            with_room[room - length].append(b)
            rooms |= 1 << (room - length)
    return np.unique(bins, return_inverse=True)[1]


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> float:
    """Mean squared fill: it favours few sequences, then full ones beside a nearly empty one."""
    return float(np.mean((np.bincount(bins, lengths) / capacity) ** 2))


def crossover(rng, lengths: np.ndarray, keeper: np.ndarray, giver: np.ndarray, capacity: int) -> np.ndarray:
    """Inject well-filled sequences of `giver` into `keeper` and repair the rest by best fit."""
    fills = np.bincount(giver, lengths)
    fullest = np.argsort(-fills, kind="stable")[:len(fills) // 2 + 1]
    given = np.isin(giver, rng.choice(fullest, max(1, int(INHERITED * len(fills))), replace=len(fullest) < 2))
    broken = np.isin(keeper, keeper[given])
    child = np.where(broken, -1, keeper)
    child[given] = keeper.max() + 1 + giver[given]
    return best_fit(lengths, np.flatnonzero(broken & ~given), child, capacity)


def evolve(lengths: np.ndarray, settlers: list[np.ndarray], seed: int, capacity: int) -> np.ndarray:
    """The best packing once no better one comes; ends early at the fewest sequences possible."""
    rng = np.random.default_rng(seed)
    nowhere = np.full(len(lengths), -1)
    population = list(settlers) or [best_fit(lengths, np.arange(len(lengths)), nowhere, capacity)]
    least = -(-int(lengths.sum()) // capacity)
    rank = lambda bins: (bins.max() + 1, -fitness(lengths, bins, capacity))
    while len(population) < POPULATION and min(map(np.max, population)) + 1 > least:
        # A newcomer packs a random half before the other, so that its sequences differ.
        half = rng.random(len(lengths)) < 0.5
        bins = best_fit(lengths, np.flatnonzero(half), nowhere, capacity)
        population.append(best_fit(lengths, np.flatnonzero(~half), np.where(half, bins, -1), capacity))
    population.sort(key=rank)
    idle = 0
    while idle < PATIENCE and population[0].max() + 1 > least:
        best = rank(population[0])
        keeper, giver = rng.choice(len(population), 2, replace=False)
        population += [crossover(rng, lengths, population[a], population[b], capacity)
                       for a, b in ((keeper, giver), (giver, keeper), (0, -1))]
        population = sorted(population, key=rank)[:POPULATION]
        idle = 0 if rank(population[0]) < best else idle + 1
    return population[0]


def _epoch(pieces: DataFrame, capacity: int, number: int) -> DataFrame:
    """One epoch of every island: rows (block, island, source, piece_id, length, bin) in, the best packing out.

    Each source is one packing of the block's pieces, an island's own or a
    migrant; in the first epoch there is none and `bin` is null.
    """
    def island(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["source", "piece_id"])
        sources = group["source"].nunique()
        own = group.iloc[:len(group) // sources]
        settlers = [] if own["bin"].isna().all() else list(group["bin"].to_numpy(np.int64).reshape(sources, -1))
        block, here, lengths = int(own["block"].iloc[0]), int(own["island"].iloc[0]), own["length"].to_numpy()
        bins = evolve(lengths, settlers, hash((block, here, number)) % 2**32, capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        heads = np.searchsorted(bins[order], bins[order])
        offset = np.empty(len(bins), np.int64)
        offset[order] = before - before[heads]
        return pd.DataFrame({"block": block, "island": here, "piece_id": own["piece_id"].to_numpy(),
                             "length": lengths, "bin": bins, "offset": offset})

    return pieces.groupBy("block", "island").applyInPandas(
        island, "block long, island int, piece_id long, length long, bin long, offset long")


def _pack_blocks(loose: DataFrame, count: int, first_block: int, capacity: int) -> DataFrame:
    """The best packing of every block: (piece_id, length, sequence_id, offset)."""
    blocks = -(-count // BLOCK_PIECES)
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))
    state = loose.select(
        (F.pmod(F.xxhash64("piece_id"), F.lit(blocks)) + first_block).alias("block"), islands.alias("island"),
        F.lit(0).alias("source"), "piece_id", "length", F.lit(None).cast("long").alias("bin"))
    result = _epoch(state, capacity, 0)
    for number in range(1, EPOCHS):
        # Every island keeps its best packing, and the next island on the ring gets a copy.
        moves = F.explode(F.array(F.col("island"), (F.col("island") + 1) % ISLANDS))
        result = _epoch(result.select("block", moves.alias("to"), F.col("island").alias("source"), "piece_id",
                                      "length", "bin").withColumnRenamed("to", "island"), capacity, number)
    result = written(result, "islands")
    best = (result.groupBy("block", "island").agg(F.max("bin").alias("last"))
            .groupBy("block").agg(F.min(F.struct("last", "island"))["island"].alias("island")))
    return result.join(best, ["block", "island"]).select(
        "piece_id", "length", (F.col("block") * 2**20 + F.col("bin")).alias("sequence_id"), "offset")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, dissolve_below: float = 0.98) -> DataFrame:
    """(piece_id, sequence_id, offset) for pieces (piece_id, length) shorter than `capacity`.

    Sequences filled less than `dissolve_below` are taken apart and packed
    again together with those of other blocks, as long as that saves any.
    """
    done, count, first_block = None, pieces.count(), 0
    packed = _pack_blocks(pieces, count, 0, capacity) if count else None
    while packed is not None:
        packed = written(packed, "packed")
        blocks = -(-count // BLOCK_PIECES)
        fills = packed.groupBy("sequence_id").agg(F.sum("length").alias("fill"))
        poor = fills.where(F.col("fill") < dissolve_below * capacity).select("sequence_id")
        poor_pieces = written(packed.join(poor, "sequence_id"), "poor")
        left = poor_pieces.count()
        if blocks == 1 or not left or left > count // 2:
            done = packed if done is None else done.unionByName(packed)
            break
        first_block += blocks
        again = _pack_blocks(poor_pieces.select("piece_id", "length"), left, first_block, capacity)
        again = written(again, "repacked")
        if again.select("sequence_id").distinct().count() >= poor.count():
            done = packed if done is None else done.unionByName(packed)
            break
        rest = packed.join(poor, "sequence_id", "left_anti")
        done = rest if done is None else done.unionByName(rest)
        packed, count = again, left
    return None if done is None else done.select("piece_id", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with the sequence that holds it and its offset there.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Offsets leave no gap.  A null or empty text is a single separator.  Rows
    that repeat a `doc_id` are packed as documents of their own, an empty
    table gives an empty result, and columns other than `doc_id` and `text`
    are not read.
    """
    pieces = written(tokenised_pieces(docs, tokenizer_json, capacity)
                     .withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    # Odd numbers for pieces that fill a sequence, even ones for packed sequences.
    full = pieces.where(F.col("length") == capacity).select(
        "*", (F.col("piece_id") * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    loose = pieces.where(F.col("length") < capacity)
    places = pack_pieces(loose.select("piece_id", "length"), capacity)
    if places is not None:
        full = full.unionByName(loose.join(places.withColumn("sequence_id", F.col("sequence_id") * 2), "piece_id"))
    return full.drop("piece_id")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens of the word-level tokenizer."""
    return pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
