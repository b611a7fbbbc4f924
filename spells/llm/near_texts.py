"""Near-duplicate documents: an exact Jaccard join on word shingles with adaptive prefixes.

Two sets can only reach the threshold when the first tokens of both, in one
common order with frequent tokens last, overlap.  A document whose prefix meets
many others takes a longer prefix and in return asks for more shared tokens
before a pair is compared.  Tokens of a prefix that no other document lists bound
what its document can share with any other, so most documents that merely have a
passage in common, or differ a little too much, are told apart without being paired.
Tokens that the same documents list, such as those of one passage, are handled as one.
Sets are compared in two steps: first every document with the one that has fewest
tokens of its own among those sharing a token, which is the closest to what a group
of near copies has in common and settles the group without pairing it up; then the
pairs that are still in different components, unless sketches of their whole sets
already differ by more than the threshold allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spells.llm.components import connected_components
from spells.llm.shingles import mixed, shingle_sets
from spells.llm.staging import discard, staged
from spells.session import read_table

PERCENT = 75
#: Counters of the frequency sketch, and slices in which they are added up.
COUNTERS, SLICES = 1 << 20, 64
#: Cost of comparing two whole sets, in units of reading one more entry of a token's list, and the
#: entries that an infrequent token is expected to add.
COMPARISON, RARE = 5.0, 0.05
#: Sets that may list a token before it counts as frequent when pairs are told apart.
FEW = 8
#: Tokens that one task sorts to find those that several documents list.
TOKENS_PER_BUCKET = 4_000_000
#: Bits of a set's sketch.
SKETCH = 1024
#: Words of the bit map that spares documents outside all pairs from being read again.
MAP_WORDS = 1 << 18


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.to_pylist()]


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _node(tokens: np.ndarray) -> int:
    """Fingerprint of a set."""
    return int(_signed(np.bitwise_xor.reduce(mixed(tokens + np.uint64(len(tokens))), keepdims=True))[0])


def sketch(tokens: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH`` classes of tokens, whether the set has an odd number of them, as 64-bit words."""
    odd = np.bincount((tokens % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_be_similar(a: str, b: str) -> Column:
    """Whether sketches leave room for the threshold: a token that only one of two sets has changes one bit at most."""
    apart = sum(F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(SKETCH // 64))
    return (100 + PERCENT) * apart <= F.lit(100 - PERCENT).cast("long") * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def summarise(documents: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(id, node, n_shingles, bits) per (id, text) row, and how often tokens fall on each counter, over all documents.

    ``node`` is a fingerprint of the whole set, so exact copies share it; it is
    null for an empty set.  ``bits`` is the set's sketch.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, dtype=np.int64)
        names = ["id", "node", "n_shingles", "bits", "slice", "counts"]
        for batch in batches:
            sizes, nodes, bits = [], [], []
            for tokens in shingle_sets(_texts(batch.column(1))):
                sizes.append(len(tokens))
                nodes.append(_node(tokens) if len(tokens) else None)
                bits.append(sketch(tokens))
                np.add.at(seen, (tokens >> np.uint64(44)).astype(np.int64), 1)
            n = len(sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                                              pa.array(bits, pa.list_(pa.int64())), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=names)
        parts = [p.astype("<u4").tobytes() for p in np.split(seen, SLICES)]
        yield pa.RecordBatch.from_arrays([*(pa.nulls(SLICES, pa.int64()) for _ in range(3)), pa.nulls(SLICES, pa.list_(pa.int64())),
                                          pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names=names)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, dtype="<u4").astype(np.int64) for c in rows["counts"])
        return pd.DataFrame({"slice": rows["slice"][:1], "counts": [total.tobytes()]})

    table = staged(documents.mapInArrow(read, "id long, node long, n_shingles long, bits array<long>, slice int, counts binary"), "near-texts")
    slices = (table.filter("slice is not null").groupBy("slice").applyInPandas(add, "slice int, counts binary")
              .toPandas().sort_values("slice"))
    seen = np.concatenate([np.frombuffer(c, dtype=np.int64) for c in slices["counts"]]) if len(slices) else np.zeros(COUNTERS, np.int64)
    return table.filter("slice is null").select("id", "node", "n_shingles", "bits"), seen


def extra_documents(seen: np.ndarray) -> np.ndarray:
    """Rough number of documents with a frequent token on each counter: what exceeds chance, as a power of two, else 0."""
    excess = seen - seen.mean() - 5 * np.sqrt(seen.mean() + 1)
    return np.where(excess > 1, np.exp2(np.floor(np.log2(np.maximum(excess, 1)))), 0).astype(np.float32)


def prefix(tokens: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens under which a set is listed, in the common order, and how many of them a partner must share.

    The first ``n - ceil(0.75 n) + k`` tokens of two similar sets share at least
    ``k``; ``k`` is chosen so that list entries read and sets compared cost least.
    """
    load = frequency[(tokens >> np.uint64(44)).astype(np.int64)] + RARE
    order = np.argsort(load, kind="stable")
    needed = -(-PERCENT * len(tokens) // 100)
    length = len(tokens) - needed + 1
    shared = np.arange(1, needed + 1)
    entries = np.cumsum(load[order])[length - 2 + shared]
    best = int(np.argmin(entries * (1 + COMPARISON / shared)))
    return tokens[order[:length + best]], best + 1


def listed(documents: DataFrame, frequency: np.ndarray) -> DataFrame:
    """One (token, node, n, needed, place) row per prefix token of every (id, text) row, ``place`` counting from 0."""
    shared = documents.sparkSession.sparkContext.broadcast(frequency)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for tokens in shingle_sets(_texts(batch.column(1).slice(at, 500))):
                    if len(tokens):
                        first, needed = prefix(tokens, shared.value)
                        rows.append((first, _node(tokens), len(tokens), needed))
                if rows:
                    times = [len(r[0]) for r in rows]
                    yield pa.RecordBatch.from_pydict({
                        "token": _signed(np.concatenate([r[0] for r in rows])),
                        "place": np.concatenate([np.arange(k, dtype=np.int32) for k in times]),
                        **{name: np.repeat(np.array([r[i] for r in rows], dtype=kind), times) for i, name, kind in (
                            (1, "node", np.int64), (2, "n", np.int32), (3, "needed", np.int32))}})

    return documents.mapInArrow(read, "token long, place int, node long, n int, needed int")


def shared_tokens(lists: DataFrame, buckets: int) -> DataFrame:
    """The tokens that more than one row of ``lists`` has.

    Tasks send tokens in sorted blocks, none more than twice, so a token of
    very many documents weighs no more than others.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def blocks() -> pa.RecordBatch:
            tokens = np.sort(np.concatenate(held))
            tokens = tokens[np.r_[True, True, tokens[2:] != tokens[:-2]][:len(tokens)]]
            bucket = (mixed(tokens.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            return pa.RecordBatch.from_pydict({"bucket": pa.array(range(buckets), pa.int64()), "tokens": pa.array(
                [tokens[order[i:j]].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary())})

        for batch in batches:
            held.append(batch.column(0).to_numpy())
            if sum(map(len, held)) > TOKENS_PER_BUCKET:
                yield blocks()
                held.clear()
        if held:
            yield blocks()

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        tokens = np.sort(np.frombuffer(b"".join(rows["tokens"]), dtype=np.int64))
        return pd.DataFrame({"token": np.unique(tokens[1:][tokens[1:] == tokens[:-1]])})

    return (lists.select("token").mapInArrow(pack, "bucket long, tokens binary")
            .groupBy("bucket").applyInPandas(find, "token long"))


def bounded(lists: DataFrame) -> DataFrame:
    """``lists`` with ``largest``, the size of the largest set that can be similar when met at the row's token.

    Tokens of one ``group`` are listed by the same sets, so who meets at one meets
    at all; they become one row per set, and ``tokens`` counts them.

    Sets that meet at a token both list all their tokens before it.  Those that
    nobody else lists are therefore missing in the other set.  At a ``frequent``
    token so are those that few sets list, unless the two also meet at one of
    these, where a pair costs little.  ``own`` counts such tokens over the whole
    prefix and ``common`` the frequent ones.
    """
    node = Window.partitionBy("node")
    before = node.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("place") - F.when(F.col("frequent"), F.count_if("frequent").over(before)).otherwise(F.count(F.lit(1)).over(before))
    most = F.floor((F.col("n") - F.col("missing")) * F.lit(100 + PERCENT).cast("long") / PERCENT)
    return (lists.withColumn("missing", missing)
            .select("group", "node", "n", "needed", "frequent", F.count_if("frequent").over(node).alias("common"),
                    F.max("missing").over(node).alias("own"), (most - F.col("n")).alias("largest"))
            .groupBy("group", "node", "n", "needed", "frequent", "common", "own")
            .agg(F.min("largest").alias("largest"), F.count(F.lit(1)).alias("tokens")))


def undecided(lists: DataFrame) -> DataFrame:
    """Rows of ``lists`` that can still meet a similar set of another component.

    Those that are not in the component of the group's centre are marked ``outside``;
    a pair has at least one of them.
    """
    sizes = lists.groupBy("group").agg(F.min("n").alias("least"), F.max("largest").alias("most"))
    able = lists.join(sizes, "group").filter("least <= largest and n <= most").drop("least", "most")
    apart = (able.groupBy("group").agg(F.min("component").alias("c1"), F.max("component").alias("c2"),
                                       F.min(F.struct("own", "component")).alias("centre")).filter("c1 < c2"))
    return (able.join(apart.select("group", "centre.component").withColumnRenamed("component", "main"), "group")
            .withColumn("outside", F.col("component") != F.col("main")).drop("own", "main"))


def similar(documents: DataFrame, members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those (a, b) pairs of nodes whose sets reach the threshold.

    Only one document per node is read again; a bit map of fixed size spares
    most of the others, and a join removes what it lets through by chance.
    """
    nodes = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    chosen = members.groupBy("node").agg(F.min("id").alias("id")).join(nodes, "node")
    place = F.pmod(F.xxhash64("id"), F.lit(MAP_WORDS * 64))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    words = (chosen.select(F.floor(place / 64).alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    bits = np.zeros(MAP_WORDS, dtype=np.int64)
    bits[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((shared.value[at // 64] >> (at % 64)) & 1 == 1))
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                found = [(i, _node(t), _signed(t)) for i, t in zip(part.column(0).to_pylist(), shingle_sets(_texts(part.column(1))))
                         if len(t)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*found), (pa.int64(), pa.int64(), pa.list_(pa.int64())))], names=["id", "node", "tokens"])

    sets = staged(documents.withColumn("place", place).mapInArrow(read, "id long, node long, tokens array<long>")
                  .join(chosen.select("id"), "id", "left_semi").drop("id"), "near-texts")
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    found = staged(pairs.join(sets.toDF("a", "tokens_a"), "a").join(sets.toDF("b", "tokens_b"), "b")
                   .filter(100 * both >= PERCENT * (F.size("tokens_a") + F.size("tokens_b") - both)).select("a", "b"), "near-texts")
    discard(sets)
    return found


def components(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_shingles and component_id (the smallest key reachable by links) of every document.

    Words are lower-cased (A-Z only) and split at white space; a text of fewer
    than five words is one shingle, one without words is linked with nothing.
    Every row gives one row, by its own text, also where rows or keys repeat.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    every, seen = summarise(texts)
    members = every.filter("node is not null")
    lists = staged(listed(texts, extra_documents(seen)), "near-texts")
    common = shared_tokens(lists, max(1, int(seen.sum()) // TOKENS_PER_BUCKET))
    shared = staged(lists.join(common, "token").distinct(), "near-texts")
    discard(lists)
    several = (shared.groupBy("token").agg(F.min("node").alias("n1"), F.max("node").alias("n2"), F.count(F.lit(1)).alias("sets"),
                                           F.bit_xor(F.xxhash64("node")).alias("mix"))
               .filter("n1 < n2").select("token", F.xxhash64("n1", "n2", "sets", "mix").alias("group"), (F.col("sets") > FEW).alias("frequent")))
    meeting = staged(bounded(shared.join(several, "token")), "near-texts")
    discard(shared)
    centres = meeting.groupBy("group").agg(F.min(F.struct("own", "node")).alias("centre"))
    stars = staged(meeting.join(centres, "group")
                   .filter("node <> centre.node")
                   .groupBy(F.col("node").alias("a"), F.col("centre.node").alias("b"), "needed").agg(F.sum("tokens").alias("shared"))
                   .filter("shared >= needed").select("a", "b").distinct(), "near-texts")
    links = similar(texts, members, stars)
    found = connected_components(links)

    placed = meeting.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sketches = members.groupBy("node").agg(F.first("bits").alias("bits"))
    open_lists = staged(undecided(placed).join(sketches, "node"), "near-texts")
    discard(meeting)
    a, b = open_lists.filter("outside").alias("a"), open_lists.alias("b")
    rest = (a.join(b, (F.col("a.group") == F.col("b.group")) & (~F.col("b.outside") | (F.col("a.node") < F.col("b.node")))
                   & (F.col("a.component") != F.col("b.component"))
                   & (F.col("a.n") <= F.col("b.largest")) & (F.col("b.n") <= F.col("a.largest")) & may_be_similar("a", "b"))
            .groupBy(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
            .agg(F.sum(F.when(F.col("a.frequent"), F.col("a.tokens")).otherwise(0)).alias("frequent"),
                 F.sum(F.when(F.col("a.frequent"), 0).otherwise(F.col("a.tokens"))).alias("rare"),
                 F.first(F.least("a.common", "b.common")).alias("common"), F.first(F.least("a.needed", "b.needed")).alias("needed"))
            # sets that share a rare token may share frequent ones that were left out
            .filter("frequent >= needed or rare > 0 and rare + common >= needed").select("a", "b"))
    tried = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = staged(rest.join(tried, ["a", "b"], "left_anti"), "near-texts")
    discard(open_lists)
    if rest.limit(1).count():
        found = connected_components(links.union(similar(texts, members, rest)))

    named = (members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return (named.join(least, "component").select("id", "n_shingles", "component_id")
            .union(every.filter("node is null").select("id", "n_shingles", F.col("id").alias("component_id")))
            .withColumnRenamed("id", key))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document at a Jaccard similarity of 0.75 over five-word shingles."""
    return components(read_table(spark, data_dir, "documents"))
