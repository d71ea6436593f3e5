"""Near-duplicate documents: MinHash bands, odd sketches, and exact set comparison.

Documents with the same set of shingles are one node from the start. The MinHash samples
of a node make its bands, which find candidates, and are folded into an odd sketch, a
bitmap in which each sample flips one bit. The number of bits in which two sketches
differ tells how many samples do, precisely so where few do. Pairs that pass are
compared on their full sets, so every link is exact.

A band shared by many nodes doesn't give all their pairs. Each node is first compared with
the leading node of its bands only, which joins most groups. What is still outside its
band's largest component then meets the band's nodes in other components, in blocks of
bounded size. Nodes with a likely partner there leave a block, at most one row each. Their
full sets are compared in blocks too, and only links that join two components leave these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from surgecast.llm.common import NO_ID, free_name, hash_words, mix, ordered_id
from surgecast.llm.components import connected_components
from surgecast.llm.repeats import run_hashes
from surgecast.llm.sketch import sketch_keys, width_log2
from surgecast.session import new_run_dir

BANDS, BAND_ROWS = 32, 4  # a pair of similarity 0.75 shares no band once in 200,000 times
SAMPLES = 4 * BANDS * BAND_ROWS  # the odd sketch folds all, the bands take the first quarter
SKETCH_LONGS = 32
BLOCK = 4096  # nodes of a band whose sketches are compared at a time
BLOCK_SHINGLES = 2_000_000  # shingles of a band that are compared at a time, 16 MB
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_FACTORS = (mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; of the whole text if it is shorter."""
    words = hash_words((text or "").encode("utf-8").translate(_LOWER).split())
    return np.unique(mix(run_hashes(words, min(width, len(words))))) if len(words) else words


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """SAMPLES minima of the set under different permutations."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, np.uint32(0xFFFFFFFF))
    for k in range(0, len(values), 2048):
        least = np.minimum(least, (values[k:k + 2048] * _FACTORS[:, None]).min(axis=1))
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """SKETCH_LONGS longs in which each sample has flipped one bit."""
    bit = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) >> np.uint64(53)
    odd = np.bincount(bit.astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of this similarity differ on average."""
    bits = 64 * SKETCH_LONGS
    return round(bits / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / bits)))


def _signatures(rows: DataFrame, width: int) -> DataFrame:
    """(id, key, text) -> id, key, n, node (digest of the set), bands and odd sketch; null for empty sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, bands, odds = [], [], [], []
            for text in batch.column(2):
                found = shingle_set(text.as_py(), width)
                sizes.append(len(found))
                if not len(found):
                    nodes.append(None)
                    bands.append(None)
                    odds.append(None)
                    continue
                samples = min_hashes(found)
                nodes.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys = np.arange(BANDS, dtype=np.uint64)
                for column in samples[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T:
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
                bands.append(keys.view(np.int64))
                odds.append(odd_sketch(samples))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(odds, pa.list_(pa.int64()))],
                ["id", "key", "n", "node", "bands", "odd"])

    return rows.mapInArrow(run, "id long, key long, n long, node binary, bands array<long>, odd array<long>")


def _likely(a: str, b: str, min_pct: int, slack: float) -> Column:
    """Whether the sizes allow the similarity and the sketches don't speak against it."""
    differing = sum((F.bit_count(F.col(f"{a}.odd")[k].bitwiseXOR(F.col(f"{b}.odd")[k])) for k in range(SKETCH_LONGS)),
                    F.lit(0))
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    return (100 * small >= min_pct * large) & (differing <= most_differing_bits(min_pct / 100 - slack))


def _partners(rows: pa.Table, part: np.ndarray, min_pct: int, slack: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """For a row of a block and a choice of others, those that ``_likely`` holds for and that are elsewhere in ``part``."""
    most = most_differing_bits(min_pct / 100 - slack)
    odd = rows["odd"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_LONGS)
    bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    n, block = rows["n"].to_numpy(), rows["block"].to_numpy()
    halves = rows["low"][0] != rows["high"][0]  # each half is compared with itself elsewhere
    band = rows["band"][0].as_py()

    def likely(x: int, among: np.ndarray) -> np.ndarray:
        others = among & (part != part[x]) & (100 * np.minimum(n, n[x]) >= min_pct * np.maximum(n, n[x]))
        others = np.flatnonzero(others & (block != block[x]) if halves else others)
        others = others[np.bitwise_count(odd[others] ^ odd[x]).sum(axis=1, dtype=np.int64) <= most]
        # Pairs meet in each of their common bands, and count in the first of these only.
        first = np.argmax(bands[others] == bands[x], axis=1)
        return others[bands[x][first] == band]

    return likely


def _likely_in_block(min_pct: int, slack: float) -> Callable[[pa.Table], pa.Table]:
    """Nodes of a likely pair of one node outside the band's main component and one of another component."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        root = rows["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        likely = _partners(rows, root, min_pct, slack)
        outside = rows["outside"].to_numpy()
        todo, found = ~outside, np.zeros(len(root), bool)  # a pair of two outside nodes comes up at the later one only
        for x in np.flatnonzero(outside):
            others = likely(x, todo)
            found[others] = True
            found[x] |= len(others) > 0
            todo[x] = True
        return rows.select(["band", "node"]).filter(pa.array(found))

    return run


def _links_in_block(min_pct: int, slack: float) -> Callable[[pa.Table], pa.Table]:
    """Links between full sets that join two components, fewer than there are nodes."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        part = rows["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        likely, n = _partners(rows, part, min_pct, slack), rows["n"].to_numpy()
        shingles = np.frombuffer(b"".join(rows["shingles"].to_pylist()), np.uint64)
        known, shingles = np.unique(shingles, return_inverse=True)
        ends = np.cumsum(n)
        mine, todo, a, b = np.zeros(len(known), bool), np.zeros(len(n), bool), [], []
        for x in range(len(n)):
            others = likely(x, todo)
            todo[x] = True
            if not len(others):
                continue
            own = shingles[ends[x] - n[x]:ends[x]]
            mine[own] = True
            begins = np.cumsum(n[others]) - n[others]
            at = np.repeat(ends[others] - n[others] - begins, n[others]) + np.arange(n[others].sum())
            common = np.add.reduceat(mine[shingles[at]].astype(np.int64), begins)
            mine[own] = False
            linked = others[100 * common >= min_pct * (n[x] + n[others] - common)]
            parts, first = np.unique(part[linked], return_index=True)
            a += [x] * len(first)
            b += linked[first].tolist()
            part[np.isin(part, parts)] = part[x]
        nodes = rows["node"].combine_chunks()
        return pa.table([nodes.take(pa.array(side, pa.int64())) for side in (a, b)], names=["a", "b"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, min_pct: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * common >= min_pct * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(run, "a binary, b binary")


def _in_blocks(members: DataFrame, *more: Column) -> GroupedData:
    """Members of a band dealt to its ``blocks``, and grouped so that each two blocks meet once."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", other)
            .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "node", "root", "n", "odd", "bands", *more).groupBy("band", "low", "high"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, width: int = 5, min_pct: int = 75,
             slack: float = 0.1) -> DataFrame:
    """Per row its id, key (of id and text) and ``n``, and the smallest id of its group with the key of that row.

    The last two, ``component`` and ``first_key``, are null for rows that are alone in their group.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(ordered_id(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), text_col)
    signatures = stored(_signatures(rows, width), "signatures")
    # One row for each set, with the id and key of its first document.
    nodes = (signatures.where("node IS NOT NULL").groupBy("node")
             .agg(F.min(F.struct("id", "key")).alias("first"), F.count("*").alias("copies"),
                  *[F.first(c).alias(c) for c in ("n", "bands", "odd")]))
    nodes = stored(nodes.select("node", "first.key", "n", "bands", "odd", "first.id", "copies"), "nodes")
    single = nodes.drop("id", "copies")
    shared = spark.sparkContext.broadcast(sketch_keys(single.select("bands"), width_log2(BANDS * single.count())))

    def shared_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch.column(3).flatten().to_numpy().view(np.uint64)
            found = np.flatnonzero(shared.value(bands))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bands[found].view(np.int64)), batch.column(0).take(pa.array(found // BANDS))], ["band", "node"])

    members = single.mapInArrow(shared_bands, "band long, node binary")
    several = members.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead < last")
    members = stored(members.join(several.drop("last"), "band"), "members")
    shared.unpersist()

    # The sets of all nodes that share a band; a filter of fixed size spares shuffling the other texts.
    profiles = stored(single.join(members.select("node").distinct(), "node", "left_semi"), "profiles")
    needed = profiles.select("key")
    wanted = spark.sparkContext.broadcast(sketch_keys(needed, width_log2(needed.count()), least=1))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = wanted.value(np.array(batch.column(1).to_numpy()).view(np.uint64))
            sets = [shingle_set(t.as_py(), width) for t in batch.column(2).filter(pa.array(found))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    sets = stored(rows.mapInArrow(full_sets, "node binary, shingles binary")
                  .join(profiles.select("node"), "node", "left_semi").dropDuplicates(["node"]), "sets")
    wanted.unpersist()

    def profile(name: str) -> DataFrame:
        return profiles.select(F.col("node").alias(name), F.struct("n", "odd").alias(f"of_{name}"))

    tried = members.where("node <> lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    tried = tried.join(profile("a"), "a").join(profile("b"), "b").where(_likely("of_a", "of_b", min_pct, slack))
    roots = connected_components(_confirmed(tried.select("a", "b"), sets, min_pct))

    placed = members.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    placed = placed.join(profiles.select("node", "n", "odd", "bands"), "node")
    main = F.max(F.struct("count", "root"))["root"]
    bands = (placed.groupBy("band", "root").count().groupBy("band")
             .agg(main.alias("main"), F.count("*").alias("parts"), F.ceil(F.sum("count") / BLOCK).alias("blocks"))
             .where("parts > 1").drop("parts"))
    outside = (F.col("root") != F.col("main")).alias("outside")
    likely = stored(_in_blocks(placed.join(bands, "band"), outside)
                    .applyInArrow(_likely_in_block(min_pct, slack), "band long, node binary").distinct(), "likely")
    compared = placed.join(likely, ["band", "node"])
    bands = compared.groupBy("band").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    links = _in_blocks(compared.join(bands, "band").join(sets, "node"), F.col("shingles")).applyInArrow(
        _links_in_block(min_pct, slack), "a binary, b binary")
    # Components known so far enter with one link for each node.
    known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    roots = connected_components(links.unionByName(known))

    grouped = (nodes.select("node", "id", "key", "copies").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    least = grouped.groupBy("root").agg(F.min(F.struct("id", "key")).alias("first"))
    found = (grouped.join(least, "root").where("copies > 1 OR key <> first.key")
             .select("node", F.col("first.id").alias("component"), F.col("first.key").alias("first_key")))
    return signatures.select("id", "key", "n", "node").join(found, "node", "left").drop("node")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    min_pct: int = 75, slack: float = 0.1) -> DataFrame:
    """Group documents linked by sets of ``width``-word shingles with a similarity of ``min_pct`` percent or more.

    Case (A-Z) doesn't matter. Returns per row the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, its own included) and ``kept``, true where the
    two ids agree. A text without words has no set and no links. A null id counts as
    larger than all others: a row without an id has no component id and is kept only if
    no document with an id is reachable. Repeated rows share their result. ``slack`` is
    how far below the limit a pair's estimated similarity may lie before it is ruled out.
    Bands and sketches together miss about one in 100,000 pairs of a similarity of 0.75, and
    fewer above it.
    """
    component = F.nullif(F.coalesce("component", "id"), F.lit(NO_ID))
    own = F.nullif(F.col("id"), F.lit(NO_ID))
    return (_grouped(docs, id_col, text_col, width, min_pct, slack)
            .select(own.alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    own.eqNullSafe(component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One row, with all its columns, of each group of near-duplicates: that with the smallest id.

    Rows are told apart by id and text, so those that share an id or have none are judged
    by their own text. Of equal rows any one stays. Texts without words are in no group,
    and all their rows stay.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "near-duplicate-rows") + "/keys"
    (_grouped(docs, id_col, text_col, **settings).where("first_key IS NOT NULL")
     .groupBy("key").agg((F.first("first_key") == F.col("key")).alias("first"), F.count("*").alias("copies"))
     .where("NOT first OR copies > 1").select(F.col("key").alias("_key"), "first").write.parquet(path))
    found = spark.read.parquet(path)
    key = free_name(docs, "_key")
    found = found.withColumnRenamed("_key", key)
    rows = docs.withColumn(key, F.xxhash64(id_col, text_col))
    single = rows.join(found, key, "left_anti").select(*docs.columns)
    repeated = found.where("first").select(key)
    if repeated.isEmpty():
        return single
    # A filter of fixed size spares shuffling the other texts once more.
    wanted = spark.sparkContext.broadcast(sketch_keys(repeated, width_log2(repeated.count()), least=1))

    def maybe_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array(batch.column(batch.num_columns - 1).to_numpy()).view(np.uint64)
            yield batch.filter(pa.array(wanted.value(keys)))

    again = rows.mapInArrow(maybe_repeated, rows.schema).join(repeated, key, "left_semi")
    one = again.groupBy(key).agg(F.first(F.struct(*docs.columns)).alias("row"))
    return single.unionAll(one.select("row.*"))
