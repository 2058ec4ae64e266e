"""Exact Jaccard join of documents on word shingles, and the groups that its links form."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.words import Words, mix, split_words, text_slices
from quarry.session import broadcast_checked, materialize

SHINGLE_WORDS = 5
# Two documents link when 100 * intersection >= SIMILAR * union.
SIMILAR = 75
# A shingle in more than one of so many documents is frequent: it is the last choice as a key.
FREQUENT_SHARE = 400
# Chance that a link's two ends have no key in common, unless the caller asks for another.
MISS = 1e-15
# Tiles hold documents of sizes within a factor, and about so many rows and shingles at most.
BAND = 4
TILE_ROWS = 4096
TILE_SHINGLES = 1 << 23
# Documents of a tile that every one of its blocks gets, about.
PIVOTS = 16
# Bits of a signature for each shingle, at least, and bytes of the longest one.
BITS_PER_SHINGLE = 2
MAX_SIGNATURE = 4096

_ORDER = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)], dtype=np.uint64)


def shingles(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and where each text's begin.

    A text with fewer than five words has one shingle of all its words.
    """
    n = np.diff(w.first)
    padded = np.concatenate([w.hash, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = np.zeros(len(w.hash), dtype=np.uint64)
    left = w.first[w.doc + 1] - np.arange(len(w.hash))
    for k in range(SHINGLE_WORDS):
        total += np.where(left > k, padded[k : k + len(w.hash)] * _ORDER[k], np.uint64(0))
    total = mix(total)
    sets = [
        np.unique(total[a : a + max(1, size - SHINGLE_WORDS + 1)]) if size else total[:0]
        for a, size in zip(w.first.tolist(), n.tolist(), strict=False)
    ]
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else total, at


def frequent_shingles(texts: DataFrame, n_docs: int) -> np.ndarray:
    """Sorted hashes of the shingles that stand in more than one of 400 documents.

    Each slice of documents reports those that it has twice or more. At most
    400 times the mean number of shingles in a document can come out, however
    large the table is, so the list fits in every task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text=0):
            found, times = np.unique(shingles(split_words(batch.column(0), lower=True))[0], return_counts=True)
            often = times > 1
            columns = [pa.array(found[often].view(np.int64)), pa.array(times[often])]
            yield pa.RecordBatch.from_arrays(columns, names=["shingle", "n"])

    counted = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = counted.where(F.col("n") > max(2.0, n_docs / FREQUENT_SHARE)).select("shingle").toArrow()
    return np.sort(often.column(0).to_numpy().view(np.uint64))


def _key_count(size: int, rare: int, miss: float) -> int:
    """Keys that a set of ``size`` shingles, ``rare`` of them not frequent, must offer.

    All sets are in one order, rare shingles first, both kinds by hash. Of a link's
    union at most a quarter is not shared, so the first size - 0.75 size + 1 always
    have a shared one. As hashes are random, the first few rare ones do but for a chance of ``miss``.
    """
    enough = size - math.ceil(SIMILAR * size / 100) + 1
    unshared = (100 - SIMILAR) / SIMILAR * size / max(rare, 1)
    return min(enough, math.ceil(math.log(miss) / math.log(unshared))) if miss and unshared < 0.95 else enough


def signature(hashes: np.ndarray) -> bytes:
    """Bit i is set if an odd number of hashes fall on it; its length grows with the set.

    Shingles that two sets share cancel out, so two signatures differ in no more bits than
    the sets have shingles apart. Longer signatures fold onto shorter ones by exclusive or.
    """
    size = min(MAX_SIGNATURE, max(8, 1 << (BITS_PER_SHINGLE * len(hashes) // 8).bit_length()))
    bits = np.bincount((hashes & np.uint64(8 * size - 1)).astype(np.int64), minlength=8 * size) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def _describe(frequent: np.ndarray, miss: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, at = shingles(split_words(batch.column(1), lower=True))
            place = np.minimum(np.searchsorted(frequent, found), max(len(frequent) - 1, 0))
            often = frequent[place] == found if len(frequent) else np.zeros(len(found), bool)
            with np.errstate(over="ignore"):
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (mix(found + np.uint64(1)), mix(found ^ _ORDER[1]))]
            keys, bits = [], []
            for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                own, late = found[a:b], often[a:b]
                rare = own[~late]
                n = _key_count(b - a, len(rare), miss) if b > a else 0
                keys.append(np.concatenate([rare[:n], own[late][: max(0, n - len(rare))]]))
                bits.append(signature(own) if b > a else b"")
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            columns = [batch.column(0), pa.array(np.diff(at))]
            columns += [pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums]
            columns += [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64))), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "keys", "bits"])

    return run


def _apart(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Bits in which a signature differs from others: a lower bound of the shingles that are in one set only."""
    return np.bitwise_count(others ^ bits).sum(axis=1, dtype=np.int64)


def _may_link(size: int, sizes: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Whether the signatures leave room for a link: they bound the overlap from above."""
    both = sizes + size
    overlap = np.minimum((both - apart) // 2, np.minimum(sizes, size))
    return 100 * overlap >= SIMILAR * (both - overlap)


def _folded(bits: list[bytes]) -> np.ndarray:
    """Signatures as rows of equal length."""
    width = min(map(len, bits))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, width // 8), axis=0) for b in bits])


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets, as sorted arrays, overlap enough."""
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= SIMILAR * (len(both) - shared)


def tile_pairs(rows: pa.Table) -> list[tuple[int, int]]:
    """Pairs of one tile that connect all documents which chains of possible links connect."""
    ids, sizes = (rows.column(c).to_numpy() for c in ("id", "n"))
    order = np.argsort(ids)
    ids, sizes, bits = ids[order], sizes[order], _folded(rows.column("bits").to_pylist())[order]
    pairs, todo, reached = [], np.arange(len(ids)), []
    while len(todo):
        if reached:
            at = reached.pop()
        else:
            at, todo = todo[0], todo[1:]
        near = _may_link(sizes[at], sizes[todo], _apart(bits[at], bits[todo]))
        pairs += [(int(ids[at]), int(ids[i])) for i in todo[near]]
        reached += todo[near].tolist()
        todo = todo[~near]
    return pairs


def _possible_links(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group of each document of a tile, and places of pairs between groups that may be linked, closest first."""
    sizes, group = (rows.column(c).to_numpy() for c in ("n", "group"))
    bits = _folded(rows.column("bits").to_pylist())
    _, group, count = np.unique(group, return_inverse=True, return_counts=True)
    main = group == count.argmax()
    found = [np.zeros((3, 0), dtype=np.int64)]
    for at in np.flatnonzero(~main).tolist():
        # Two documents outside the largest group meet once.
        other = np.flatnonzero((group != group[at]) & (main | (np.arange(len(group)) > at)))
        apart = _apart(bits[at], bits[other])
        near = _may_link(sizes[at], sizes[other], apart)
        found.append(np.stack([apart[near], np.full(near.sum(), at), other[near]]))
    apart, left, right = np.concatenate(found, axis=1)
    order = np.argsort(apart, kind="stable")
    return group, left[order], right[order]


def tile_open(rows: pa.Table) -> list[tuple[int, int]]:
    """The tile and id of each document that may be linked with one of another group."""
    _, left, right = _possible_links(rows)
    tile, ids = rows.column("tile")[0].as_py(), rows.column("id").to_numpy()
    return [(tile, i) for i in ids[np.union1d(left, right)].tolist()]


def tile_links(rows: pa.Table) -> list[tuple[int, int]]:
    """Links of one tile that join its groups as far as links can.

    Possible links between groups are tried from the closest on. Each one found joins two groups, after which
    nothing between these has to be tried, so there are fewer links than groups.
    """
    group, left, right = _possible_links(rows)
    ids = rows.column("id").to_numpy()
    hashes, links = rows.column("hashes"), []
    while len(left):
        # Pairs that are within a group by now are skipped many at a time.
        for a, b in zip(left[:256].tolist(), right[:256].tolist(), strict=True):
            if group[a] != group[b] and _linked(*(np.frombuffer(hashes[i].as_buffer(), np.uint64) for i in (a, b))):
                links.append((int(ids[a]), int(ids[b])))
                group[group == group[b]] = group[a]
        left, right = left[256:], right[256:]
        between = group[left] != group[right]
        left, right = left[between], right[between]
    return links


def _by_tile(find: Callable[[pa.Table], list[tuple[int, int]]]):
    """Walks sorted rows tile by tile; a tile is held until its last row has come."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest is not None else table
            tile = rest.column("tile").to_numpy()
            cuts = np.flatnonzero(tile[1:] != tile[:-1]) + 1
            if len(cuts):
                yield pairs(rest.slice(0, cuts[-1]), cuts)
                rest = rest.slice(cuts[-1])
        if rest is not None and rest.num_rows:
            yield pairs(rest, np.array([rest.num_rows]))

    def pairs(rows: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
        found, begin = set(), 0
        for end in ends.tolist():
            if end - begin > 1:
                found.update(find(rows.slice(begin, end - begin)))
            begin = end
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found, at = shingles(split_words(batch.column(1), lower=True))
        sets = [found[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "hashes"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = ((np.frombuffer(s.as_buffer(), np.uint64) for s in pair) for pair in zip(batch.column(2), batch.column(3), strict=True))
        keep = pa.array([_linked(*pair) for pair in sets], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(keep)


def _exact(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets of shingles overlap enough."""
    left = sets.select(F.col("id").alias("a"), F.col("hashes").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("hashes").alias("right"))
    # Merge joins at every size: adaptive execution can split them where one document is in very many pairs.
    rows = pairs.hint("merge").join(left, "a").hint("merge").join(right, "b").select("a", "b", "left", "right")
    return materialize(rows.mapInArrow(_verified, "a long, b long"), "links")


def _of_tiles(rows: DataFrame, find: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """What ``find`` returns for every tile, as columns ``a`` and ``b``."""
    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(_by_tile(find), "a long, b long")


def _pairs(rows: DataFrame, find: Callable[[pa.Table], list[tuple[int, int]]], name: str) -> DataFrame:
    """Pairs of documents that ``find`` returns for every tile, smaller id first, each pair once."""
    found = _of_tiles(rows, find)
    return materialize(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), name)


def _blocks(count: str, shingles: str) -> Column:
    """Blocks that so many documents with so many shingles are dealt into; half a tile each."""
    size = F.greatest(2 * F.col(count) / TILE_ROWS, 2 * F.col(shingles) / TILE_SHINGLES)
    return F.greatest(F.ceil(size), F.lit(1)).cast("int")


def _open_tiles(grouped: DataFrame) -> DataFrame:
    """Rows of the tiles whose documents are in several groups, dealt so that all pairs between groups meet.

    The largest group of a tile and all other documents are cut into blocks. Blocks of both kinds
    meet, and blocks of the second kind meet each other. So a tile that is one group but for a
    few documents makes no more rows than it has, whatever its size.
    """
    sizes = grouped.groupBy("tile", "group").agg(F.count("*").alias("rows"), F.sum("n").alias("shingles"))
    totals = sizes.groupBy("tile").agg(
        F.count("*").alias("groups"),
        F.max(F.struct("rows", "group", "shingles")).alias("main"),
        F.sum("rows").alias("rows"),
        F.sum("shingles").alias("shingles"),
    )
    dealt = (
        totals.where("groups > 1")
        .select("tile", "main.*", (F.col("rows") - F.col("main.rows")).alias("others"), (F.col("shingles") - F.col("main.shingles")).alias("other_shingles"))
        .select("tile", F.col("group").alias("main"), _blocks("rows", "shingles").alias("m"), _blocks("others", "other_shingles").alias("r"))
    )

    def tile(kind: str, left: Column, right: Column) -> Column:
        return F.xxhash64("tile", F.lit(kind), left, right)

    own = F.xxhash64("id")
    in_main, in_rest = F.pmod(own, F.col("m")).cast("int"), F.pmod(own, F.col("r")).cast("int")
    mains, rests = F.sequence(F.lit(0), F.col("m") - 1), F.sequence(F.lit(0), F.col("r") - 1)
    of_main = F.transform(rests, lambda r: tile("main", in_main, r))
    of_rest = F.transform(mains, lambda m: tile("main", m, in_rest))
    # A single block of others meets itself beside the first block of the largest group already.
    each_other = F.when(F.col("r") > 1, F.transform(rests, lambda r: tile("rest", F.least(r, in_rest), F.greatest(r, in_rest)))).otherwise(
        F.array().cast("array<bigint>")
    )
    places = F.when(F.col("group") == F.col("main"), of_main).otherwise(F.concat(of_rest, each_other))
    return grouped.join(dealt, "tile").select("id", "group", F.explode(places).alias("tile"))


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", miss: float = MISS) -> DataFrame:
    """Group documents that are linked, directly or through others, by a Jaccard similarity of 0.75 or more.

    One row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct five-word shingles
    of the text in lower case) and ``component_id`` (smallest id of the group, the own
    one without links). ``id_col`` holds whole numbers. A link is missed with a chance of ``miss``
    at most; with 0 none is, but about a quarter of all shingles become keys.

    1. Documents with the same set of shingles become one representative.
    2. Each offers a few keys, and documents of similar size that share a key meet
       in a tile. Frequent shingles are keys only for documents of little else, so
       passages that many documents quote don't bring those together. Tiles with the same
       members are looked at once. A large tile is cut into blocks that have a few documents in common.
    3. In a tile, signatures bound the overlap of two sets from above. Pairs that connect all that
       may be linked are verified on the sorted sets.
    4. Tiles whose documents are still in several groups are looked at again with the sets
       at hand, which finds the links between groups. Both looks return fewer pairs than documents.

    Null and empty texts have no shingles and link with nothing. Rows with a null id
    take the group of an equal text, if there is one, else null. Rows that share an id
    count as one document. Only the two named columns are read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    frequent = frequent_shingles(rows.select("text"), rows.count())
    described = rows.mapInArrow(
        _describe(frequent, miss), "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, bits binary"
    )
    sets = materialize(described.withColumn("row", F.monotonically_increasing_id()), "sets")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row"))
    equal = materialize(
        sets.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(first.alias("first"))
        .select("set_a", "set_b", F.col("first.doc_id").alias("id"), F.col("first.row").alias("row")),
        "equal",
    )
    signed = materialize(
        sets.select("row", F.col("n_shingles").alias("n"), "keys", "bits").join(equal.where("id IS NOT NULL"), "row").select("id", "n", "keys", "bits"),
        "signed",
    )

    low = F.floor(F.log("n") / math.log(BAND))
    high = F.floor(F.log(F.col("n") * 100 / SIMILAR + 1e-6) / math.log(BAND))
    entries = signed.select("id", F.explode("keys").alias("key"), F.sequence(low, high).alias("bands")).select(
        "id", F.explode(F.transform("bands", lambda band: F.xxhash64("key", band))).alias("tile")
    )
    shared = entries.groupBy("tile").agg(F.count("*").alias("rows")).where("rows > 1")
    met = materialize(entries.hint("merge").join(shared, "tile"), "met")
    tiles = (
        met.groupBy("tile", "rows")
        .agg(F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"), F.min("id").alias("low"), F.max("id").alias("high"))
        .groupBy("rows", "members", "low", "high")
        .agg(F.min("tile").alias("tile"))
        .select("tile", "rows", F.ceil(F.col("rows") / TILE_ROWS).cast("int").alias("blocks"))
    )
    placed = materialize(met.drop("rows").join(materialize(tiles, "tiles"), "tile").select("id", "tile", "rows", "blocks"), "placed")

    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pivot = F.pmod(F.xxhash64(F.lit(1), "id"), F.col("rows")) < PIVOTS
    blocks = F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    dealt = placed.select("id", "tile", F.explode(blocks).alias("block")).select("id", F.xxhash64("tile", "block").alias("tile"))
    pairs = _pairs(dealt.join(signed.select("id", "n", "bits"), "id"), tile_pairs, "pairs")

    # Documents that nothing in their tiles may be linked with need no second look, but a tile in blocks wasn't seen whole.
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(placed.where("blocks > 1").select("id")).distinct()
    asked = rows.join(broadcast_checked(named), "doc_id", "left_semi")
    hashes = materialize(asked.mapInArrow(_sets, "id long, hashes binary"), "hashes")
    groups = connected_components(_exact(pairs, hashes))

    labels = signed.select("id", "n").join(named.withColumnRenamed("doc_id", "id"), "id").join(groups, "id", "left")
    grouped = materialize(placed.select("id", "tile").join(labels.select("id", "n", F.coalesce("component", "id").alias("group")), "id"), "grouped")
    unsure = materialize(_open_tiles(grouped).join(signed.select("id", "n", "bits"), "id"), "unsure")
    # Only documents that may be linked with another group take their sets along.
    possible = materialize(_of_tiles(unsure, tile_open).select(F.col("a").alias("tile"), F.col("b").alias("id")), "open")
    more = _pairs(unsure.join(possible, ["tile", "id"]).join(hashes, "id"), tile_links, "more")
    if not more.isEmpty():
        groups = connected_components(more.union(groups.select("id", "component")))

    found = materialize(
        equal.join(groups, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component_id")), "groups"
    )
    return sets.join(found, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
