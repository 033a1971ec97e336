"""Candidates for similar sets by circulant MinHash, and their exact comparison.

Two fixed permutations replace hundreds of hash functions: the first scatters
a set over a circle, the second gives each place a rank, and shifting it by
one place gives the next coordinate of the signature.  In memory, all
coordinates of an element are one run of neighbouring ranks.

Large sets need no ranks: where a set has many elements all around the circle,
those that follow a fixed place are a random choice too, and another one follows
each of the other places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.components import connected_components, union_find
from searchlens.llm.storage import stored
from searchlens.llm.words import distinct, mix

# Places on the circle.  Fewer are faster, as ranks stay in the processor's cache, but must be many times the elements of a set.
CIRCLE = 1 << 20
# Content of sets compared with each other at once; larger clusters are compared block by block.
BLOCK_BYTES = 1 << 22
# Content of small clusters that share a task, on average.
TASK_BYTES = 1 << 23
# Coordinates looked up at once; more leave the processor's cache.
LOOKUPS = 1 << 18
# Elements of sets gathered before their signatures are made.
GATHERED = 1 << 16
# Rows of a batch whose signatures are held at once.
SLICE_ROWS = 2048
# Last bits of a band hash that tell the size of the set, and steps in which a size doubles.
SIZE_BITS, SIZE_STEPS = 10, 32
# Bytes of a band hash, besides its range, and of a set's short name that go through the shuffle.
HASH_BYTES, NAME_BYTES = 6, 5
# Bands and rows that cut large clusters once more: two sets that share 80 % are in no common band with a chance of 1 in 8,000.
FINE_BANDS, FINE_ROWS = 80, 10


class CirculantMinHash:
    """Band hashes of sets; sets with equal values in all ``rows`` coordinates of a band share its hash."""

    def __init__(self, bands: int, rows: int, circle: int = CIRCLE):
        self.bands, self.rows, self.last = bands, rows, np.uint64(circle - 1)
        random = np.random.default_rng(7)
        self.scatter = random.permutation(circle).astype(np.int32)
        ranks = random.permutation(circle).astype(np.uint16 if circle <= 1 << 16 else np.uint32)
        self.ranks = np.lib.stride_tricks.sliding_window_view(np.concatenate((ranks, ranks[:bands * rows])), bands * rows)
        self.salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        self.run_salt = mix(np.arange(bands + 1, 2 * bands + 1, dtype=np.uint64))
        self.circle = circle

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """A row of all coordinates for each set of 64-bit hashes; sets must not be empty and may repeat elements."""
        return self._least_ranks([self.scatter[elements & self.last] for elements in sets])

    def _least_ranks(self, sets: list[np.ndarray]) -> np.ndarray:
        least = np.empty((len(sets), self.ranks.shape[1]), self.ranks.dtype)
        step = LOOKUPS // least.shape[1]
        for out, places in zip(least, sets):
            np.minimum.reduce(self.ranks[places[:step]], axis=0, out=out)
            for low in range(step, len(places), step):
                np.minimum(out, self.ranks[places[low:low + step]].min(axis=0), out=out)
        return least

    def band_hashes(self, signatures: np.ndarray) -> np.ndarray:
        """A row of band hashes for each signature."""
        total = np.tile(self.salt, (len(signatures), 1))
        columns = signatures.reshape(len(signatures), self.bands, self.rows)
        for k in range(self.rows):
            total = mix(total ^ columns[:, :, k])
        return total

    def _places(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The number of its set times the circle, plus its place, for each place that a set takes, in order; and where each set begins."""
        kind = np.uint32 if len(sets) * self.circle <= 1 << 32 else np.uint64
        start = (np.arange(len(sets)) * self.circle).astype(kind)
        taken = np.repeat(start, [len(s) for s in sets])
        taken += self.scatter[(np.concatenate(sets) & self.last).view(np.int64)].astype(kind)
        taken = distinct(taken)
        return taken, np.append(np.searchsorted(taken, start), len(taken))

    def _run_hashes(self, taken: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """A row of band hashes for each chosen set, from the ``rows`` places it takes next after one fixed place a band."""
        fixed = np.arange(self.bands) * self.circle // self.bands
        begin, size = first[chosen, None], (first[chosen + 1] - first[chosen])[:, None]
        at = np.searchsorted(taken, (chosen[:, None] * self.circle + fixed).astype(taken.dtype)) - begin
        total = np.tile(self.run_salt, (len(chosen), 1))
        for k in range(self.rows):
            total = mix(total ^ (taken[begin + (at + k) % size] & taken.dtype.type(self.circle - 1)))
        return total

    def buckets(self, sets: list[np.ndarray], percent: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of sets, and a row of band hashes of so many bits for each, the last of which are the logarithm of the set's size.

        Sets with as many elements as there are coordinates are large.  Those
        that a smaller set can share ``percent`` % with have rows of both kinds.
        """
        taken, first = self._places(sets)
        size, limit = np.diff(first), self.ranks.shape[1]
        # two elements can take one place, so sizes are a little uncertain
        small, large = np.flatnonzero(size * percent <= 105 * limit), np.flatnonzero(size >= limit)
        place = (taken & taken.dtype.type(self.circle - 1)).astype(np.int64)
        signatures = self._least_ranks([place[a:b] for a, b in zip(first[small].tolist(), first[small + 1].tolist())])
        hashes = np.concatenate((self.band_hashes(signatures), self._run_hashes(taken, first, large)))
        number = np.concatenate((small, large))
        steps = (SIZE_STEPS * np.log2(size[number])).astype(np.uint64)
        return number, (hashes >> np.uint64(64 + SIZE_BITS - bits) << np.uint64(SIZE_BITS) | steps[:, None]).view(np.int64)


def short_name(node: np.ndarray) -> np.ndarray:
    """The part of a set's 64-bit hash that names it among candidates; sets that share one only become candidates too."""
    return node & ((1 << 8 * NAME_BYTES) - 1)


def with_clusters(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """cluster, node and content of the sets whose short names have a component in ``clusters``."""
    return (sets.withColumn("name", F.col("node").bitwiseAND((1 << 8 * NAME_BYTES) - 1))
            .join(clusters.withColumnRenamed("node", "name"), "name").select(F.col("component").alias("cluster"), "node", "content"))


def _cut(values: np.ndarray, size: int) -> bytes:
    """The last ``size`` bytes of each number."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _uncut(data: np.ndarray, size: int) -> np.ndarray:
    whole = np.zeros((len(data) // size, 8), np.uint8)
    whole[:, :size] = data.reshape(-1, size)
    return whole.view("<i8").ravel()


def _stars(bucket: np.ndarray, node: np.ndarray, apart: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by bucket; return buckets, nodes and the smallest node of each one's group.

    A group has one band hash, and no two neighbouring sizes in it are more than ``apart`` steps apart.
    """
    order = np.argsort(bucket)
    bucket, node = bucket[order], node[order]
    new = (bucket[1:] >> SIZE_BITS != bucket[:-1] >> SIZE_BITS) | (bucket[1:] - bucket[:-1] > apart)
    first = np.flatnonzero(np.concatenate(([True], new)))
    return bucket, node, np.repeat(np.minimum.reduceat(node, first), np.diff(np.append(first, len(bucket))))


def candidate_links(sets: DataFrame, find: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]],
                    bands: int, rows: int, percent: int, circle: int = CIRCLE) -> DataFrame:
    """Links (a, b) that join all sets that share a band hash and may share ``percent`` % of their union, by short names.

    ``find`` yields a number and the elements for each set in a batch of
    ``sets``.  Sets of a batch that share a hash and a size are linked there, and one of
    them stands for all in the shuffle, so no bucket grows with its copies.
    Band hashes travel as arrays, one for each batch and range of hashes.

    Most chance meetings are of sets whose sizes alone rule out a link.  Two
    similar sets have similar sizes, so a bucket is cut wherever its sizes leave a gap.
    """
    apart = int(np.ceil(SIZE_STEPS * np.log2(100 / max(percent, 1)))) + 1
    # the first bits of a hash tell its range, so all sizes of one band hash are in one
    range_bits = min(14, 2 + int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length())
    ranges, bits = 1 << range_bits, range_bits + 8 * HASH_BYTES
    edges = np.arange(1, ranges) << 8 * HASH_BYTES

    def row(part, bucket, a, b):
        return part, _cut(bucket, HASH_BYTES), _cut(a, NAME_BYTES), _cut(b, NAME_BYTES)

    def bucket(batches):
        hasher, none = CirculantMinHash(bands, rows, circle), np.zeros(0, np.int64)
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, len(b), SLICE_ROWS)):
            seen, gathered, size, nodes, buckets = set(), {}, 0, [], []

            def finish():
                number, hashes = hasher.buckets(list(gathered.values()), percent, bits)
                nodes.append(np.fromiter(gathered, np.int64)[number])
                buckets.append(hashes)
                gathered.clear()

            for node, elements in find(batch):
                if node not in seen:
                    seen.add(node)
                    gathered[node] = elements
                    size += len(elements)
                if size > GATHERED:
                    finish()
                    size = 0
            if gathered:
                finish()
            if not buckets:
                continue
            hashes, node, least = _stars(np.concatenate(buckets).ravel(), np.repeat(short_name(np.concatenate(nodes)), bands))
            inner, rows_out = node != least, []
            if inner.any():
                a, b = union_find(node[inner], least[inner])
                rows_out.append(row(int(a[0]) % ranges, none, a, b))
            first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
            hashes, least = hashes[first], least[first]
            cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
            for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
                if high > low:
                    rows_out.append(row(part, hashes[low:high], least[low:high], none))
            yield pa.record_batch([pa.array(column) for column in zip(*rows_out)], names=["part", "bucket", "a", "b"])

    def join(batches):
        hashes, nodes, a, b = ([np.zeros(0, np.int64)] for _ in range(4))
        for batch in batches:
            for part, bucket, x, y in zip(batch.column(0).to_pylist(), *(batch.column(k) for k in (1, 2, 3))):
                bucket, x, y = (_uncut(np.frombuffer(v.as_buffer(), np.uint8), size)
                                for v, size in ((bucket, HASH_BYTES), (x, NAME_BYTES), (y, NAME_BYTES)))
                for to, values in ((hashes, bucket | part << 8 * HASH_BYTES), (nodes, x)) if len(bucket) else ((a, x), (b, y)):
                    to.append(values)
        hashes, nodes = np.concatenate(hashes), np.concatenate(nodes)
        if len(hashes):
            _, node, least = _stars(hashes, nodes, apart)
            a.append(node[node != least])
            b.append(least[node != least])
        x, y = union_find(np.concatenate(a), np.concatenate(b))
        yield pa.record_batch([pa.array(x), pa.array(y)], names=["a", "b"])

    return (sets.mapInArrow(bucket, "part long, bucket binary, a binary, b binary").repartition("part")
            .mapInArrow(join, "a long, b long"))


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one of its component, where sets are linked if they share ``percent`` % of their union.

    A set looks for others by its rarest elements alone: a similar one has
    most of them.  Full sets decide.  Sets linked to one that has looked
    needn't look themselves, so many copies cost one search, unless a set
    searched from another component is near enough that they could have a link
    to that component: two sets at most 20 % apart from a third are at most
    40 % apart.
    """
    n, wide = len(sets), 2 * percent - 100
    size = np.array([len(s) for s in sets])
    if n == 2:
        both = int(size.sum()) - len(distinct(np.concatenate(sets)))
        return np.array([0, 0 if 100 * both >= percent * (size.sum() - both) else 1])
    coded = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    rank = np.empty(int(coded.max()) + 1, np.int64)
    rank[np.argsort(np.bincount(coded), kind="stable")] = np.arange(len(rank))
    element, owner = rank[coded], np.repeat(np.arange(n), size)
    holders = np.sort(element << 32 | owner)
    place = np.searchsorted(holders, np.arange(len(rank) + 1) << 32)
    holders = (holders & 0xFFFFFFFF).astype(np.int32)
    element = np.sort(owner << 32 | element) & 0xFFFFFFFF  # of each set, from rare to frequent
    at = np.append(0, np.cumsum(size))
    top, own = list(range(n)), np.zeros(len(rank), bool)

    def root(x: int) -> int:
        while top[x] != x:
            top[x] = x = top[top[x]]
        return x

    def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())

    def sharing(x: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The other sets that share at least ``limit`` % with one, and which of them are similar to it."""
        mine = element[at[x]:at[x + 1]]
        lacking = (100 - limit) * len(mine) // 100
        least = min(1 + len(mine) // 20, len(mine) - lacking)
        rare = mine[:lacking + least]
        found = np.flatnonzero(np.bincount(holders[ranges(place[rare], place[rare + 1] - place[rare])], minlength=n) >= least)
        found = found[found != x]
        if not len(found):
            return found, found > 0
        own[mine] = True
        both = np.add.reduceat(own[element[ranges(at[found], size[found])]], np.cumsum(size[found]) - size[found], dtype=np.int64)
        own[mine] = False
        union = len(mine) + size[found] - both
        enough = 100 * both >= limit * union
        return found[enough], (100 * both >= percent * union)[enough]

    def search(x: int) -> np.ndarray:
        """Link a set to all similar ones; return those that are only near, if others won't look themselves."""
        found, _ = sharing(x, percent)
        for y in found.tolist():
            a, b = root(x), root(y)
            top[max(a, b)] = min(a, b)
        if wide <= 0 or not waits[found].any():
            return found[:0]
        waits[found] = False
        found, linked = sharing(x, wide)
        return found[~linked]

    waits, searched = np.ones(n, bool), np.zeros(n, bool)
    # a set near each one, and whether sets of several components were near it
    beside, between = np.full(n, -1), np.zeros(n, bool)
    while waits.any():
        for x in range(n):
            if waits[x]:
                waits[x], searched[x] = False, True
                near = search(x)
                near = near[~searched[near] & ~between[near]]
                fresh = beside[near] < 0
                beside[near[fresh]] = x
                for y in near[~fresh].tolist():
                    between[y] = root(int(beside[y])) != root(x)
        waits = ~searched & (between | np.array([b >= 0 and root(b) != root(y) for y, b in enumerate(beside.tolist())]))
    return np.array([root(x) for x in range(n)])


def _cluster_bytes(sets: DataFrame) -> DataFrame:
    return stored(sets.groupBy("cluster").agg(F.sum(F.octet_length("content").cast("long")).alias("bytes")), "cluster-sizes")


def _cut_large_clusters(sets: DataFrame, sizes: DataFrame, percent: int,
                        elements_of: Callable[[bytes | str], np.ndarray]) -> tuple[DataFrame, DataFrame]:
    """Sets and cluster sizes, after clusters that chance meetings have made larger than a block are cut by finer bands."""
    large = F.col("bytes") > BLOCK_BYTES
    if percent < 80 or sizes.where(large).isEmpty():
        return sets, sizes
    few = F.broadcast(sizes.where(large))  # at most one for each block of content
    chained = sets.join(few, "cluster", "left_semi")

    def find(batch):
        for node, content in zip(batch.column(1).to_pylist(), batch.column(2)):
            yield node, elements_of(content.as_py())

    parts = connected_components(candidate_links(chained, find, FINE_BANDS, FINE_ROWS, percent))
    parts = parts.union(parts.select("component", "component").distinct())
    cut = stored(with_clusters(chained, parts), "sets")
    return sets.join(few, "cluster", "left_anti").union(cut), sizes.where(~large).union(_cluster_bytes(cut))


def confirmed_links(sets: DataFrame, percent: int, elements_of: Callable[[bytes | str], np.ndarray]) -> DataFrame:
    """Links (a, b) that join the similar sets of each cluster.

    ``sets`` has cluster, node and content (binary or text), from which ``elements_of``
    makes a set as an array of distinct 64-bit hashes.  Clusters larger than a
    block are first cut by finer bands.  Those that stay large are cut into
    blocks and each task searches two blocks; small clusters share tasks.  No
    link within a cluster, or a part that finer bands make, is missed.
    """
    sets = stored(sets, "sets")
    sets, sizes = _cut_large_clusters(sets, _cluster_bytes(sets), percent, elements_of)
    blocks = F.coalesce(F.ceil(F.col("bytes") / BLOCK_BYTES), F.lit(1))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    tasks = F.lit(total // TASK_BYTES + 1)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    large = F.broadcast(sizes.where(F.col("bytes") > BLOCK_BYTES))
    dealt = (sets.join(large, "cluster", "left").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), tasks)).otherwise(
                 F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")))))

    def compare(table: pa.Table) -> pa.Table:
        clusters: dict[int, dict[int, np.ndarray]] = {}
        for cluster, node, content in zip(table["cluster"].to_pylist(), table["node"].to_pylist(), table["content"]):
            clusters.setdefault(cluster, {})[node] = elements_of(content.as_py())
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for members in clusters.values():
            if len(members) > 1:
                node = np.fromiter(members, np.int64)
                first = similar_groups(list(members.values()), percent)
                linked = first != np.arange(len(node))
                a.append(node[linked])
                b.append(node[first[linked]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return dealt.select("task", "cluster", "node", "content").groupBy("task").applyInArrow(compare, "a long, b long")
