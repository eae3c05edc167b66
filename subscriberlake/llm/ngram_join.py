"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact.  Two sets that are similar enough must share one of the
few lowest-ranked shingles of each, so documents meet at those shingles.
There an R-tree over count vectors (how many of a document's shingles hash to
each group) finds the documents close enough to be similar: the sum of
coordinate minima bounds the size of an intersection.  What survives is
verified on whole sets, in blocks of bounded size, and only links that join
groups are kept, so a large group of copies never becomes all its pairs.

Shingles are compared by 63-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .graph import connected_components
from .spans import SpanHasher, frequent_cells, inside, ranked, word_blocks, word_bounds
from .support import broadcast_if_small, release_shuffles, stored, texts

GROUPS = 64
# Sets of more shingles than the first number also have a vector of the second length.
FINE = ((4000, 1024), (1000, 256))
# Shingles in one verification block; bounds the memory of a task.
BLOCK_SHINGLES = 4_000_000
PIVOTS = 64
# Documents of one token that are looked at together.
LONGEST_RUN = 20_000


def packed_counts(ranks: np.ndarray) -> bytes:
    """How many of the shingles fall into each group, one byte a count.

    Large sets hold many shingles a group, which blurs the bound, so they add
    a second, finer vector.  Counts are rounded up to multiples of the unit that precedes them.
    """
    packed = b""
    for groups in (GROUPS, fine_groups(len(ranks))):
        if groups:
            counts = np.bincount((ranks >> np.uint64(20)).astype(np.int64) % groups, minlength=groups)
            unit = 1 + int(counts.max()) // 255
            packed += unit.to_bytes(4, "little") + (-(-counts // unit)).astype(np.uint8).tobytes()
    return packed


def fine_groups(size: int) -> int:
    """Length of the finer vector of a set, 0 for none."""
    return next((groups for least, groups in FINE if size > least), 0)


def coarse_counts(packed: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b"".join([p[: GROUPS + 4] for p in packed]), np.uint8).reshape(-1, GROUPS + 4)
    return raw[:, 4:].astype(np.int64) * np.ascontiguousarray(raw[:, :4]).view("<u4")


def fine_counts(packed: list[bytes], groups: int) -> np.ndarray:
    """The finer vectors, summed up to ``groups`` where they are longer."""
    rows = []
    for p in packed:
        unit = int.from_bytes(p[GROUPS + 4 : GROUPS + 8], "little")
        rows.append(np.frombuffer(p, np.uint8, offset=GROUPS + 8).reshape(-1, groups).sum(0, dtype=np.int64) * unit)
    return np.array(rows)


def meeting_groups(packed: list[bytes], counts: np.ndarray, sizes: np.ndarray, percent: int):
    """Pairs of arrays (members, first member of each one's group) that connect all sets which may be similar.

    ``sizes`` must ascend.  Sets are compared by the vectors of the smaller
    one's length, so each range of sizes also takes in the next larger sets within reach.
    """
    start = 0
    for most, groups in ((FINE[-1][0], 0), *((FINE[i - 1][0] if i else None, FINE[i][1]) for i in reversed(range(len(FINE))))):
        stop = len(sizes) if most is None else int(np.searchsorted(sizes, most, side="right"))
        if stop > start:
            reach = int(np.searchsorted(sizes, sizes[stop - 1] * 100 // percent, side="right"))
            own = np.arange(start, reach)
            if len(own) > 1:
                points = fine_counts(packed[start:reach], groups) if groups else counts[start:reach]
                yield own, own[near_groups(points, sizes[start:reach], percent)]
        start = stop


class CountTree:
    """R-tree over count vectors, packed by halving at the widest coordinate; found points are taken out."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, percent: int, leaf: int = 32):
        self.counts, self.sizes, self.percent = counts, sizes, percent
        self.leaves = []
        todo = [np.arange(len(sizes))]
        while todo:
            part = todo.pop()
            if len(part) <= leaf:
                self.leaves.append(part)
                continue
            own = np.column_stack([counts[part], sizes[part]])
            order = np.argsort(own[:, np.argmax(own.max(0) - own.min(0))], kind="stable")
            todo += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        self.high = np.array([counts[x].max(0) for x in self.leaves])
        self.least = np.array([sizes[x].min() for x in self.leaves])

    def take_near(self, point: int) -> np.ndarray:
        """Remaining points whose intersection with ``point`` may be large enough; they leave the tree."""
        size, found = self.sizes[point], []
        bound = np.minimum(self.high, self.counts[point]).sum(1)
        for i in np.flatnonzero(bound * (100 + self.percent) >= self.percent * (self.least + size)):
            leaf = self.leaves[i]
            if len(leaf):
                common = np.minimum(self.counts[leaf], self.counts[point]).sum(1)
                near = common * (100 + self.percent) >= self.percent * (self.sizes[leaf] + size)
                found.append(leaf[near])
                self.leaves[i] = leaf[~near]
        return np.concatenate(found) if found else np.empty(0, np.int64)


def near_groups(counts: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each point, the first point of its group; groups are closed under the count bound."""
    label = np.full(len(sizes), -1)
    tree = CountTree(counts, sizes, percent)
    for seed in range(len(sizes)):
        if label[seed] < 0:
            label[seed], todo = seed, [seed]
            while todo:
                near = tree.take_near(todo.pop())
                near = near[label[near] < 0]
                label[near] = seed
                todo += near.tolist()
    return label


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its group; groups are closed under similarity of at least ``percent`` %."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    first = np.concatenate([[0], np.cumsum(sizes)])
    token, owner = np.unique(np.concatenate(sets), return_inverse=True)[1], np.repeat(np.arange(n), sizes)
    distinct = int(token.max()) + 1
    label, alive = np.full(n, -1), np.ones(n, bool)

    def index():
        own = np.flatnonzero(alive[owner])
        own = own[np.argsort(token[own], kind="stable")]
        return owner[own], np.concatenate([[0], np.cumsum(np.bincount(token[own], minlength=distinct))])

    holders, start = index()
    indexed = left = n
    for seed in range(n):
        if label[seed] >= 0:
            continue
        label[seed], alive[seed], todo = seed, False, [seed]
        left -= 1
        while todo:
            x = todo.pop()
            own = token[first[x] : first[x + 1]]
            at, many = start[own], start[own + 1] - start[own]
            rows = np.repeat(at - np.cumsum(many) + many, many) + np.arange(many.sum())
            common = np.bincount(holders[rows], minlength=n)
            near = np.flatnonzero(alive & (common * (100 + percent) >= percent * (sizes + sizes[x])))
            label[near], alive[near] = seed, False
            left -= len(near)
            todo += near.tolist()
            if left < indexed // 2 and indexed > 64:
                holders, start = index()
                indexed = left
    return label


def shingle_sets(batches, width: int, hot: np.ndarray):
    """(doc_id, sorted distinct ranks of its shingles) of every document with words."""
    hasher = SpanHasher()
    doc, parts = None, []
    for pieces, data in word_blocks(batches, width - 1, lower=True):
        start, end = word_bounds(data)
        sums = hasher.prefix(data)
        own = inside(pieces, width, len(start))
        found = np.zeros(len(start), np.uint64)
        at = np.flatnonzero(own)
        found[at] = ranked(hasher.spans(sums, start[at], end[at + width - 1]), hot) if len(at) else 0
        word = 0
        for doc_id, first, n in pieces:
            if first == 0:
                if parts:
                    yield doc, np.unique(np.concatenate(parts))
                doc, parts = doc_id, []
            if n >= width:
                parts.append(found[word : word + n - width + 1])
            elif first == 0:
                parts.append(ranked(hasher.spans(sums, start[word : word + 1], end[word + n - 1 : word + n]), hot))
            word += n
    if parts:
        yield doc, np.unique(np.concatenate(parts))


def near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text", block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` %; letters A-Z count as lower case.  A text
    with fewer words has one shingle, all its words.  ``component_id`` is the
    smallest id reachable over links.  Texts without words, and NULL ones, have
    no shingles and link with nothing.
    """
    source = texts(docs, id_col, text_col)
    hot = frequent_cells(source, width, lower=True)

    def profile(batches):
        seen, rows = set(), []

        def batch():
            ids, sizes, digests, prefixes, counts = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    pa.array(counts, pa.binary()),
                ],
                ["doc_id", "n", "digest", "prefix", "counts"],
            )

        for doc_id, ranks in shingle_sets(batches, width, hot):
            n = len(ranks)
            digest = hashlib.blake2b(ranks.tobytes(), digest_size=16).digest()
            if digest in seen:  # a copy within this task is linked by its digest alone
                rows.append((doc_id, n, digest, None, None))
            else:
                seen.add(digest)
                rows.append((doc_id, n, digest, ranks[: n + 1 + -percent * n // 100].view(np.int64), packed_counts(ranks)))
            if len(rows) >= 2000:
                yield batch()
                rows = []
        if rows:
            yield batch()

    profiles = stored(source.mapInArrow(profile, "doc_id long, n long, digest binary, prefix array<long>, counts binary"), "shingle-profiles")
    same = stored(_equal_sets(profiles), "equal-sets")
    copies = broadcast_if_small(same.where("compared").select(F.col("a").alias("doc_id"), "digest"))
    distinct = profiles.where("prefix IS NOT NULL").join(copies, ["doc_id", "digest"], "left_anti")
    clusters = stored(connected_components(_candidates(distinct, percent)), "near-clusters")
    release_shuffles(docs.sparkSession)
    links = _verified(source, clusters, distinct, percent, width, hot, block_shingles)
    found = connected_components(same.select("a", "b").union(links))
    return (
        source.select("doc_id")
        .join(profiles.groupBy("doc_id").agg(F.max("n").alias("n")), "doc_id", "left")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    )


def _equal_sets(profiles: DataFrame) -> DataFrame:
    """Links from each document (``a``) to the one (``b``) that stands for all with its set of shingles.

    Only that one is compared with other sets, so copies cost no comparison
    wherever they are stored.  ``compared`` marks those that have a prefix of their own all the same.
    """
    sets = profiles.select("doc_id", "digest", F.col("prefix").isNotNull().alias("compared"))
    first = sets.groupBy("digest").agg(F.min(F.struct(~F.col("compared"), "doc_id")).getField("doc_id").alias("b"))
    return sets.join(first, "digest").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b", "digest", "compared")


def _runs(batches, largest: int = LONGEST_RUN):
    """Rows of one token after another as (batch, starts) with whole runs; a longer run comes in parts."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        token = table["token"].to_numpy()
        if not len(token):
            continue
        start = np.concatenate([[0], np.flatnonzero(np.diff(token)) + 1])
        last = len(token) if len(token) - start[-1] > largest else start[-1]
        if last:
            yield table.slice(0, last), start[start < last]
        held = table.slice(last)
    if held is not None and len(held):
        token = held["token"].to_numpy()
        yield held, np.concatenate([[0], np.flatnonzero(np.diff(token)) + 1])


def _candidates(distinct: DataFrame, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all documents which may be similar."""

    def shared(batches):
        """Groups of documents that meet at a token, named after their members so that equal groups of all tasks are one."""
        before, known = None, set()
        for table, start in _runs(batches):
            token, ids = table["token"].to_numpy(), table["doc_id"].to_numpy()
            many = np.diff(np.append(start, len(token)))
            kept, names = many > 1, token[start]
            kept[0] |= before == token[0]
            for run in np.flatnonzero(kept).tolist():
                if many[run] > LONGEST_RUN or (run == 0 and before == token[0]):
                    continue  # a run that comes in parts keeps its token as its name
                members = ids[start[run] : start[run] + many[run]].tobytes()
                names[run] = int.from_bytes(hashlib.blake2b(members, digest_size=8).digest(), "little") >> 1
                kept[run] = names[run] not in known
                known.add(int(names[run]))
            before = token[-1]
            own = pa.array(np.repeat(kept, many))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, many)), pa.array(ids)], ["token", "doc_id"]).filter(own)

    def near(batches):
        head = None  # the first document of a run that comes in parts
        for table, start in _runs(batches):
            token, ids, sizes = (table[c].to_numpy() for c in ("token", "doc_id", "n"))
            packed = table["counts"].to_pylist()
            counts = coarse_counts(packed)
            stop = np.append(start[1:], len(ids))
            a, b = [], []
            pair = start[stop - start == 2]
            common = np.minimum(counts[pair], counts[pair + 1]).sum(1)
            close = common * (100 + percent) >= percent * (sizes[pair] + sizes[pair + 1])
            small = sizes[pair] <= FINE[-1][0]
            a.append(ids[pair[close & small]])
            b.append(ids[pair[close & small] + 1])
            open_ = np.ones(len(ids), bool)
            open_[pair[~close | small]] = False
            for i, j in zip(start.tolist(), stop.tolist()):
                if j - i > 1 and open_[i]:
                    for own, first in meeting_groups(packed[i:j], counts[i:j], sizes[i:j], percent):
                        a.append(ids[i:j][own])
                        b.append(ids[i:j][first])
                if head and head[0] == token[i]:
                    a.append(ids[i:j])
                    b.append(np.full(j - i, head[1]))
                elif j - i > LONGEST_RUN:
                    head = (token[i], ids[i])
                    a.append(ids[i:j])
                    b.append(np.full(j - i, ids[i]))
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    postings = distinct.select(F.explode("prefix").alias("token"), "doc_id")
    meeting = postings.repartition("token").sortWithinPartitions("token", "doc_id").mapInArrow(shared, "token long, doc_id long")
    # Partitioned for the join first, equal groups fall away before any vector is attached to them.
    meeting = meeting.repartition("doc_id").dropDuplicates(["token", "doc_id"])
    vectors = distinct.select("doc_id", "n", "counts")
    return meeting.join(vectors, "doc_id").repartition("token").sortWithinPartitions("token", "n", "doc_id").mapInArrow(near, "a long, b long")


def _verified(source: DataFrame, clusters: DataFrame, distinct: DataFrame, percent: int, width: int, hot: np.ndarray, block_shingles: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the same documents as all pairs of similar sets do.

    Small clusters share blocks.  A large one is dealt over several blocks that
    all hold a few of its documents, which join the bulk of it; documents left
    outside the bulk are then compared with every block.
    """
    sized = clusters.withColumnRenamed("node", "doc_id").join(distinct.select("doc_id", "n"), "doc_id")
    totals = sized.groupBy("component").agg(F.sum("n").alias("total"), F.count("*").alias("docs"))
    bins = max(1, (totals.where(F.col("total") <= block_shingles).agg(F.sum("total")).first()[0] or 0) * 2 // block_shingles)
    large = totals.where(F.col("total") > block_shingles).withColumn("blocks", F.ceil(F.col("total") / block_shingles))
    large = stored(large, "large-clusters")
    any_large = not large.isEmpty()

    def read_sets(batches):
        ids, sets = [], []
        for doc_id, ranks in shingle_sets(batches, width, hot):
            ids.append(doc_id)
            sets.append(ranks.tobytes())
            if len(ids) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["doc_id", "ranks"])
                ids, sets = [], []
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["doc_id", "ranks"])

    def link(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        label = linked_groups([np.frombuffer(x, np.uint64) for x in table["ranks"].to_pylist()], percent)
        own = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[own], "b": ids[label[own]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    def sets_of(wanted: DataFrame) -> DataFrame:
        wanted = broadcast_if_small(wanted)
        found = source.join(wanted.select("doc_id"), "doc_id", "left_semi").mapInArrow(read_sets, "doc_id long, ranks binary")
        return found.join(wanted, "doc_id")

    small = sets_of(sized.join(large, "component", "left_anti"))
    links = small.groupBy(F.pmod(F.xxhash64("component"), F.lit(bins)).alias("bin")).applyInArrow(link, "a long, b long")
    if not any_large:
        return links
    dealt = stored(sets_of(sized.join(large.drop("total"), "component")), "shingle-sets").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    pivot = F.pmod(F.xxhash64("doc_id", F.lit(1)), "docs") < PIVOTS
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    spread = dealt.withColumn("block", F.explode(F.when(pivot, every).otherwise(F.array("block"))))
    links = stored(links.union(spread.groupBy("component", "block").applyInArrow(link, "a long, b long")), "near-links")
    release_shuffles(links.sparkSession)
    joined = connected_components(links).withColumnsRenamed({"node": "doc_id", "component": "part"})
    parts = dealt.select("doc_id", "component").join(joined, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    bulk = parts.groupBy("component", "part").count().groupBy("component").agg(F.max_by("part", F.struct("count", "part")).alias("bulk"))
    outside = stored(parts.join(bulk, "component").where("part <> bulk").select("doc_id"), "near-outside")
    rest = dealt.join(outside, "doc_id", "left_semi")
    chunks = rest.groupBy("component").agg(F.ceil(F.sum("n") / block_shingles).alias("chunks"))
    moving = rest.join(chunks, "component").withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.lit(2)), "chunks"))
    moving = moving.withColumn("block", F.explode(every))
    still = dealt.join(chunks, "component").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    both = moving.select("component", "block", "chunk", "doc_id", "ranks").unionByName(still.select("component", "block", "chunk", "doc_id", "ranks"))
    return links.union(both.groupBy("component", "block", "chunk").applyInArrow(link, "a long, b long"))
