"""Exact n-gram Jaccard join of documents with signature trees.

Two documents link when the Jaccard similarity of their word shingle sets reaches a threshold.
The join loses no link and never lists the pairs of a group of copies:

1. Documents with equal sets are one *node*, represented by their smallest id. Where ids repeat or
   are missing, a key of the row's own stands for the id until the result is put together.
2. A document with more shingles of its own than a linked one can have is done with. Shingles
   are counted over the whole corpus for that; what remains are mostly copies.
3. A set is cut by hash range into slightly more blocks than a linked pair can have differing
   shingles, so a linked pair always shares a whole block. Nodes that share one form a *family*.
4. Each family is indexed by a signature tree: its nodes hold the OR of their members' token
   bitmaps and their range of set sizes. The tree is joined with itself from the root down; a
   pair of tree nodes is left out when the largest possible overlap is too small, or when all
   its members are connected already. Pairs that remain at the leaves are compared exactly.
5. A family too large for one task is cut into parts. Every part is joined with the first one,
   then whatever is outside the largest component with all parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.llm.components import connected_components
from carril.llm.exchange import exchange, gather, pack, slot_count
from carril.llm.row_keys import rows_with_keys, rows_without_keys, with_row_keys
from carril.llm.text import mix, runs, scan_words, shingle_sets, text_chunks, text_parts
from carril.session import cut_lineage

_LEAF = 16
_FANOUT = 8
FAMILY_SHINGLES = 4_000_000  # shingles that one task compares at once


def near_copies(docs: DataFrame, shingle: int = 3, similarity: tuple[int, int] = (90, 100),
                family_shingles: int = FAMILY_SHINGLES) -> DataFrame:
    """Group documents into components of linked near copies.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``similarity`` is a
    fraction, numerator and denominator. Returns one row per input row: ``doc_id``,
    ``n_shingles`` (size of its set of distinct shingles of lower-cased words) and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself included.

    A text with fewer words than a shingle is one shingle. A NULL or blank text has no shingles
    and links with nothing. Every row counts by its own text, also where rows share an id. Rows with
    a NULL ``doc_id`` join groups too; a group of only such rows has a NULL component.
    """
    found = _grouped(with_row_keys(docs.select("doc_id", "text"), "key", "shared"), shingle, similarity, family_shingles)
    # groups whose smallest key isn't their smallest id: only those with keys in place of ids
    renamed = cut_lineage(found.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("first_id"))
                          .where("not first_id <=> component").withColumn("renamed", F.lit(True)), "renamed_groups")
    return found.join(renamed, "component", "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("id")).when(F.col("renamed"), F.col("first_id")).otherwise(F.col("component")).alias("component_id"))


def _grouped(docs: DataFrame, shingle: int, similarity: tuple[int, int], family_shingles: int) -> DataFrame:
    """Per row its ``id``, ``key``, ``n_shingles`` and ``component``, the smallest key that links lead to."""
    ids, docs = docs.select(F.col("key").alias("doc_id"), "text", F.col("doc_id").cast("long").alias("id")), docs.select(
        F.col("key").alias("doc_id"), "text")
    sets = cut_lineage(ids.mapInArrow(partial(_set_sizes, shingle=shingle),
                                      "doc_id long, id long, n_shingles long, node long"), "shingle_sets")
    nodes = (sets.where("n_shingles > 0").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles")))
    slots = slot_count(docs)
    counts = exchange(docs, partial(_send_shingles, shingle=shingle, slots=slots), "keys binary, docs binary",
                      partial(_match_shingles, slots=slots), "slot int, docs binary, counts binary")
    counts = counts.repartitionById(slots, F.col("slot")).mapInArrow(_sum_counts, "doc_id long, n_shared long")
    part, whole = similarity
    linkable = nodes.join(counts, "doc_id").where(F.col("n_shared") * whole >= F.col("n_shingles") * part)
    docs = cut_lineage(rows_with_keys(docs, "doc_id", cut_lineage(linkable.select("doc_id"), "linkable_ids")), "linkable")
    shared = exchange(docs, partial(_send_blocks, shingle=shingle, similarity=similarity, slots=slots),
                      "keys binary, nodes binary", _match_blocks, "a long, b long")
    families = connected_components(shared)
    members = cut_lineage(families.join(nodes, "node").select(F.col("component").alias("family"), "doc_id", "n_shingles"),
                          "families")
    links = _family_links(docs, members, shingle, similarity, family_shingles)
    groups = connected_components(links).withColumnsRenamed({"node": "doc_id", "component": "component_id"})
    labels = (nodes.join(groups, "doc_id", "left")
              .select("node", F.coalesce("component_id", "doc_id").alias("component_id")))
    return sets.join(labels, "node", "left").select("id", F.col("doc_id").alias("key"), "n_shingles", F.when(
        F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, similarity of 0.9 or more."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_first_copies(docs: DataFrame, shingle: int = 5, similarity: tuple[int, int] = (80, 100),
                      family_shingles: int = FAMILY_SHINGLES) -> DataFrame:
    """One document of each group of near copies, and all that have none; all columns stay.

    The one with the smallest id stays. Where a group has rows without an id or with a repeated one,
    one of these stays instead. Rows that repeat an id with its text count as one document.
    """
    keyed = with_row_keys(docs, "__key", "__shared")
    rows = keyed.select("doc_id", "text", F.col("__key").alias("key"))
    copies = _grouped(rows, shingle, similarity, family_shingles).where("component < key").select(F.col("key").alias("__key"))
    kept = rows_without_keys(keyed, "__key", cut_lineage(copies.distinct(), "copies"))
    once = kept.where("__shared").dropDuplicates(["__key"])
    return kept.where("not __shared").unionByName(once).select(docs.columns)


# --- shingle sets and blocks ---------------------------------------------------------------


def _nodes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per set; 0 for an empty one."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)))))
    return np.where(np.diff(first) > 0, mix(sums[first[1:]] - sums[first[:-1]]), np.uint64(0))


def _set_sizes(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_chunks(batch):
            values, first = shingle_sets(scan_words(texts, fold_case=True), shingle)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column(0), "id": rows.column(2), "n_shingles": np.diff(first), "node": _nodes(values, first).view(np.int64)})


def _send_shingles(batches: Iterator[pa.RecordBatch], shingle: int, slots: int) -> Iterator[pa.RecordBatch]:
    """Every distinct shingle of every document, in a short form; equal codes only keep more documents."""
    for part in text_parts(batches):
        yield _packed_shingles(part, shingle, slots)


def _packed_shingles(part: pa.RecordBatch, shingle: int, slots: int) -> pa.RecordBatch:
    found, docs = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for rows, texts in text_chunks(part):
        values, first = shingle_sets(scan_words(texts, fold_case=True), shingle)
        found.append(values)
        docs.append(np.repeat(rows.column(0).to_numpy(zero_copy_only=False), np.diff(first)))
    values = np.concatenate(found)
    return pack(values << np.uint64(12), slots, keys=(values & np.uint64(0xFFFFFFFF)).astype(np.uint32), docs=np.concatenate(docs))


def _match_shingles(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    """How many of a slot's shingles each document has in common with any other."""
    got = gather(batches, keys=np.uint32, docs=np.int64)
    order = np.sort((got["keys"].astype(np.uint64) << np.uint64(32)) | np.arange(len(got["keys"]), dtype=np.uint64))
    keys, docs = order >> np.uint64(32), got["docs"][(order & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    again = keys[1:] == keys[:-1]
    shared = np.append(again, False)[:len(keys)] | np.append(False, again)[:len(keys)]
    ids, counts = np.unique(docs[shared], return_counts=True)
    yield pack(mix(ids.view(np.uint64)), slots, docs=ids, counts=counts)


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    got = gather(batches, docs=np.int64, counts=np.int64)
    ids, at = np.unique(got["docs"], return_inverse=True)
    yield pa.RecordBatch.from_pydict({"doc_id": ids, "n_shared": np.bincount(at, got["counts"], len(ids)).astype(np.int64)})


def size_classes(similarity: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of set sizes: smallest size, number of blocks, and empty blocks allowed for.

    A linked pair lies in one class or in two neighbouring ones, and is found by the blocks of
    the lower class. With similarity t and the smaller set of size a, the sets differ in at most
    a * (1 - t) / t shingles. One more block than that always holds a block without differences;
    further ones make up for blocks that are empty. Classes whose linked pairs are equal sets
    have no blocks.
    """
    part, whole = similarity
    lows, counts, spare = [], [], []
    low = 1
    while low < 1 << 31:
        high = low * whole // part
        differing = high * (whole - part) // part
        count = allowed = 0
        if differing:
            for _ in range(4):
                count = differing + 1 + allowed
                empty = count * np.exp(-low / count)
                allowed = int(empty + 4 * np.sqrt(empty)) + 1
            count = differing + 1 + allowed
        lows.append(low)
        counts.append(count)
        spare.append(allowed)
        low = high + 1
    return np.array(lows), np.array(counts), np.array(spare)


def block_keys(values: np.ndarray, first: np.ndarray, similarity: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each block of every set, and the set's index."""
    lows, counts, spare = size_classes(similarity)
    sizes = np.diff(first)
    own = np.searchsorted(lows, sizes, "right") - 1
    keys, owners = [], []
    for scheme in (own, own - 1):
        chosen = np.flatnonzero((scheme >= 0) & (counts[scheme] > 0) & (sizes > 0))
        if not len(chosen):
            continue
        lengths = sizes[chosen]
        at = np.repeat(first[chosen] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        index = np.repeat(np.arange(len(chosen)), lengths)
        blocks = counts[scheme[chosen]].astype(np.uint64)
        block = ((values[at] >> np.uint64(20)) * blocks[index]) >> np.uint64(32)
        begins = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (index[1:] != index[:-1])))
        tags = mix((scheme[chosen][index[begins]].astype(np.uint64) << np.uint64(40)) + block[begins] + np.uint64(1))
        keys.append(mix(np.add.reduceat(mix(values[at] + np.uint64(1)), begins) ^ tags))
        owners.append(chosen[index[begins]])
        empty = blocks.astype(np.int64) - np.bincount(index[begins], minlength=len(chosen))
        for k in np.flatnonzero(empty > spare[scheme[chosen]]):  # rare: its empty blocks count too
            missing = np.setdiff1d(np.arange(blocks[k]), block[begins][index[begins] == k]).astype(np.uint64)
            keys.append(mix((np.uint64(scheme[chosen[k]]) << np.uint64(40)) + missing + np.uint64(1)))
            owners.append(np.full(len(missing), chosen[k]))
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.empty(0, np.uint64), np.empty(0, np.int64))


def _send_blocks(batches: Iterator[pa.RecordBatch], shingle: int, similarity: tuple[int, int],
                 slots: int) -> Iterator[pa.RecordBatch]:
    """Each part's distinct block keys with the set that has them.

    A block that several sets of a part share is sent for the first of them; the others are
    linked to it by a key of their own, so that a block of thousands of copies stays small.
    """
    for part in text_parts(batches):
        yield _packed_blocks(part, shingle, similarity, slots)


def _packed_blocks(part: pa.RecordBatch, shingle: int, similarity: tuple[int, int], slots: int) -> pa.RecordBatch:
    keys, nodes = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for _, texts in text_chunks(part):
        values, first = shingle_sets(scan_words(texts, fold_case=True), shingle)
        found, owners = block_keys(values, first, similarity)
        keys.append(found)
        nodes.append(_nodes(values, first)[owners])
    key, node = np.concatenate(keys), np.concatenate(nodes)
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    leads = np.append(True, key[1:] != key[:-1])[:len(key)]
    lead = node[np.flatnonzero(leads)][np.cumsum(leads) - 1] if len(key) else node
    follows = np.unique(np.stack((lead[~leads], node[~leads])), axis=1)
    follows = follows[:, follows[0] != follows[1]]
    pair = mix(follows[0] ^ mix(follows[1]))
    keys = np.concatenate((key[leads], pair, pair))
    return pack(keys, slots, keys=keys, nodes=np.concatenate((node[leads], follows[0], follows[1])))


def _match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every set to the smallest one that shares a block with it."""
    got = gather(batches, keys=np.uint64, nodes=np.int64)
    order = np.lexsort((got["nodes"], got["keys"]))
    keys, nodes = got["keys"][order], got["nodes"][order]
    leads = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    lead = nodes[np.flatnonzero(leads)][np.cumsum(leads) - 1] if len(keys) else nodes
    other = lead != nodes
    pairs = np.unique(np.stack((lead[other], nodes[other])), axis=1)
    yield pa.RecordBatch.from_pydict({"a": pairs[0], "b": pairs[1]})


# --- signature trees -----------------------------------------------------------------------


def _family_links(docs: DataFrame, members: DataFrame, shingle: int, similarity: tuple[int, int],
                  limit: int) -> DataFrame:
    """Links that connect every component of every family."""
    sizes = members.groupBy("family").agg((F.sum("n_shingles") / limit).cast("int").alias("more"))
    parts = members.join(sizes, "family").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("more") + 1))
    cells = parts.select("doc_id", F.explode(F.when((F.col("part") == 0) & (F.col("more") > 0), F.sequence(F.lit(1).cast("long"), F.col("more").cast("long")))
                                             .otherwise(F.array("part"))).alias("cell"), "family", F.lit(True).alias("new"))
    links = cut_lineage(_cell_links(docs, cells, shingle, similarity), "links")
    large = parts.where("more > 0")
    if large.isEmpty():
        return links
    groups = connected_components(links).withColumnsRenamed({"node": "doc_id", "component": "group"})
    large = large.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    core = (large.groupBy("family", "group").count().groupBy("family")
            .agg(F.max_by("group", F.struct("count", "group")).alias("core")))
    rest = large.join(core, "family").withColumn("new", F.col("group") != F.col("core"))
    blocks = rest.where("new").groupBy("family").agg((F.sum("n_shingles") / limit + 1).cast("long").alias("blocks"))
    rest = rest.join(blocks, "family")
    block = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks"))
    # cell (block of outsiders, part): the outsiders of the block against all members of the part
    outside = rest.where("new").select("doc_id", "family", "new", block.alias("block"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("more").cast("long"))).alias("part"), "more")
    inside = rest.select("doc_id", "family", F.lit(False).alias("new"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "part", "more")
    cells = outside.union(inside.select(outside.columns)).select(
        "doc_id", (F.col("block") * (F.col("more") + 1) + F.col("part")).alias("cell"), "family", "new")
    return links.union(_cell_links(docs, cells, shingle, similarity))


def _cell_links(docs: DataFrame, cells: DataFrame, shingle: int, similarity: tuple[int, int]) -> DataFrame:
    """Links found inside each cell of a family.

    The cells can hold any share of the documents, so they are never broadcast.
    """
    rows = (docs.join(cells.hint("merge"), "doc_id").withColumn("cell", F.xxhash64("family", "cell"))
            .select("cell", "doc_id", "new", "text"))
    return (rows.repartition("cell").sortWithinPartitions("cell", "doc_id")
            .mapInArrow(partial(_join_cells, shingle=shingle, similarity=similarity), "a long, b long"))


def _join_cells(batches: Iterator[pa.RecordBatch], shingle: int, similarity: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    for _, rows in runs(batches, "cell"):
        ids, sets = [], []
        for batch in rows.to_batches():
            for chunk, texts in text_chunks(batch):
                values, first = shingle_sets(scan_words(texts, fold_case=True), shingle)
                ids.append(chunk.column(1).to_numpy(zero_copy_only=False))
                sets += [values[a:b].copy() for a, b in zip(first[:-1], first[1:], strict=True)]
        ids = np.concatenate(ids)
        kept = np.append(True, ids[1:] != ids[:-1])  # a document may be there on both sides, or be listed twice
        links = SignatureTree([s for s, k in zip(sets, kept, strict=True) if k], similarity).spanning_links()
        ids = ids[kept]
        yield pa.RecordBatch.from_pydict({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})


class _Node:
    """A tree node: members, children, OR of the bitmaps, size range, most shingles beyond bits."""

    __slots__ = ("members", "children", "bits", "low", "high", "hidden", "united")

    def __init__(self, members, children, bits, low, high, hidden):
        self.members, self.children, self.bits = members, children, bits
        self.low, self.high, self.hidden, self.united = low, high, hidden, len(members) == 1


class SignatureTree:
    """A tree over shingle sets that finds which of them are connected by links.

    Sets are sorted value arrays. A bitmap has a bit for each value's hash; ``hidden`` is by how
    much a set outnumbers its bits, so that common bits plus ``hidden`` bound the overlap.
    """

    def __init__(self, sets: list[np.ndarray], similarity: tuple[int, int]):
        self.sets, (self.part, self.whole) = sets, similarity
        self.parents = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []
        self.sizes = np.array([len(s) for s in sets])
        width = max(64, 1 << int(4 * max(self.sizes.max(initial=1), 1)).bit_length())
        width = min(width, 1 << 15)
        self.bits = np.zeros((len(sets), width // 64), np.uint64)
        for row, values in zip(self.bits, sets, strict=True):
            flags = np.zeros(width, np.uint8)
            flags[(values % np.uint64(width)).astype(np.int64)] = 1
            row[:] = np.packbits(flags).view(np.uint64)
        self.hidden = self.sizes - np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        order = np.lexsort((self.sizes, [s[0] if len(s) else 0 for s in sets]))
        nodes = [self._node(order[k:k + _LEAF], None) for k in range(0, len(order), _LEAF)]
        while len(nodes) > 1:
            nodes = [self._node(np.concatenate([n.members for n in group]), group)
                     for group in (nodes[k:k + _FANOUT] for k in range(0, len(nodes), _FANOUT))]
        self.root = nodes[0] if nodes else None

    def _node(self, members: np.ndarray, children: list[_Node] | None) -> _Node:
        bits = np.bitwise_or.reduce([n.bits for n in children] if children else self.bits[members], axis=0)
        sizes = self.sizes[members]
        return _Node(members, children, bits, sizes.min(), sizes.max(), self.hidden[members].max())

    def spanning_links(self) -> np.ndarray:
        """Links that connect all linked sets, at most one fewer than there are sets."""
        if self.root is not None:
            self._join(self.root, self.root)
        return np.array(self.links, np.int64).reshape(-1, 2)

    def _find(self, member: int) -> int:
        while self.parents[member] != member:
            self.parents[member] = self.parents[self.parents[member]]
            member = self.parents[member]
        return member

    def _is_united(self, node: _Node) -> bool:
        """Whether all members are connected already; that never changes back."""
        if not node.united:
            if node.children:
                node.united = all(map(self._is_united, node.children)) and len({self._find(n.members[0]) for n in node.children}) == 1
            else:
                node.united = len({self._find(m) for m in node.members}) == 1
        return node.united

    def _needed(self, sizes):
        """Smallest overlap of two linked sets with that many shingles together."""
        return -(-sizes * self.part // (self.part + self.whole))

    def _join(self, x: _Node, y: _Node) -> None:
        if self._is_united(x) and (x is y or self._is_united(y) and self._find(x.members[0]) == self._find(y.members[0])):
            return
        if x is not y:
            if x.high * self.whole < y.low * self.part or y.high * self.whole < x.low * self.part:
                return
            common = int(np.bitwise_count(x.bits & y.bits).sum())
            if min(common + min(x.hidden, y.hidden), x.high, y.high) < self._needed(x.low + y.low):
                return
        if not x.children and not y.children:
            self._join_leaves(x, y)
        elif x is y:
            for child in x.children:
                self._join(child, child)
            for k, child in enumerate(x.children):
                for other in x.children[k + 1:]:
                    self._join(child, other)
        elif x.children and (not y.children or len(x.members) >= len(y.members)):
            for child in x.children:
                self._join(child, y)
        else:
            for child in y.children:
                self._join(x, child)

    def _join_leaves(self, x: _Node, y: _Node) -> None:
        a, b = x.members, y.members
        common = np.bitwise_count(self.bits[a][:, None] & self.bits[b][None]).sum(2, dtype=np.int64)
        most = common + np.minimum(self.hidden[a][:, None], self.hidden[b][None])
        most = np.minimum(most, np.minimum(self.sizes[a][:, None], self.sizes[b][None]))
        possible = most >= self._needed(self.sizes[a][:, None] + self.sizes[b][None])
        if x is y:
            possible = np.triu(possible, 1)
        rows, columns = np.nonzero(possible)
        for k in np.argsort(-most[rows, columns], kind="stable"):
            left, right = a[rows[k]], b[columns[k]]
            roots = self._find(left), self._find(right)
            if roots[0] != roots[1] and self._linked(left, right):
                self.parents[max(roots)] = min(roots)
                self.links.append((left, right))

    def _linked(self, left: int, right: int) -> bool:
        small, large = sorted((self.sets[left], self.sets[right]), key=len)
        if not len(small):
            return False
        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
        both = int((large[at] == small).sum())
        return self.whole * both >= self.part * (len(small) + len(large) - both)
