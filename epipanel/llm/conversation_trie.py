"""The prefix trie of conversations, built with adaptive radix trees.

Every turn gets an id of ``TURN_BYTES`` bytes, a digest of its role and text, so a
conversation is a byte string: its turn ids in a row.  Conversations are sorted by these
strings over the whole cluster, and each piece of the sorted order goes into a radix tree
of its own.  Its nodes change their layout as they grow, and a chain of bytes without a
branch is one edge.  Only depths that are whole turns become nodes of the trie.

Neighbouring pieces share nodes: those on the way to a piece's first and last
conversation.  Such *open* nodes are few, one chain of turns for each end of a piece.  A
piece reports what it holds of them, and the reports are added up by Spark.  All other
nodes are complete within their piece.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.common import checkpointed, ship_package

TURN_BYTES = 16
#: A piece of the sorted conversations ends after so many of them, or so many bytes of turn ids.
PIECE_ROWS = 50_000
PIECE_BYTES = 32 << 20


class Sorted:
    """Up to 16 branches: their first bytes in order, beside the nodes."""

    __slots__ = ("first", "nodes")
    room = 16

    def __init__(self):
        self.first, self.nodes = bytearray(), []

    def get(self, byte: int):
        at = self.first.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node) -> None:
        at = bisect_left(self.first, byte)
        if at < len(self.first) and self.first[at] == byte:
            self.nodes[at] = node
        else:
            self.first.insert(at, byte)
            self.nodes.insert(at, node)

    def __len__(self) -> int:
        return len(self.nodes)

    def items(self) -> Iterator[tuple]:
        return zip(self.first, self.nodes)


class Indexed:
    """Up to 48 branches: a place for every byte, and the nodes as they came."""

    __slots__ = ("place", "nodes")
    room = 48

    def __init__(self):
        self.place, self.nodes = bytearray(256), []

    def get(self, byte: int):
        at = self.place[byte]
        return self.nodes[at - 1] if at else None

    def put(self, byte: int, node) -> None:
        if self.place[byte]:
            self.nodes[self.place[byte] - 1] = node
        else:
            self.nodes.append(node)
            self.place[byte] = len(self.nodes)

    def __len__(self) -> int:
        return len(self.nodes)

    def items(self) -> Iterator[tuple]:
        return ((byte, self.nodes[at - 1]) for byte, at in enumerate(self.place) if at)


class Direct:
    """Any number of branches: a node for every byte."""

    __slots__ = ("nodes",)
    room = 256

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte: int):
        return self.nodes[byte]

    def put(self, byte: int, node) -> None:
        self.nodes[byte] = node

    def __len__(self) -> int:
        return sum(node is not None for node in self.nodes)

    def items(self) -> Iterator[tuple]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)


LARGER = {Sorted: Indexed, Indexed: Direct}


class Node:
    """The bytes that lead here from the node above, the branches, and the value of the key that ends here."""

    __slots__ = ("edge", "branches", "value")

    def __init__(self, edge: bytes, value=None):
        self.edge, self.branches, self.value = edge, None, value

    def child(self, byte: int) -> Node | None:
        return self.branches.get(byte) if self.branches else None

    def attach(self, node: Node) -> None:
        branches = self.branches = self.branches or Sorted()
        if len(branches) == branches.room and branches.get(node.edge[0]) is None:
            self.branches = LARGER[type(branches)]()
            for byte, child in branches.items():
                self.branches.put(byte, child)
        self.branches.put(node.edge[0], node)

    def children(self) -> list[Node]:
        return [node for _, node in self.branches.items()] if self.branches else []


def equal_bytes(left: bytes, right: bytes) -> int:
    """How many bytes two strings have in common from the start."""
    size = min(len(left), len(right))
    differ = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (differ.bit_length() + 7) // 8


class RadixTree:
    """Values by byte string; one string may be the start of another."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.child(key[at])
            if child is None:
                node.attach(Node(key[at:], value))
                return
            same = len(child.edge) if key.startswith(child.edge, at) else equal_bytes(child.edge, key[at : at + len(child.edge)])
            if same < len(child.edge):
                middle = Node(child.edge[:same])
                child.edge = child.edge[same:]
                middle.attach(child)
                node.attach(middle)
                child = middle
            node, at = child, at + same
        node.value = value


class Below:
    """What is known of a part of the tree when its nodes are visited from the leaves up."""

    __slots__ = ("convs", "least", "leaves", "saved", "tops", "low", "high")

    def __init__(self, parts: list[Below], entry: int | None, ids: list[int]):
        self.convs = len(ids) + sum(part.convs for part in parts)
        self.least = min([*ids[:1], *(part.least for part in parts)])
        self.leaves = sum(part.leaves for part in parts)
        self.saved = sum(part.saved for part in parts)
        self.tops = [row for part in parts for row in part.tops]
        own = [] if entry is None else [entry]
        self.low = min(own + [part.low for part in parts])
        self.high = max(own + [part.high for part in parts])


FIELDS = (
    "piece binary, side int, depth long, node binary, parent binary, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, size long, ends binary"
)
NAMES = [field.split()[0] for field in FIELDS.split(", ")]
#: ``side`` of a complete node, and of the ids that end in an open one; 0 and 1 are the chains of open nodes.
COMPLETE, ENDS = -1, 2


def _chain(key: bytes) -> list[bytes]:
    """An id for each start of a conversation: nothing, its first turn, its first two turns, ..."""
    state = hashlib.blake2b(digest_size=TURN_BYTES)
    ids = [state.digest()]
    for at in range(0, len(key), TURN_BYTES):
        state.update(key[at : at + TURN_BYTES])
        ids.append(state.copy().digest())
    return ids


def _joined(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def trie_rows(entries: list[tuple[bytes, list[int], list[int]]]) -> list[dict]:
    """Nodes of the trie over one piece: (turn ids, conversations, bytes of each turn), sorted by turn ids."""
    tree = RadixTree()
    for number, (key, _, _) in enumerate(entries):
        tree.insert(key, number)
    last = len(entries) - 1
    chains = _chain(entries[0][0]), _chain(entries[last][0])
    piece = hashlib.blake2b(entries[0][0] + b"%d" % entries[0][1][0], digest_size=TURN_BYTES).digest()
    rows: list[dict] = []

    def visit(node: Node, end: int, parts: list[Below]) -> Below:
        """Make the trie nodes on the edge to ``node``, which ends ``end`` bytes from the root."""
        ids = [] if node.value is None else entries[node.value][1]
        below = Below(parts, node.value, ids)
        start = end - len(node.edge)
        deepest, least = end // TURN_BYTES, start // TURN_BYTES + 1 if node.edge else 0
        for depth in range(deepest, least - 1, -1):
            here = ids if depth * TURN_BYTES == end else []
            size = entries[below.low][2][depth - 1] if depth else 0
            row = dict.fromkeys(NAMES) | {
                "side": COMPLETE, "depth": depth, "conv_id": below.least, "n_convs": below.convs,
                "n_children": len(below.tops), "size": size,
            }
            sides = [side for side, edge in enumerate((below.low == 0, below.high == last)) if edge]
            if not sides:
                below.leaves = below.leaves or 1
                below.saved += (below.convs - 1) * size
                row |= {"n_leaves": below.leaves, "saved_tokens": below.saved, "ends": hashlib.sha256(_joined(here)).hexdigest().encode()}
                for child in below.tops:
                    child["parent_conv_id"] = below.least
                below.tops = [row]
                rows.append(row)
                continue
            name = chains[sides[0]][depth]
            row |= {"piece": piece, "node": name, "parent": chains[sides[0]][depth - 1] if depth else None}
            for child in below.tops:
                child |= {"piece": piece, "parent": name}
            rows.append(row | {"side": sides[0], "n_leaves": below.leaves, "saved_tokens": below.saved})
            if len(sides) > 1:  # the other chain passes here too, but must not count again
                rows.append(row | {"side": 1, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0})
            if here:
                rows.append(dict.fromkeys(NAMES) | {"side": ENDS, "node": name, "conv_id": here[0], "ends": _joined(here)})
            below.leaves, below.saved, below.tops = 0, 0, []
        return below

    # From the leaves up, without recursion: a tree may be as deep as its longest conversation.
    todo: list[tuple[Node, int, list[Below] | None, list[Below]]] = [(tree.root, 0, None, [])]
    while todo:
        node, end, parts, into = todo.pop()
        if parts is None:
            parts = []
            todo.append((node, end, parts, into))
            todo.extend((child, end + len(child.edge), None, parts) for child in node.children())
        else:
            into.append(visit(node, end, parts))
    return rows


def _pieces(batches: Iterator[pa.RecordBatch], piece_rows: int) -> Iterator[pa.RecordBatch]:
    """Trie nodes of sorted conversations, piece by piece."""
    entries: list[tuple[bytes, list[int], list[int]]] = []
    count = held = 0
    for batch in batches:
        for conv, key, sizes in zip(*(column.to_pylist() for column in batch.columns)):
            if count >= piece_rows or held >= PIECE_BYTES:
                yield from _records(trie_rows(entries))
                entries, count, held = [], 0, 0
            if entries and entries[-1][0] == key:
                entries[-1][1].append(conv)
            else:
                entries.append((key, [conv], sizes))
                held += len(key)
            count += 1
    if entries:
        yield from _records(trie_rows(entries))


def _records(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    types = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}
    schema = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in FIELDS.split(", "))])
    for at in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_pylist(rows[at : at + 10_000], schema)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from its sorted parts, which pass through and are not kept."""
    node, state = None, None
    for batch in batches:
        for name, part in zip(*(column.to_pylist() for column in batch.select(["node", "ends"]).columns)):
            if name != node:
                if state:
                    yield pa.RecordBatch.from_pydict({"node": [node], "digest": [state.hexdigest()]})
                node, state = name, hashlib.sha256(part)
            else:
                state.update(b"," + part)
    if state:
        yield pa.RecordBatch.from_pydict({"node": [node], "digest": [state.hexdigest()]})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """One row per node of the prefix trie of conversations.

    ``turns`` has the columns conv_id (a whole number), turn, role and text.  ``conversations``
    may list more ids in conv_id, of conversations without turns.  A node stands for the
    conversations that begin with the same turns, and has

    - ``conv_id``, the smallest of them, ``depth`` in turns, ``n_convs``, and ``parent_conv_id``;
    - ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included);
    - ``saved_tokens``: bytes of text that need not be stored or read again in its subtree,
      because the conversations of a node share its last turn;
    - ``ends_sha256``: digest of the ids, in order and joined by commas, of those that end here.

    Turns are in the order of ``turn``, null first, then role and text.  Null roles and texts
    are empty.  Repeated rows are repeated turns.  Rows without conv_id are left out.  An
    empty table has no nodes.  Other columns are ignored.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    name = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * TURN_BYTES)
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), name.alias("name"), F.octet_length(text).alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    listed = rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list("t")).alias("t")
    )
    keys = listed.select(
        "conv_id",
        F.unhex(F.array_join(F.transform("t", lambda t: t["name"]), "")).alias("key"),
        F.transform("t", lambda t: t["size"]).alias("sizes"),
    )
    ordered = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    made = checkpointed(ordered.mapInArrow(partial(_pieces, piece_rows=piece_rows), FIELDS))

    # Open nodes: add up what the pieces hold of each.
    chains = made.where(F.col("side").isin(0, 1))
    nodes = chains.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.min("size").alias("size"), F.min(F.struct("piece", "side")).alias("owner"),
    )
    open_children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    nodes = nodes.join(open_children, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    nodes = checkpointed(nodes.select(
        "node", "parent", "depth", "conv_id", "n_convs", "n_children", "owner",
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    ))
    # A node's subtree: along each chain, the sum from the deepest node up, where every node counts in one chain.
    upward = Window.partitionBy("piece", "side").orderBy(F.desc("depth"))
    placed = chains.select("piece", "side", "node").join(nodes, "node")
    counts = F.struct("piece", "side") == F.col("owner")
    sums = {c: F.sum(F.when(counts, F.col(c)).otherwise(0)).over(upward) for c in ("n_leaves", "saved_tokens")}
    totals = placed.withColumns(sums).groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = made.where(F.col("side") == ENDS).select("node", "conv_id", "ends").repartition("node")
    ends = ends.sortWithinPartitions("node", "conv_id").mapInArrow(_hash_ends, "node binary, digest string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shared = nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(parents, "parent", "left").join(ends, "node", "left")
    shared = shared.withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).select(*columns)

    # Complete nodes, some of them right below an open one of their piece.
    above = placed.select("piece", F.col("node").alias("parent"), F.col("conv_id").alias("above")).distinct()
    complete = made.where(F.col("side") == COMPLETE).withColumn("ends_sha256", F.col("ends").cast("string"))
    complete = complete.join(above, ["piece", "parent"], "left")
    complete = complete.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*columns)
    return shared.unionAll(complete)
