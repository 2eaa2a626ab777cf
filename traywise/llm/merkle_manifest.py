"""A manifest of a dataset as a tree of SHA-256 digests, which proves each row and shows each change.

Up to eight neighbouring nodes are hashed into their parent, first within each group of rows, then
across groups. While a parent is hashed, a copy of the hash's state is kept before every child.
To see what a changed row does to the root, the state in front of it is resumed with the
new digest and the siblings to its right only; what lies to the left is never hashed again.

A hash's state cannot leave its process, so the tree is built in pieces of four levels. A piece has up to
4,096 nodes and is one group of a task. Pieces are reduced to their tops until one node is
left; then the way down hands every piece the siblings on the path from its top to the root.
"""

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traywise.llm.tables import numbered, saved

FAN = 8
PIECE_LEVELS = 4

PIECE = ["tree", "piece"]
PATH = "array<struct<before: string, after: string>>"


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a row in lowercase hex: each value as its length in UTF-8 bytes, ``:`` and itself; ``-`` for null."""
    def value(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(value, columns)), 256)


class Piece:
    """The levels over some neighbouring nodes, with the hash's state before every child of every parent."""

    def __init__(self, digests: list[bytes], levels: int):
        self.levels, self.states = [digests], []
        for _ in range(levels):
            parents, states = [], []
            for start in range(0, len(digests), FAN):
                state = hashlib.sha256()
                for child in digests[start:start + FAN]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(states)
            self.levels.append(digests := parents)

    def siblings(self, level: int, node: int) -> tuple[bytes, bytes]:
        """What is hashed before and after a node in its parent."""
        start, nodes = node - node % FAN, self.levels[level]
        return b"".join(nodes[start:node]), b"".join(nodes[node + 1:start + FAN])

    def path(self, node: int) -> list[tuple[bytes, bytes]]:
        """The siblings of a bottom node and of all nodes over it, from the bottom up."""
        return [self.siblings(level, node // FAN**level) for level in range(len(self.states))]

    def fold(self, node: int, digest: bytes) -> bytes:
        """The top's digest if a bottom node had another digest."""
        for states, nodes in zip(self.states, self.levels, strict=False):
            state = states[node].copy()
            state.update(digest)
            for right in nodes[node + 1:node - node % FAN + FAN]:
                state.update(right)
            digest, node = state.hexdigest().encode(), node // FAN
        return digest


def _digests(rows: pa.Table) -> tuple[pa.Table, list[bytes], int]:
    rows = rows.sort_by("place")
    return rows, [d.encode() for d in rows["digest"].to_pylist()], rows["levels"][0].as_py()


def _top(rows: pa.Table) -> pa.Table:
    """Task function: the node over one piece."""
    _, digests, levels = _digests(rows)
    return pa.table({"tree": rows["tree"][:1], "place": rows["piece"][:1], "digest": [Piece(digests, levels).levels[-1][0].decode()]})


def _paths(rows: pa.Table, above: pa.Table) -> pa.Table:
    """Task function: for each node of a piece, the siblings on its way to the root."""
    rows, digests, levels = _digests(rows)
    piece, rest = Piece(digests, levels), above["path"].to_pylist()[0] if above.num_rows else []
    paths = [[{"before": b.decode(), "after": a.decode()} for b, a in piece.path(i)] + rest for i in range(len(digests))]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return pa.table({"tree": rows["tree"], "piece": rows["place"], "path": pa.array(paths, kind)})


def _proofs(rows: pa.Table, above: pa.Table) -> pa.Table:
    """Task function: for each row of a piece, the digest of its siblings up to the root and the root after its change."""
    rows, digests, levels = _digests(rows)
    piece = Piece(digests, levels)
    rest = [(p["before"].encode(), p["after"].encode()) for p in above["path"].to_pylist()[0]]
    resumed = [(hashlib.sha256(before), after) for before, after in rest]
    # What follows in the proof after a node's own siblings, for the nodes of each level from the top down.
    following = [b"".join(chain for pair in rest for chain in pair)]
    for level in range(levels - 1, 0, -1):
        following = [b"".join(piece.siblings(level, i)) + following[i // FAN] for i in range(len(piece.levels[level]))]
    proofs, folded = [], []
    for i, changed in enumerate(rows["changed"].to_pylist()):
        own = b"".join(piece.siblings(0, i)) if levels else b""
        proofs.append(hashlib.sha256(own + following[i // FAN if levels else 0]).hexdigest())
        digest = piece.fold(i, changed.encode())
        for before, after in resumed:
            state = before.copy()
            state.update(digest)
            state.update(after)
            digest = state.hexdigest().encode()
        folded.append(digest.decode())
    subroot = [above["subroot"][0].as_py()] * len(proofs)
    return pa.table({"row": rows["row"], "subroot": pa.array(subroot, pa.string()), "proof_sha256": pa.array(proofs, pa.string()),
                     "folded_root": pa.array(folded, pa.string())})


def _in_pieces(nodes: DataFrame) -> DataFrame:
    """Add each node's piece and the number of levels over it: four, or fewer where the tree ends before."""
    sizes = nodes.groupBy("tree").agg(F.count("*").alias("nodes"))
    levels = F.lit(0)
    for level in range(PIECE_LEVELS):
        levels = levels + (F.col("nodes") > FAN**level).cast("int")
    return (nodes.join(sizes.select("tree", levels.alias("levels")), "tree")
            .withColumn("piece", F.floor(F.col("place") / FAN**PIECE_LEVELS)))


def _cogroup(nodes: DataFrame, above: DataFrame, function: Callable, schema: str) -> DataFrame:
    return nodes.groupBy(*PIECE).cogroup(above.groupBy(*PIECE)).applyInArrow(function, schema)


def _tops(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce every tree to one node: the nodes in pieces of each step, and the last nodes."""
    steps = []
    while True:
        steps.append(saved(_in_pieces(nodes)))
        nodes = saved(steps[-1].groupBy(*PIECE).applyInArrow(_top, "tree string, place long, digest string"))
        if nodes.filter("place > 0").isEmpty():
            return steps, nodes


def build_manifest(rows: DataFrame, group: str, key: str, digest: str = "digest", changed: str | None = None) -> DataFrame:
    """Hash rows into one root and prove each row.

    The rows of each ``group``, in ascending order of ``key``, form a tree, and the tops of the groups, in ascending
    order with null first, form the tree over them; a single node is its own top. Returns the columns of ``rows`` with
    ``subroot`` (the group's top), ``root``, ``proof_sha256`` (over all siblings from the row up, left to right) and
    ``folded_root``: the root if the row alone had the digest in ``changed`` instead of its own, or the root
    again where ``changed`` is not given. Rows with equal keys are ordered by their digests; an empty table
    stays empty. Digests are lowercase hex and must not be null. Keys may be null and come first.
    """
    # A null group is the empty tree name, and all others start with "=", which keeps the order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    new = F.col(changed or digest)
    leaves = numbered(rows.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                                  new.alias("changed")), "tree", ["key", "digest"])
    steps, subroots = _tops(leaves)
    named = numbered(subroots.select(F.lit("root").alias("tree"), F.col("tree").alias("key"), "digest"), "tree", ["key"])
    upper, root = _tops(named)

    above = saved(root.select("tree", F.lit(0).cast("long").alias("piece"), F.lit([]).cast(PATH).alias("path")))
    path = f"tree string, piece long, path {PATH}"
    for nodes in reversed(upper):
        above = saved(_cogroup(nodes.select("tree", "piece", "place", "digest", "levels"), above, _paths, path))
    above = above.join(named.select(F.col("place").alias("piece"), "key"), "piece").select(
        F.col("key").alias("tree"), F.lit(0).cast("long").alias("piece"), "path")
    for nodes in reversed(steps[1:]):
        above = saved(_cogroup(nodes.select("tree", "piece", "place", "digest", "levels"), above, _paths, path))

    above = above.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    row = leaves.schema["row"].dataType.simpleString()
    proved = _cogroup(steps[0].drop("key"), above, _proofs, f"row {row}, subroot string, proof_sha256 string, folded_root string")
    top = root.first()
    return proved.select("row.*", "subroot", F.lit(top and top["digest"]).alias("root"), "proof_sha256", "folded_root")
