"""A Merkle manifest of a dataset: one root hash, and for each document a proof that it is part of it.

Documents are leaves of one tree for each source; the sources' roots are the leaves of one last tree.  Every
16 consecutive nodes make one node of the next level.  Only every second level is stored.  To extract proofs,
each stored node's 256 descendants on the stored level below are read again, the level between is computed
anew from them, and forgotten once the siblings on it are given out.  So the stored tree is small, and no task
needs more than one such subtree and the path above it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.llm.common import stored

#: Nodes hashed into one of the next level, and nodes below one of the next stored level.
RUN, BLOCK = 16, 256
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<before:string,after:string>>"


def leaf_hash(columns: dict[str, Column | str]) -> Column:
    """The hash of a document: each field as its length in bytes and its value, or ``-`` if missing."""
    def field(name: str) -> Column:
        column = columns.get(name, name)
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _hash_all(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _between(digests: Column) -> Column:
    """The nodes of the level above a block's digests."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda k: _hash_all(F.slice(digests, k * RUN + 1, RUN)))


def _numbered(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """Store nodes with ``at``, their place in their tree from 0, and ``size``, the tree's number of nodes.

    Rows are sorted across tasks and numbered within each, so a tree may span any number of them.
    """
    tag = F.monotonically_increasing_id()
    tagged = stored(nodes.orderBy("tree", *order).withColumn("tag", tag), "sorted-nodes")
    part = F.shiftright("tag", 33).alias("part")
    pieces = tagged.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("tag").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(tree).alias("size"))
    (tagged.withColumn("part", part).join(pieces, ["tree", "part"])
     .withColumn("at", F.col("tag") + F.col("shift")).drop("tag", "part", "shift").write.parquet(path))
    return nodes.sparkSession.read.parquet(path)


def _blocks(nodes: DataFrame, *carried: str) -> DataFrame:
    """Up to 256 consecutive nodes of a tree in one row, in order."""
    members = F.sort_array(F.collect_list(F.struct("at", "digest", *carried)))
    return (nodes.groupBy("tree", F.expr(f"at div {BLOCK}").alias("block"), "size").agg(members.alias("nodes"))
            .withColumn("digests", F.col("nodes.digest")))


def _grow(spark: SparkSession, path: str) -> int:
    """Store every second level above ``path``/0 until each tree has one node; returns the last one's number."""
    nodes, level = spark.read.parquet(f"{path}/0"), 0
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        above = _let(_between(F.col("digests")), lambda x: F.when(F.size(x) > 1, _hash_all(x)).otherwise(x[0]))
        # In a tree of more than 16 nodes, a last block of fewer still rises two levels.
        digest = (F.when(F.col("size") == 1, F.col("digests")[0]).when(F.col("size") <= RUN, above)
                  .otherwise(_hash_all(_between(F.col("digests")))))
        level += 1
        (_blocks(nodes).select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"),
                               digest.alias("digest")).write.parquet(f"{path}/{level}"))
        nodes, largest = spark.read.parquet(f"{path}/{level}"), -(-largest // BLOCK)
    return level


def write_manifest(docs: DataFrame, path: str, received: str | None = None) -> None:
    """Store the manifest of documents in the new folder ``path``.

    A leaf covers the columns of :data:`FIELDS`; others are ignored, and any of these may be null.  Leaves
    ascend by ``doc_id`` within their source, nulls first, equal ids by their hash, so a repeated row is a leaf
    of its own and the order of the input does not matter.  An empty table gives a manifest without a root.
    ``received`` names a column that holds the text as another copy of the dataset returned it;
    :func:`prove_documents` then checks that text instead of the document's own.
    """
    leaf = leaf_hash({})
    other = leaf if received is None else leaf_hash({"text": received})
    # Source names are marked, so that a missing one comes first and differs from an empty one.
    tree = F.coalesce(F.concat(F.lit("."), F.col("source").cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), "doc_id", leaf.alias("digest"), other.alias("received")), "leaves")
    _numbered(leaves, ["doc_id", "digest"], f"{path}/documents/0")
    spark = docs.sparkSession
    top = spark.read.parquet(f"{path}/documents/{_grow(spark, f'{path}/documents')}")
    sources = top.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    _numbered(sources, ["source"], f"{path}/sources/0")
    _grow(spark, f"{path}/sources")


def _levels(spark: SparkSession, path: str) -> list[DataFrame]:
    """The stored levels of a tree, from its leaves up."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [spark.read.parquet(f"{path}/{k}") for k in range(len(files.listStatus(folder)))]


def _siblings(digests: Column, at: Column) -> Column:
    """The other nodes of a node's run, joined, before and after it."""
    first = at - at % RUN
    return F.struct(F.array_join(F.slice(digests, first + 1, at % RUN), "").alias("before"),
                    F.array_join(F.slice(digests, at + 2, RUN - 1 - at % RUN), "").alias("after"))


def _descend(nodes: DataFrame, above: DataFrame, *carried: str) -> DataFrame:
    """Each node of a stored level with its ``path``: the siblings on every level from its own to the root.

    ``above`` has the paths of the next stored level, and ``top``, which all nodes of a tree share.
    """
    def siblings(between: Column) -> Column:
        def own(node: Column) -> Column:
            at = (node["at"] % BLOCK).cast("int")
            near, far = _siblings(F.col("digests"), at), _siblings(between, F.floor(at / RUN).cast("int"))
            levels = F.when(F.col("size") == 1, 0).when(F.col("size") <= RUN, 1).otherwise(2)
            return F.struct(node.alias("node"), F.slice(F.array(near, far), F.lit(1), levels).alias("own"))
        return F.transform("nodes", own)

    above = above.select("tree", F.col("at").alias("block"), F.col("path").alias("above"), "top")
    found = _blocks(nodes, *carried).join(above, ["tree", "block"])
    return (found.select("tree", "top", "above", F.explode(_let(_between(F.col("digests")), siblings)).alias("x"))
            .select("tree", "top", "x.node.*", F.concat("x.own", "above").alias("path")))


def _all_paths(levels: list[DataFrame], above: DataFrame, *carried: str) -> DataFrame:
    for nodes in levels[:0:-1]:
        above = _descend(nodes, above)
    return _descend(levels[0], above, *carried)


def prove_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document's proof from the manifest in ``path``, checked against the root.

    ``proof_sha256`` is the hash of all siblings from the leaf's level to the root, ``folded_root`` the root
    computed from them and the document as received, and ``verified`` tells whether it is the manifest's.
    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``, one row per leaf.
    """
    sources, documents = _levels(spark, f"{path}/sources"), _levels(spark, f"{path}/documents")
    root = sources[-1].select("tree", "at", F.array().cast(_PATH).alias("path"), F.col("digest").alias("top"))
    subroots = _all_paths(sources, root, "source").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), "path",
        F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    leaves = _all_paths(documents, subroots, "doc_id", "received")
    joined = F.array_join(F.transform("path", lambda x: F.concat(x["before"], x["after"])), "")
    folded = F.aggregate("path", F.col("received"),
                         lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))
    return leaves.select("doc_id", F.col("digest").alias("leaf"), "top.subroot", "top.root",
                         F.sha2(joined, 256).alias("proof_sha256"), folded.alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))
