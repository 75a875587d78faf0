"""Build the trie of all conversation prefixes, in logarithmically many steps.

Nodes are the distinct sequences of first turns. Following each conversation turn by
turn would take as many jobs as the longest has turns. Instead, all sequences are cut
at half their depth, and the halves are cut again (a van Emde Boas order):

1. Blocks of 1, 2, 4, ... turns get names from the names of their halves.
2. From the top down, the prefix that ends at each cut is named after the prefix at the
   cut before and the block between them. That names the tops of the lower forests, so
   the trie above a cut and the forests below it are built side by side.
3. From the bottom up, sums over the lower forests are grafted onto the nodes above the
   cut. Each step doubles the depth within which all sums are complete.

Names are digests of 128 bits. Prefixes that very many conversations share are only
ever counted, or joined by broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import shared_folder

# The nodes with most children, joined to them by broadcast. Of the others, none has more
# than one in FREQUENT of all nodes as children.
FREQUENT = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def numbered_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns as ``conv``, ``at`` (their place from 0), ``role`` and ``text``.

    Null turn numbers come first; equal ones are ordered by role and text. Null roles
    and texts become empty. Turns without a conversation are left out. Places are
    counted per sorted partition, so a conversation may fill many of them.
    """
    shared_folder(turns.sparkSession)  # the folder that checkpoint() writes to
    order = ["conv", "turn", "role", "text"]
    rows = (turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("slot", F.monotonically_increasing_id()).checkpoint()
        .withColumn("part", F.shiftright("slot", 33)))
    parts = rows.groupBy("conv", "part").agg(F.min("slot").alias("first"),
                                             F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return rows.join(parts, ["conv", "part"]).select(
        "conv", (F.col("slot") - F.col("first") + F.col("before")).alias("at"), "role", "text")


def _with_parents(children: DataFrame, parents: DataFrame) -> DataFrame:
    """``children`` joined to ``parents`` on ``parent``; these have their ``n_children``."""
    often = F.broadcast(parents.orderBy(F.desc("n_children"), "parent").limit(FREQUENT).checkpoint())
    return children.join(often, "parent").unionByName(
        children.join(often.select("parent"), "parent", "left_anti").join(parents, "parent"))


def prefixes(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """``conv``, ``depth`` and ``name`` of every prefix of every conversation.

    ``turns`` has ``conv``, ``at`` and ``name`` of each turn. Equal prefixes have equal
    names, others have different ones.
    """
    longest = (turns.agg(F.max("at")).first()[0] or 0) + 1
    blocks = [turns.select("conv", F.col("at").alias("block"), F.col("name").alias("part"))]
    for _ in range(1, longest.bit_length()):
        half = F.struct("block", "part")
        blocks.append(
            blocks[-1].groupBy("conv", F.shiftright("block", 1).alias("whole"))
            .agg(F.min(half).alias("left"), F.max(half).alias("right"), F.count("part").alias("n"))
            .where("n = 2").select("conv", F.col("whole").alias("block"),
                                   _digest("left.part", "right.part").alias("part")).checkpoint())
    found = convs.select("conv", F.lit(0).cast("long").alias("depth"), _digest(F.lit("")).alias("name"))
    for level in reversed(range(len(blocks))):
        below = blocks[level].withColumn("depth", F.shiftleft("block", level))
        longer = found.join(below, ["conv", "depth"]).select(
            "conv", (F.col("depth") + (1 << level)).alias("depth"),
            _digest("name", "part").alias("name"))
        found = found.unionByName(longer).checkpoint()
    return found


def subtree_sums(nodes: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    """``name`` and the sum of each of ``columns`` over the node and all below it.

    ``nodes`` has ``name``, ``depth`` and ``conv_id``, one of the node's conversations,
    whose prefixes in ``found`` are the nodes above it.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = nodes.select("name", "depth", "conv_id", *columns)
    for level in range(deepest.bit_length()):
        # Nodes right below a cut hand the sum of their subtree to those right above.
        upper = F.shiftright("depth", level)
        tops = sums.where((F.pmod("depth", F.lit(2 << level)) == (1 << level))).select(
            F.col("conv_id").alias("conv"), (upper - 1).alias("upper"), *columns)
        grafts = (found.select("conv", "name", upper.alias("upper")).join(tops, ["conv", "upper"])
                  .groupBy("name").agg(*[F.sum(c).alias(f"more_{c}") for c in columns]))
        sums = sums.join(grafts, "name", "left").select(
            "name", "depth", "conv_id",
            *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in columns]).checkpoint()
    return sums.select("name", *columns)


def prefix_trie(turns: DataFrame, convs: DataFrame | None = None, id_col: str = "conv_id",
                **columns: str) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations, and the node at which each of them ends.

    ``turns`` is read as ``numbered_turns`` describes. ``convs`` may list all
    conversations under ``id_col``, so that those without turns count too.

    The first table has one row per node, also for the root, which has no turns:
    ``name``, ``depth``, ``conv_id`` (smallest member), ``parent_conv_id`` (that of the
    node above), ``n_convs`` (members: conversations that begin so), ``n_children``,
    ``n_leaves`` (childless nodes in its subtree) and ``saved_tokens``: summed over its
    subtree, the words of the last turn once for each member but the first. Those are
    the words that needn't be processed again. The second table has ``conv`` and the
    ``name`` of its node. Without conversations both are empty.
    """
    rows = numbered_turns(turns, id_col, **columns)
    rows = rows.select(
        "conv", "at", _digest(F.length("role").cast("string"), F.lit(" "), "role", "text").alias("name"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")).checkpoint()
    known = rows.select("conv")
    if convs is not None:
        known = known.union(convs.where(F.col(id_col).isNotNull())
                            .select(F.col(id_col).cast("long")))
    found = prefixes(rows, known.distinct())

    nodes = found.groupBy("name", "depth").agg(
        F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    last = rows.select(F.col("conv").alias("conv_id"), (F.col("at") + 1).alias("depth"), "words")
    above = found.select(F.col("conv").alias("conv_id"), (F.col("depth") + 1).alias("depth"),
                         F.col("name").alias("parent"))
    nodes = (nodes.join(last, ["conv_id", "depth"], "left")
             .join(above, ["conv_id", "depth"], "left").checkpoint())

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "name", "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))).checkpoint()
    parents = _with_parents(
        nodes.where("parent is not null").select("name", "parent"),
        nodes.where("n_children > 0").select(F.col("name").alias("parent"), "n_children",
                                             F.col("conv_id").alias("parent_conv_id"))
    ).select("name", "parent_conv_id")
    sums = subtree_sums(
        nodes.select("name", "depth", "conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                     (F.coalesce("words", F.lit(0)) * (F.col("n_convs") - 1)).alias("saved_tokens")),
        found, ["n_leaves", "saved_tokens"])
    trie = (nodes.join(parents, "name", "left").join(sums, "name")
            .select("name", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens"))
    ends = found.groupBy("conv").agg(F.max_by("name", "depth").alias("name"))
    return trie, ends


def member_digests(members: DataFrame) -> DataFrame:
    """Per ``name``, ``digest``: SHA-256 of its ``conv`` numbers, ascending, joined by commas.

    Numbers are joined where the sorted rows lie, so that the task that digests a name
    reads few rows, and only some of them at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.to_pandas().groupby("name", sort=False)["conv"].agg(
                ["first", lambda convs: ",".join(map(str, convs))])
            yield pa.RecordBatch.from_pydict({
                "name": pa.array(parts.index, pa.binary()), "first": parts.iloc[:, 0].to_numpy(),
                "text": pa.array(parts.iloc[:, 1], pa.string())})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(name: bytes, running) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"name": pa.array([name], pa.binary()),
                                               "digest": [running.hexdigest()]})

        before, running = None, None
        for batch in batches:
            for name, text in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist()):
                if name == before:
                    running.update(f",{text}".encode())
                    continue
                if running:
                    yield row(before, running)
                before, running = name, hashlib.sha256(text.encode())
        if running:
            yield row(before, running)

    return (members.select("name", "conv").repartitionByRange("name", "conv")
            .sortWithinPartitions("name", "conv")
            .mapInArrow(join, "name binary, first long, text string")
            .repartition("name").sortWithinPartitions("name", "first").select("name", "text")
            .mapInArrow(digest, "name binary, digest string"))
