"""Conversations as a tree of shared beginnings, which shows what computing each beginning once saves.

A node stands for a sequence of turns with which at least one conversation begins.  It is named by a
fingerprint of that sequence: the exclusive-or of hashes of its turns, each with its position.  So the
fingerprints of a conversation are running sums, which several tasks can compute for parts of a very long one.

Turns are ordered by ``turn`` (null first), then by role and text; null roles and texts are empty.  Equal
rows are turns of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.llm.tree_sums import subtree_sums
from tessera.session import run_dir
from tessera.sinks.tables import write_and_read

#: Conversations whose ids differ only within such a group share the turns of its first one.
FAMILY, SHARED_TURNS = 20, 4
#: Ids that are joined into one text at once.
CHUNK_BITS = 10

ROOT = "0" * 32


def _before(parts: DataFrame, total: Column, name: str) -> DataFrame:
    """Adds to each part of a conversation the ``total`` of the parts before it."""
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn(name, F.coalesce(total.over(earlier), F.lit(0)))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Each turn's ``conv_id``, ``position`` from 1, two hashes ``a`` and ``b`` of its role and text, and ``words``.

    Rows are sorted over all tasks, so that a conversation of any length is spread over some.  ``part`` is
    the task's number.
    """
    spark, path = conversations.sparkSession, run_dir(conversations.sparkSession, "turns")
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    place = F.monotonically_increasing_id()
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.shiftright(place, 33).alias("part"), place.alias("place"),
        F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit("again"), "text", "role").alias("b"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    turns = write_and_read(spark, turns, path)
    parts = turns.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count("*").alias("turns"))
    parts = _before(parts, F.sum("turns"), "before").drop("turns")
    return turns.join(parts, ["conv_id", "part"]).select(
        "conv_id", "part", (F.col("place") - F.col("first") + F.col("before") + 1).alias("position"), "a", "b", "words")


def with_shared_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replaces the first turns of each conversation by those of the first one of its family.

    How many, fewer than ``SHARED_TURNS``, follows from the id.  Returns the turns, and ``conv_id`` and
    ``length`` of every conversation, also of those that are left without turns.
    """
    own = turns.groupBy("conv_id").agg(F.count("*").alias("own"))
    families = own.where(F.col("conv_id") % FAMILY == 0).select(F.col("conv_id").alias("family"), F.col("own").alias("given"))
    shared = (F.crc32(F.col("conv_id").cast("string")) % SHARED_TURNS).alias("shared")
    plan = own.select("*", shared, (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("family")) \
        .join(families, "family", "left") \
        .withColumn("taken", F.least("shared", F.coalesce("given", F.lit(0))))
    heads = turns.where((F.col("position") < SHARED_TURNS) & (F.col("conv_id") % FAMILY == 0)) \
        .withColumnRenamed("conv_id", "family").drop("part")
    columns = ["conv_id", "part", "position", "a", "b", "words"]
    first = plan.select("conv_id", "family", "taken").join(heads, "family").where("position <= taken") \
        .withColumn("part", F.lit(-1).cast("long")).select(columns)
    rest = turns.join(plan.select("conv_id", "shared", "taken"), "conv_id").where("position > shared") \
        .withColumn("position", F.col("position") - F.col("shared") + F.col("taken")).select(columns)
    length = (F.col("taken") + F.greatest(F.col("own") - F.col("shared"), F.lit(0))).alias("length")
    return first.unionAll(rest), plan.select("conv_id", length)


def _name(x: Column, y: Column) -> Column:
    return F.concat(*(F.lpad(F.hex(c), 16, "0") for c in (x, y)))


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``node``, ``parent``, ``depth`` and ``words`` (of the last turn) of each conversation's beginnings."""
    mixed = turns.select("conv_id", "part", "position", "words", F.xxhash64("position", "a", "b").alias("x"),
                         F.xxhash64("b", "position", "a").alias("y"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    parts = mixed.groupBy("conv_id", "part").agg(F.bit_xor("x").alias("all_x"), F.bit_xor("y").alias("all_y"))
    parts = _before(_before(parts, F.bit_xor("all_x"), "x_before"), F.bit_xor("all_y"), "y_before")
    running = mixed.withColumns({"to_x": F.bit_xor("x").over(so_far), "to_y": F.bit_xor("y").over(so_far)}) \
        .join(parts.drop("all_x", "all_y"), ["conv_id", "part"]) \
        .withColumns({"to_x": F.col("to_x").bitwiseXOR(F.col("x_before")), "to_y": F.col("to_y").bitwiseXOR(F.col("y_before"))})
    parent = _name(F.col("to_x").bitwiseXOR(F.col("x")), F.col("to_y").bitwiseXOR(F.col("y")))
    return running.select("conv_id", _name(F.col("to_x"), F.col("to_y")).alias("node"),
                          F.when(F.col("position") == 1, ROOT).otherwise(parent).alias("parent"),
                          F.col("position").alias("depth"), "words")


def id_digests(members: DataFrame) -> DataFrame:
    """``node`` and ``digest``, the SHA-256 of the node's ``conv_id`` in ascending order, joined by commas.

    Ids are first joined in chunks of bounded size; then one task reads the chunks of a node one after the other.
    """
    order = ["node", "conv_id"]
    chunk = F.shiftright(F.monotonically_increasing_id(), CHUNK_BITS).alias("chunk")
    chunks = members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).select(*order, chunk) \
        .groupBy("node", "chunk").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, names, digests = None, None, [], []
        for batch in batches:
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node == current:
                    digest.update(b"," + ids.encode())
                    continue
                if current is not None:
                    names.append(current)
                    digests.append(digest.hexdigest())
                current, digest = node, sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array(names, pa.string()), "digest": pa.array(digests, pa.string())})
            names, digests = [], []
        if current is not None:
            yield pa.RecordBatch.from_pydict({"node": [current], "digest": [digest.hexdigest()]})

    return chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids").mapInArrow(
        run, "node string, digest string")


def beginning_tree(conversations: DataFrame) -> DataFrame:
    """A row for each beginning that conversations share or have alone, with what its subtree saves.

    Returns ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (words that needn't be computed again for each
    conversation, in the whole subtree) and ``ends_sha256``, a digest of the conversations that end here.
    No conversations give no rows.
    """
    spark, folder = conversations.sparkSession, run_dir(conversations.sparkSession, "conversation-tree")
    turns, conversations = with_shared_turns(numbered_turns(conversations))
    begun = write_and_read(spark, beginnings(turns), f"{folder}/beginnings")
    conversations = write_and_read(spark, conversations, f"{folder}/conversations")

    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    root = conversations.agg(*members).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"), "conv_id", "n_convs")
    nodes = root.unionByName(begun.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"), *members))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("above")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, nodes["node"] == children["above"], "left").drop("above") \
        .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = write_and_read(spark, nodes, f"{folder}/nodes")

    sums = subtree_sums(nodes.select(
        "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    last = begun.join(conversations, "conv_id").where("depth = length").select("node", "conv_id").unionAll(
        conversations.where("length = 0").select(F.lit(ROOT), "conv_id"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(id_digests(last), "node", "left").join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
