"""The trie of all prefixes of conversations that share their beginnings.

Training data often reuses one conversation's beginning in others.  Here a rebuilt
conversation is the head of a base conversation followed by the rest of its own
turns.  Every turn is an affine map over a prime field, and a sequence of turns is the
product of its maps.  The fingerprint of any prefix of a rebuilt conversation is
therefore the head's product times a product of its own turns: no rebuilt text is
ever put together.

Each prefix keeps a reference to the stored turn that it ends with.  Within a node,
these turns are compared by their text; as this holds at every depth, all members of
a node have equal turns.

The sums over subtrees need no walk through the trie.  A conversation represents the
nodes in which it is the smallest member, from some depth down to its end, so what it
adds to a node above follows from that depth alone."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path, ship_package
from quarry.sources.tables import table_path

PRIME = (1 << 61) - 1
NODE = ["depth", "scale", "shift"]
PATH_COLUMNS = ["conv_id", *NODE, "up_scale", "up_shift", "ref_conv", "ref_position", "n_bytes", "before", "ends"]
#: Ids are joined to strings in ranges of this many.
IDS_PER_STRING = 4096


def times(left: tuple[int, int], right: tuple[int, int]) -> tuple[int, int]:
    """The fingerprint of two sequences of turns, one after the other."""
    return left[0] * right[0] % PRIME, (left[1] * right[0] + right[1]) % PRIME


def stored_turns(conversations: DataFrame, seed: int = 0) -> DataFrame:
    """Rows (conv_id, position, role, text, scale, shift, n_bytes), written to the shared
    folder.  Positions start at 0 and follow the turn (null first), then role and text;
    null roles and texts are empty.  Rows without a conv_id are left out."""
    spark = conversations.sparkSession
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    path = scratch_path(spark, "turns")
    turns.select(
        "conv_id", (F.row_number().over(order) - 1).cast("long").alias("position"), "role", "text",
        (F.pmod(F.xxhash64(F.lit(2 * seed), "role", "text"), F.lit(PRIME - 1)) + 1).alias("scale"),
        F.pmod(F.xxhash64(F.lit(2 * seed + 1), "role", "text"), F.lit(PRIME)).alias("shift"),
        F.octet_length("text").cast("long").alias("n_bytes")).write.parquet(path)
    return spark.read.parquet(path)


def prefixes(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row for every prefix of every rebuilt conversation, the empty one included.

    ``scale`` and ``shift`` are its fingerprint, ``up_scale`` and ``up_shift`` that of the
    prefix before, ``ref_conv`` and ``ref_position`` its last turn, ``before`` the bytes of
    the turns before that; ``ends`` marks the whole conversation.  A task streams the
    conversations of one base after another and remembers only the base's head."""
    def packed(rows: list[list]) -> pa.RecordBatch:
        kinds = [pa.int64()] * (len(PATH_COLUMNS) - 1) + [pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], PATH_COLUMNS)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = []
        now = now_base = None
        heads: list[tuple] = []

        def add(turn: tuple) -> None:
            """One more turn (reference, fingerprint, bytes) on the current conversation."""
            last = rows[-1]
            last[-1] = False
            scale, shift = times((last[2], last[3]), turn[2:4])
            rows.append([now, last[1] + 1, scale, shift, last[2], last[3], turn[0], turn[1], turn[4], last[8] + last[9], True])

        for batch in batches:
            for base_id, head_size, conv, *turn in zip(*[c.to_pylist() for c in batch.columns]):
                turn = (conv, *turn)
                if base_id != now_base:
                    now_base, heads = base_id, []
                if conv == base_id and turn[1] < longest_head:
                    heads.append(turn)
                if conv != now:
                    now = conv
                    if len(rows) > 20_000:
                        yield packed(rows)
                        rows.clear()
                    rows.append([conv, 0, 1, 0, None, None, None, None, 0, 0, True])
                    if conv != base_id:
                        for old in heads[:head_size]:
                            add(old)
                if turn[1] >= head_size or conv == base_id:
                    add(turn)
                if len(rows) > 40_000:  # a long conversation: all but its last row are final
                    yield packed(rows[:-1])
                    del rows[:-1]
        if rows:
            yield packed(rows)

    ship_package(turns.sparkSession)
    dealt = turns.select(base.alias("base"), head.cast("int").alias("head"), "conv_id", "position", "scale", "shift", "n_bytes")
    order = ["base", F.col("conv_id") != F.col("base"), "conv_id", "position"]
    types = ", ".join(f"{c} {'boolean' if c == 'ends' else 'long'}" for c in PATH_COLUMNS)
    return dealt.repartition("base").sortWithinPartitions(*order).mapInArrow(rebuild, types)


def unequal_nodes(paths: DataFrame, nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Nodes whose members end with turns of different role or text: none, unless
    fingerprints collide.  Only nodes that refer to several stored turns are looked up."""
    several = nodes.where("first_ref < last_ref").select(*NODE)
    refs = paths.join(several, NODE).select(*NODE, "ref_conv", "ref_position").distinct()
    texts = turns.select(F.col("conv_id").alias("ref_conv"), F.col("position").alias("ref_position"), "role", "text")
    found = refs.join(texts, ["ref_conv", "ref_position"]).groupBy(*NODE).agg(
        *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("role", "text")])
    return found.where("min_role != max_role or min_text != max_text")


def end_digests(paths: DataFrame) -> DataFrame:
    """Rows (node, ends_sha256) for nodes at which conversations end: SHA-256 of their ids,
    ascending and joined by commas.  Ids are first joined in ranges, so the task that
    digests a node with many of them reads few rows and holds one at a time."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for *own, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if own != node:
                    if state:
                        out.append([*node, state.hexdigest()])
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*NODE, "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in [*node, state.hexdigest()]], [*NODE, "ends_sha256"])

    part = F.floor(F.col("conv_id") / IDS_PER_STRING).alias("part")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    parts = paths.where("ends").groupBy(*NODE, part).agg(F.array_join(ids, ",").alias("ids"))
    dealt = parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
    return dealt.mapInArrow(digest, "depth long, scale long, shift long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row per distinct sequence of first turns of the rebuilt conversations.

    A conversation is rebuilt from the first ``head`` turns of the conversation ``base``
    (both are columns over conv_id, ``head`` up to ``longest_head``) and its own turns after
    as many.  A base that is absent or shorter gives what it has.

    Columns: conv_id, the smallest member; depth; parent_conv_id (null for the root);
    n_convs, members; n_children; n_leaves, nodes without children in the subtree;
    saved_tokens, the bytes of repeated turns in the subtree that a trie stores once; and
    ends_sha256 over the ids of the members that end here.  Repeated rows are turns of
    their own.  No conversations give no rows."""
    spark = conversations.sparkSession
    for seed in range(8):
        turns = stored_turns(conversations, seed)
        where = scratch_path(spark, "prefixes")
        prefixes(turns, base, head, longest_head).write.parquet(where)
        paths = spark.read.parquet(where)
        ref = F.col("ref_conv").cast("decimal(38,0)") * (1 << 40) + F.col("ref_position")
        where = scratch_path(spark, "trie-nodes")
        paths.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"), F.count_if("ends").alias("n_ends"),
            F.min_by("before", "conv_id").alias("before"), F.max("up_scale").alias("up_scale"), F.max("up_shift").alias("up_shift"),
            F.min(ref).alias("first_ref"), F.max(ref).alias("last_ref")).write.parquet(where)
        nodes = spark.read.parquet(where)
        if unequal_nodes(paths, nodes, turns).isEmpty():
            break
    else:
        raise RuntimeError("fingerprints of different turns collide under every seed")

    # From which depth a conversation represents its nodes, and the bytes that it shares above.
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.min("before").alias("shared"),
                                       F.count_if(F.expr("n_ends = n_convs")).alias("leaves"))
    members = paths.where("ends").select("conv_id", F.col("depth").alias("length"), (F.col("before") + F.col("n_bytes")).alias("total"))
    members = members.join(own, "conv_id", "left").select(
        "conv_id", "length", F.coalesce("shared", "total").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves"),
        F.coalesce("own_from", F.col("length") + 1).alias("own_from"))
    sums = paths.select("conv_id", *NODE, "before").join(members, "conv_id").groupBy(*NODE).agg(
        F.count_if(F.expr("own_from <= depth + 1 and depth < length")).alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("scale").alias("up_scale"), F.col("shift").alias("up_shift"),
                           F.col("conv_id").alias("parent_conv_id"))
    found = nodes.select("conv_id", *NODE, "up_scale", "up_shift", "n_convs").join(sums, NODE).join(end_digests(paths), NODE, "left")
    return found.join(parents, ["depth", "up_scale", "up_shift"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations.  Each takes 0 to 8 first turns, drawn by its id,
    from the conversation with the next lower id that is a multiple of five."""
    conv_id = F.col("conv_id")
    head = F.crc32(conv_id.cast("string").cast("binary")) % 9
    return prefix_trie(spark.read.parquet(table_path(data_dir, "conversations")), conv_id - conv_id % 5, head, 8)
