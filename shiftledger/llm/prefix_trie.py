"""Build a prefix trie of conversations using van Emde Boas recursion.

Sequences of height *h* are split at depth *h* / 2. The upper halves form one trie. The prefix at
each split point is identified by a hash, and the lower halves that share that hash form its forest.
Both subproblems have half the height, so they are split again together until only single edges
remain. The number of splits is logarithmic in the trie depth, and no parent-to-child traversal is
needed.

Subtree totals are then propagated upward. Each forest is aggregated by its split point's hash, and
the result is added to every node on the path through the upper trie to that split point. The
forests reached from a node cover its subtree exactly once, and all levels share one aggregation and
one join.

A prefix hash (the ``name`` column) is the XOR of the 128-bit hashes of each turn and its depth.
Equal prefixes therefore get the same hash wherever they are split, without a shared dictionary.
Turn text is dropped in the first step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.numeric import null_to_zero, total, integer_divide
from shiftledger.llm.digests import hash_ordered_chunks
from shiftledger.llm.tables import materialize_step, whole_text
from shiftledger.operators.ordered import with_row_numbers
from shiftledger.operators.skew import build_lookup_table

# Maximum number of conversation turns stored in one row. Must be a power of two.
MAX_TURNS_PER_ROW = 1024

# IDs of conversations that end at the same node are collected in chunks of at most this size.
_ID_RANGE_SIZE = 1 << 16

_HASH_FIELDS = ("high", "low")


def build_prefix_trie(
    turns_df: DataFrame,
    members_df: DataFrame | None = None,
    size: Column | None = None,
    row_turns: int = MAX_TURNS_PER_ROW,
) -> DataFrame:
    """Return one row per distinct conversation prefix, given ``conv_id, turn, role, text`` rows.

    A node is identified by its ``depth`` and the smallest ``conv_id`` that shares the prefix. It
    has ``parent_conv_id``, ``n_convs``, ``n_children``, and the subtree totals ``n_leaves`` and
    ``saved_tokens``. The latter is the total ``size`` of the turns that need no reprocessing when
    conversations share prefixes. ``size`` is an expression over ``turns_df`` and defaults to the
    text length in bytes. ``ends_sha256`` is the digest of the sorted, comma-separated IDs of the
    conversations that end at the node. The root has depth 0 and no parent.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and a hash of the text.
    Duplicate rows count as separate turns. A null role or text is treated as empty, text is never
    truncated, and rows with a null ID are dropped. ``members_df`` can supply ``conv_id`` values
    that have no turns. Other columns are ignored. If there are no conversations, the result is
    empty and has no root.
    """
    if row_turns.bit_count() != 1:
        raise ValueError("row_turns must be a power of two")
    sequences = materialize_step(
        _build_turn_sequences(turns_df, size, row_turns), "turn-sequences"
    )
    terminal_nodes = _find_terminal_nodes(sequences, members_df)
    (max_length,) = sequences.agg(F.max(F.col("offset") + F.size("turns"))).first()

    height = 1 << ((max_length or 1) - 1).bit_length()
    edges = _build_edges(
        _split_recursively(
            _build_initial_segments(sequences, terminal_nodes.drop("name")),
            sequences,
            height,
            row_turns,
        )
    )
    nodes = materialize_step(_build_nodes(edges), "trie-nodes")
    nodes_with_totals = materialize_step(
        _add_node_totals(nodes, edges, _hash_terminal_members(terminal_nodes)),
        "trie-totals",
    )
    return _add_parent_ids(nodes_with_totals).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _hash_struct(high: Column, low: Column) -> Column:
    return F.struct(high.alias("high"), low.alias("low"))


def _root_hash() -> Column:
    return _hash_struct(*[F.lit(0).cast("long")] * 2)


def _extend_hash(name: Column, other: Column) -> Column:
    """XOR the prefix hash ``name`` with the hash of the next turn or sequence of turns."""
    return _hash_struct(
        *(name[field].bitwiseXOR(other[field]) for field in _HASH_FIELDS)
    )


def _aggregate_turn_hashes() -> Column:
    """Return an aggregate expression that XORs the hashes in all ``turns`` arrays of a group."""
    row_hash = F.aggregate("turns", _root_hash(), _extend_hash)
    return _hash_struct(*(F.bit_xor(row_hash[field]) for field in _HASH_FIELDS))


def _build_turn_sequences(
    turns_df: DataFrame, size: Column | None, row_turns: int
) -> DataFrame:
    """Chunk each conversation into rows of hashed ``turns``, each starting at turn ``offset``."""
    role = whole_text("role")
    text = whole_text()
    depth = F.col("depth")
    hashed = turns_df.select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        F.xxhash64(role, text).alias("high"),
        F.xxhash64(F.lit(1), text, role).alias("low"),
        null_to_zero(F.octet_length(text) if size is None else size)
        .cast("long")
        .alias("size"),
    )
    hashed = materialize_step(hashed.filter(F.isnotnull("conv_id")), "hashed-turns")
    positional_hash = _hash_struct(
        F.xxhash64(depth, "high", "low"), F.xxhash64("low", "high", depth)
    )
    turn = F.struct(
        depth, positional_hash.withField("size", F.col("size")).alias("turn")
    )
    return (
        with_row_numbers(hashed, ["conv_id"], ["turn", "role", *_HASH_FIELDS], "depth")
        .groupBy(
            "conv_id",
            (integer_divide(depth - 1, row_turns) * row_turns).alias("offset"),
        )
        .agg(F.sort_array(F.collect_list(turn))["turn"].alias("turns"))
    )


def _find_terminal_nodes(
    sequences: DataFrame, members_df: DataFrame | None
) -> DataFrame:
    """Compute each conversation's ``length`` and terminal node hash (``name``) without splitting."""
    conv_turns = sequences.select("conv_id", "turns")
    if members_df is not None:
        conv_turns = conv_turns.union(
            members_df.select(F.col("conv_id").cast("long"), F.array()).dropna()
        )
    length = F.sum(F.size("turns")).alias("length")
    return build_lookup_table(
        conv_turns, ["conv_id"], length, _aggregate_turn_hashes().alias("name")
    )


def _build_initial_segments(sequences: DataFrame, lengths: DataFrame) -> DataFrame:
    """Build the unsplit segments that start the recursion.

    ``under`` lists the hashes of the split points whose forests contain the segment, nearest last.
    ``above`` lists the depths of the split points that the segment leads to in their upper tries.
    """
    return lengths.join(sequences, "conv_id", "left").withColumns(
        {
            "offset": null_to_zero("offset"),
            "under": F.array(_root_hash()),
            "above": F.array().cast("array<long>"),
        }
    )


def _split_recursively(
    segments: DataFrame, sequences: DataFrame, height: int, row_turns: int
) -> DataFrame:
    """Halve all subproblems of the given ``height`` and recurse on both halves together."""
    if height == 1:
        return segments
    half = height // 2
    if half < row_turns:
        halves = _split_within_rows(segments, half)
    else:
        halves = _split_between_rows(segments, sequences, half)
    return _split_recursively(halves, sequences, half, row_turns)


def _split_within_rows(segments: DataFrame, half: int) -> DataFrame:
    offset = F.col("offset")
    under = F.col("under")
    above = F.col("above")
    upper = F.slice("turns", 1, half)
    lower = F.slice("turns", half + 1, half)
    split_hash = F.aggregate(upper, F.element_at(under, -1), _extend_hash)

    def make_segment(*values: Column) -> Column:
        fields = ("offset", "turns", "under", "above")
        return F.struct(*(value.alias(field) for field, value in zip(fields, values)))

    halves = F.array(
        make_segment(offset, upper, under, F.array_append(above, offset + half)),
        make_segment(offset + half, lower, F.array_append(under, split_hash), above),
    )
    unsplit = F.array(make_segment(offset, F.col("turns"), under, above))
    return segments.select(
        "conv_id",
        "length",
        F.inline(F.when(F.size("turns") > half, halves).otherwise(unsplit)),
    )


def _split_between_rows(
    segments: DataFrame, sequences: DataFrame, half: int
) -> DataFrame:
    """Split at row boundaries, so that no task has to hold an entire long conversation."""
    offset = F.col("offset")
    under = F.col("under")
    above = F.col("above")
    split_depth = (integer_divide(offset, 2 * half) * 2 + 1) * half
    is_upper = offset < split_depth
    upper_hashes = build_lookup_table(
        sequences.filter(is_upper).withColumn("cut_depth", split_depth),
        ["conv_id", "cut_depth"],
        _aggregate_turn_hashes().alias("upper"),
    )
    split_hash = _extend_hash(F.element_at(under, -1), F.col("upper"))
    has_lower_half = is_upper & (split_depth < F.col("length"))
    return (
        segments.withColumn("cut_depth", split_depth)
        .join(upper_hashes, ["conv_id", "cut_depth"], "left")
        .withColumn(
            "under",
            F.when(is_upper, under).otherwise(F.array_append(under, split_hash)),
        )
        .withColumn(
            "above",
            F.when(has_lower_half, F.array_append(above, split_depth)).otherwise(above),
        )
        .select(segments.columns)
    )


def _build_edges(segments: DataFrame) -> DataFrame:
    """Expand single-turn segments to one row per conversation and node, including the root."""
    turn, under = F.get("turns", 0), F.col("under")

    def make_edge(
        depth: Column, name: Column, size: Column, under: Column, above: Column
    ) -> Column:
        values = {
            "depth": depth,
            "name": name,
            "size": size,
            "under": under,
            "above": above,
        }
        return F.struct(*(value.alias(field) for field, value in values.items()))

    zero = F.lit(0).cast("long")
    node_hash = _extend_hash(F.element_at(under, -1), turn)
    root_edge = make_edge(zero, _root_hash(), zero, F.slice(under, 1, 0), F.array(zero))
    node_edge = make_edge(
        F.col("offset") + 1, node_hash, turn["size"], under, F.col("above")
    )
    edges = F.array(
        F.when(F.col("offset") == 0, root_edge), F.when(turn.isNotNull(), node_edge)
    )
    return segments.select("conv_id", "length", F.inline(edges)).filter(
        F.isnotnull("depth")
    )


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Compute each node's own counts. Common prefixes are aggregated map-side before the shuffle."""
    n_convs = F.count("*")
    n_ending = F.count_if(F.col("depth") == F.col("length"))
    return edges.groupBy("name", "depth", "under").agg(
        F.min("conv_id").alias("conv_id"),
        n_convs.alias("n_convs"),
        (n_convs == n_ending).cast("long").alias("n_leaves"),
        ((n_convs - 1) * F.max("size")).alias("saved_tokens"),
    )


def _propagate_subtree_totals(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Emit each forest's totals once for every node on the path to its split point.

    The path is taken from the conversation with the smallest ID that continues into the forest.
    """
    is_child = F.col("level") == F.size("under") - 1
    forest_totals = (
        nodes.select("*", F.posexplode("under").alias("level", "cut"))
        .groupBy("cut")
        .agg(
            F.min("conv_id").alias("conv_id"),
            (F.min("depth") - 1).alias("cut_depth"),
            F.count_if(is_child).alias("n_children"),
            *_sum_exprs(["n_leaves", "saved_tokens"]),
        )
    )
    paths = edges.select(
        "conv_id", "depth", "name", F.explode("above").alias("cut_depth")
    )
    direct_children = F.when(F.col("depth") == F.col("cut_depth"), F.col("n_children"))
    return paths.join(forest_totals, ["conv_id", "cut_depth"]).select(
        "name", "n_leaves", "saved_tokens", direct_children.alias("n_children")
    )


def _sum_exprs(col_names: Sequence[str]) -> list[Column]:
    return [total(col_name).alias(col_name) for col_name in col_names]


def _hash_terminal_members(terminal_nodes: DataFrame) -> DataFrame:
    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    grouped = terminal_nodes.groupBy(
        "name", integer_divide("conv_id", _ID_RANGE_SIZE).alias("range")
    )
    id_chunks = grouped.agg(ids.alias("ends_sha256"))
    return hash_ordered_chunks(
        id_chunks, "name", "range", ["ends_sha256"], separator=","
    )


def _add_node_totals(
    nodes: DataFrame, edges: DataFrame, terminal_digests: DataFrame
) -> DataFrame:
    base_nodes = nodes.withColumn("parent", F.try_element_at("under", F.lit(-1))).drop(
        "under"
    )
    passthrough_cols = ("conv_id", "depth", "parent", "n_convs", "ends_sha256")
    return (
        base_nodes.unionByName(
            _propagate_subtree_totals(nodes, edges), allowMissingColumns=True
        )
        .unionByName(terminal_digests, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            *(F.max(col_name).alias(col_name) for col_name in passthrough_cols),
            *_sum_exprs(["n_children", "n_leaves", "saved_tokens"]),
        )
    )


def _add_parent_ids(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.

    The join key is salted to avoid skew, since the root can have one child per conversation.
    """
    n_salts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = nodes.withColumn("salt", F.pmod(F.col("name.low"), F.lit(n_salts)))
    parents = nodes.filter("n_children > 0").selectExpr(
        "name AS parent", "conv_id AS parent_conv_id"
    )
    parent_lookup = salted.select("parent", "salt").distinct().join(parents, "parent")
    return salted.join(parent_lookup, ["parent", "salt"], "left")
