"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Identical shingle sets collapse into one node, which is indexed under each of its (coordinate,
value) pairs. Two nodes are candidates if they collide in at least T posting lists. With each node's
lists sorted by ascending length, such a pair must collide before the last T - 1 lists. Only that
prefix is merged (prefix filtering); the long lists are skipped, and their collisions are counted
from the signatures instead (Li, Lu and Lu, 2008). Candidates are verified against their full
shingle sets, once per pair and one tile at a time.

A large cluster of near duplicates only needs enough edges to be connected, so posting lists are
merged iteratively, in blocks of bounded size. Each iteration verifies a limited number of
candidates per component. The next skips pairs that are already connected and raises the limit,
until no candidates remain.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.llm.minhash import MinHashConfig
from shiftledger.llm.posting_lists import CANDIDATE_SCHEMA, merge_tiles
from shiftledger.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    build_document_key,
    deduplicate_packed_rows,
    pack_rows,
    release_shuffles,
    whole_text,
)
from shiftledger.operators.components import connected_components
from shiftledger.operators.skew import broadcast_if_small, build_lookup_table
from shiftledger.sources.workspace import materialize_as_parquet

# The expected number of postings in a block. A task compares at most two blocks at a time.
POSTINGS_PER_BLOCK = 256

_FIRST_QUOTA, _QUOTA_GROWTH = 2, 128
_MIXED_POOL = -1


def group_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    block: int = POSTINGS_PER_BLOCK,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the smallest id in the connected component, and the document with that id is
    kept. Texts without words never match, and long texts are not truncated. Duplicate rows all get
    the same result, while rows that share only an id are evaluated separately. Null ids sort last,
    so one is kept only if every id in its component is null.
    """
    representative_id = F.when(F.col("size") > 0, F.col("leader.doc_id")).otherwise(
        F.col("doc_id")
    )
    return _assign_representatives(docs, resemblance, block).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        representative_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(representative_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    block: int = POSTINGS_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, plus all rows without words.

    All columns are preserved. Among rows with the same id and text, the one whose remaining columns
    sort first as JSON is kept.
    """
    is_representative = (F.col("key_id") == F.col("leader.key_id")) & (
        F.col("key_hash") == F.col("leader.key_hash")
    )
    duplicate_keys = materialize_as_parquet(
        _assign_representatives(docs, resemblance, block)
        .filter(F.col("size") > 0)
        .groupBy(*DOCUMENT_KEY_COLUMNS, is_representative.alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1)),
        "duplicates",
    )
    rows = pack_rows(docs)
    unaffected_rows = rows.join(
        broadcast_if_small(duplicate_keys), DOCUMENT_KEY_COLUMNS, "left_anti"
    )
    repeated_rows = rows.join(
        broadcast_if_small(duplicate_keys.filter("leads")),
        DOCUMENT_KEY_COLUMNS,
        "left_semi",
    )
    return unaffected_rows.unionByName(
        deduplicate_packed_rows(repeated_rows, DOCUMENT_KEY_COLUMNS)
    ).select("row.*")


def _assign_representatives(
    docs: DataFrame, resemblance: MinHashConfig, block: int
) -> DataFrame:
    """Return each row's id, key and ``size``, with its group's representative as ``leader``."""
    texts = docs.select(
        F.col("doc_id").cast("long"), *build_document_key(), whole_text().alias("text")
    )
    signatures = materialize_as_parquet(
        texts.mapInArrow(
            resemblance.sign,
            "doc_id long, key_id long, key_hash long, "
            "size long, digest binary, signature array<long>, sketch binary",
        ).withColumn("node", F.monotonically_increasing_id()),
        "signatures",
    )
    first_doc = F.min(
        F.struct(
            F.col("doc_id").isNull().alias("unnamed"),
            "doc_id",
            *DOCUMENT_KEY_COLUMNS,
            "node",
        )
    )
    distinct_sets = materialize_as_parquet(
        signatures.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(first_doc.alias("first"), first_doc["node"].alias("node")),
        "shingle-sets",
    )
    excluded_nodes = materialize_as_parquet(
        signatures.join(distinct_sets, "node", "left_anti").select("node"),
        "exact-copies",
    )
    nodes = signatures.join(broadcast_if_small(excluded_nodes), "node", "left_anti")
    components = distinct_sets.join(
        _find_connected_components(docs, nodes, resemblance, block), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    representatives = build_lookup_table(
        components, ["component"], F.min("first").alias("leader")
    )
    digest_lookup = components.join(representatives, "component").select(
        "digest", "leader"
    )
    return signatures.select("doc_id", *DOCUMENT_KEY_COLUMNS, "size", "digest").join(
        digest_lookup, "digest", "left"
    )


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, resemblance: MinHashConfig, block: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares enough coordinates to have an edge."""
    postings = _build_prefix_postings(nodes, resemblance.least_matches)
    indexed_nodes = materialize_as_parquet(
        nodes.join(postings, "node", "left_semi").select(
            "node", *DOCUMENT_KEY_COLUMNS, "size", "sketch"
        ),
        "posted-sets",
    )
    maybe_broadcast = partial(broadcast_if_small, count=indexed_nodes.count())
    texts = materialize_as_parquet(
        docs.select(*build_document_key(), whole_text().alias("text"))
        .join(
            maybe_broadcast(indexed_nodes.select("node", *DOCUMENT_KEY_COLUMNS)),
            DOCUMENT_KEY_COLUMNS,
        )
        .groupBy("node")
        .agg(F.first("text").alias("text")),
        "posted-texts",
    )
    edges = tested_pairs = indexed_nodes.selectExpr("node AS a", "node AS b").limit(0)
    components = indexed_nodes.selectExpr(
        "node", "node AS component", f"{_MIXED_POOL}L AS pool"
    )
    quota, all_tiles = _FIRST_QUOTA, False
    while True:
        labelled_postings = postings.join(maybe_broadcast(components), "node")
        pools = _find_unresolved_pools(labelled_postings, block)
        num_pools, max_blocks = pools.agg(F.count("*"), F.max("blocks")).first()
        if not num_pools:
            break
        postings_with_sketches = labelled_postings.join(
            indexed_nodes.select("node", "size", "sketch"), "node"
        )
        tiles = _build_tiles(
            postings_with_sketches, broadcast_if_small(pools, num_pools), all_tiles
        )
        candidates = _find_nearest_candidates(tiles, resemblance, quota)
        (max_candidates,) = candidates.agg(F.max("place")).first()
        if max_candidates:
            pairs = _filter_untested_pairs(candidates, tested_pairs)
            tested_pairs = tested_pairs.union(pairs.drop("tile"))
            if not (new_edges := _confirmed(pairs, texts, resemblance)).isEmpty():
                edges = edges.unionByName(new_edges)
                components = _groups(indexed_nodes, edges, block)
        release_shuffles(docs.sparkSession)
        if max_candidates != quota and (all_tiles or max_blocks <= 2):
            break
        quota, all_tiles = quota * _QUOTA_GROWTH, True
    return components.drop("pool")


def _build_prefix_postings(nodes: DataFrame, min_matches: int) -> DataFrame:
    """Return ``(list, node)`` for each node's shared lists, except the ``min_matches - 1`` longest.

    A posting list's id is a hash of its members, so the many identical lists within a cluster are
    merged only once. Each posting also carries its node's ``earlier`` lists, so that a pair is
    processed in only one list.
    """
    spark = nodes.sparkSession
    postings = nodes.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    ).select("node", F.xxhash64("coordinate", "value").alias("token"))
    release_shuffles(spark)
    shared_lists = materialize_as_parquet(
        postings.groupBy("token")
        .agg(F.count("*").alias("length"), F.bit_xor(F.xxhash64("node")).alias("list"))
        .filter(F.col("length") > 1),
        "posting-lists",
    )
    release_shuffles(spark)
    prefix = F.slice(
        "lists", 1, F.greatest(F.size("lists") - min_matches + 1, F.lit(0))
    )
    prefix_postings = materialize_as_parquet(
        postings.join(shared_lists, "token")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("length", "list"))).alias("lists"))
        .withColumn("lists", F.array_distinct(prefix["list"]))
        .select("node", "lists", F.posexplode("lists").alias("place", "list"))
        .select("list", "node", F.slice("lists", 1, "place").alias("earlier")),
        "prefix-postings",
    )
    release_shuffles(spark)
    return prefix_postings


def _groups(nodes: DataFrame, edges: DataFrame, block: int) -> DataFrame:
    """Assign each node a ``component`` and a ``pool``.

    A component with at least ``block`` nodes gets its own pool; all others share the mixed pool.
    """
    components = connected_components(edges)
    component_sizes = build_lookup_table(
        components, ["component"], F.count("*").alias("nodes")
    )
    pool = F.when(F.col("nodes") >= block, F.col("component")).otherwise(_MIXED_POOL)
    assignments = nodes.join(
        components.join(component_sizes, "component"), "node", "left"
    ).select(
        "node", F.coalesce("component", "node").alias("component"), pool.alias("pool")
    )
    return materialize_as_parquet(assignments, "components")


def _find_unresolved_pools(postings: DataFrame, block: int) -> DataFrame:
    """Return ``(list, pool, blocks)`` for posting lists that still span multiple components."""
    list_window = Window.partitionBy("list")
    pools = (
        postings.groupBy("list", "pool")
        .agg(
            F.ceil(F.count("*") / block).alias("blocks"),
            F.min("component").alias("lowest"),
            F.max("component").alias("highest"),
        )
        .withColumn(
            "is_open",
            F.min("lowest").over(list_window) < F.max("highest").over(list_window),
        )
    )
    return materialize_as_parquet(
        pools.filter("is_open").select("list", "pool", "blocks"), "open-lists"
    )


def _build_tiles(postings: DataFrame, pools: DataFrame, all_tiles: bool) -> DataFrame:
    """Pair up each list's blocks into tiles to merge, skipping pairs within one large component.

    Unless ``all_tiles`` is set, only blocks with equal or adjacent indices are paired.
    """
    pool = F.col("pool")
    block = F.col("block")
    last_block = F.col("other_blocks") - 1
    posting = F.struct(
        "node",
        "component",
        (pool != _MIXED_POOL).alias("is_large"),
        "size",
        "sketch",
        "earlier",
    )
    adjacent_blocks = F.sequence(
        F.greatest(block - 1, F.lit(0)), F.least(block + 1, last_block)
    )
    paired_blocks = F.sequence(F.lit(0), last_block) if all_tiles else adjacent_blocks
    block_pair = F.array(F.array(pool, block), F.array("other_pool", "other_block"))
    return (
        postings.join(pools, ["list", "pool"])
        .groupBy(
            "list", "pool", F.pmod(F.xxhash64("list", "node"), "blocks").alias("block")
        )
        .agg(F.collect_list(posting).alias("postings"))
        .join(pools.toDF("list", "other_pool", "other_blocks"), "list")
        .filter((pool != F.col("other_pool")) | (pool == _MIXED_POOL))
        .withColumn("other_block", F.explode(paired_blocks))
        .groupBy("list", F.sort_array(block_pair).alias("corners"))
        .agg(F.collect_list("postings").alias("blocks"))
        .select(F.xxhash64("list", "corners").alias("tile"), "blocks")
    )


def _find_nearest_candidates(
    tiles: DataFrame, resemblance: MinHashConfig, quota: int
) -> DataFrame:
    """Return each component's nearest lower and higher candidates, up to ``quota`` per direction.

    Searching in both directions connects a cluster's components into a chain.
    """
    distance_window = Window.partitionBy("component", "upward").orderBy(
        "distance", "node", "other"
    )
    candidates = tiles.mapInArrow(
        partial(merge_tiles, resemblance, quota), CANDIDATE_SCHEMA
    )
    ranked = candidates.withColumn("place", F.row_number().over(distance_window))
    return materialize_as_parquet(ranked.filter(F.col("place") <= quota), "candidates")


def _filter_untested_pairs(candidates: DataFrame, tested_pairs: DataFrame) -> DataFrame:
    pair_key = F.least("node", "other").alias("a"), F.greatest("node", "other").alias(
        "b"
    )
    pairs = candidates.groupBy(*pair_key).agg(F.min("tile").alias("tile"))
    return materialize_as_parquet(
        pairs.join(tested_pairs, ["a", "b"], "left_anti"), "pairs"
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Return the candidate pairs that pass exact Jaccard verification.

    Each text is shuffled once per tile rather than once per pair.
    """
    nodes = pairs.selectExpr("tile", "stack(2, a, NULL, b, a) AS (node, partner)")
    adjacency = nodes.groupBy("tile", "node").agg(
        F.collect_list("partner").alias("partners")
    )
    tiles = (
        adjacency.join(texts, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return materialize_as_parquet(
        tiles.mapInArrow(resemblance.confirm, "a long, b long"), "links"
    )
