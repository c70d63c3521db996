"""Group near-duplicate documents using an inverted index on MinHash signature coordinates.

Each document is indexed under every (coordinate, value) posting of its signature, and a pair is a
candidate if it collides in enough postings. Two list-merging optimizations keep the cost linear
(Li et al., "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008):

* **Prefix filtering.** A candidate pair must share one of the rarest postings of both documents.
  Only those posting lists are merged; collisions in the long lists are counted from the signatures
  of the pairs found.
* **Skipping.** The members of a long posting list are first compared with its most central
  document, the leader. Pairs linked to the same leader are then skipped, which avoids an all-pairs
  comparison within a large group.

The remaining pairs of each list are processed in tiles of bounded size, and every candidate is
verified against the full shingle sets. Documents with identical sets are collapsed into one node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.llm import rows
from creasebook.llm.columns import ceil_div, index_array
from creasebook.llm.minhash import BOTH, LEFT, RIGHT, MinHash
from creasebook.operators.components import with_connected_component
from creasebook.operators.joins import join_lookup
from creasebook.sources.scratch import materialize

_KEY = "doc_id long, text_hash long"
_SIGNED = (
    f"{_KEY}, n_shingles long, set_digest binary, postings array<long>, marks binary"
)
_COLLIDED = f"tile long, node long, leader long, {_KEY}, partners array<long>"


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    leader_threshold: int = 32,
    tile_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are delimited by ASCII whitespace, with A-Z lowercased. A text shorter than one shingle
    counts as a single shingle. ``component_id`` is the minimum id in the row's connected component,
    and ``kept`` is true if it equals the row's own id. ``leader_threshold`` (the minimum length at
    which a posting list gets a leader) and ``tile_size`` affect performance but not the result.

    Null texts and texts with no words match nothing, and long texts are compared in full. Every
    input row is returned, including duplicates, and sharing an id does not link rows. A group whose
    ids are all null gets a null ``component_id``. Empty input produces empty output, and other
    columns are ignored.
    """
    grouped = _assign_groups(docs, minhash, leader_threshold, tile_size)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return join_lookup(grouped, component_ids, ["group"]).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    leader_threshold: int = 32,
    tile_size: int = 256,
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``group_near_duplicates``.

    The row with the minimum id is kept, with nulls last and ties broken by text hash. Rows with the
    same id and text are returned once.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *rows.DOC_KEY_COLUMNS
    )
    grouped = _assign_groups(docs, minhash, leader_threshold, tile_size)
    representatives = (
        grouped.groupBy("group").agg(F.min(sort_key).alias("first")).select("first.*")
    )
    return rows.fetch_packed_rows(representatives, rows.pack_rows(docs)).select("row.*")


def _assign_groups(
    docs: DataFrame, minhash: MinHash, leader_threshold: int, tile_size: int
) -> DataFrame:
    """Return the document key, ``n_shingles`` and a numeric ``group`` id for each row."""
    rows.configure_arrow_batch_size(docs.sparkSession)
    texts = rows.select_keyed_texts(docs)
    with_row_ids = texts.mapInArrow(minhash.sign, _SIGNED).withColumn(
        "entry", F.monotonically_increasing_id()
    )
    signatures = materialize(with_row_ids, "signatures")
    shingle_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("entry").alias("node"))
    )
    shingle_sets = materialize(shingle_sets, "shingle-sets")
    nodes = materialize(
        _build_prefixes(signatures, shingle_sets, minhash.min_matches), "prefixes"
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(tiles, nodes, texts, minhash)

    leader_edges = find_edges(_build_leader_tiles(nodes, leader_threshold, tile_size))
    with_leaders = nodes.join(leader_edges.toDF("leader", "node"), "node", "left")
    with_leaders = with_leaders.withColumn("leader", F.coalesce("leader", "node"))
    remaining_edges = find_edges(_build_posting_list_tiles(with_leaders, tile_size))

    doc_nodes = join_lookup(signatures, shingle_sets, ["set_digest"]).withColumn(
        "node", F.coalesce("node", "entry")
    )
    grouped = with_connected_component(
        doc_nodes, "node", leader_edges.union(remaining_edges), "group"
    )
    return grouped.select(*rows.DOC_KEY_COLUMNS, "n_shingles", "group")


def _build_prefixes(
    signatures: DataFrame, shingle_sets: DataFrame, min_matches: int
) -> DataFrame:
    """Return the nodes with enough shared postings to form a candidate pair, with their ``prefix``.

    The prefix lists the shared postings, rarest first. It omits the last ``min_matches - 1``, which
    are too few to produce a candidate on their own.
    """
    postings = signatures.select(
        F.col("entry").alias("node"), F.explode("postings").alias("posting")
    )
    list_lengths = (
        postings.groupBy("posting")
        .agg(F.count("*").alias("length"))
        .filter("length > 1")
    )
    shared_postings = (
        join_lookup(postings, list_lengths, ["posting"], "inner")
        .repartition("node")
        .groupBy("node")
        .agg(F.collect_list(F.struct("length", "posting")).alias("lists"))
        .filter(F.size("lists") >= min_matches)
    )
    rarest = F.slice(F.sort_array("lists"), 1, F.size("lists") - min_matches + 1)
    centrality = F.aggregate("rarest.length", F.lit(0.0), lambda acc, n: acc + F.log(n))
    prefixes = shared_postings.withColumn("rarest", rarest).select(
        "node", F.col("rarest.posting").alias("prefix"), centrality.alias("centrality")
    )
    node_attributes = signatures.select(
        F.col("entry").alias("node"), *rows.DOC_KEY_COLUMNS, "n_shingles", "marks"
    )
    return prefixes.join(shingle_sets.select("node"), "node", "left_semi").join(
        node_attributes, "node"
    )


def _tile_member_columns(
    tile: Column, side: Column, node: str, leader: str, rank: Column
) -> list[Column]:
    """Build a tile member's columns. ``rank`` is the index of the tile's posting in the prefix."""
    columns = {
        "tile": tile,
        "side": side,
        "node": F.col(node),
        "leader": F.col(leader),
        "rank": rank,
    }
    return [value.alias(name) for name, value in columns.items()]


def _build_leader_tiles(
    nodes: DataFrame, leader_threshold: int, tile_size: int
) -> DataFrame:
    """Build tiles that pair each member of a long posting list with its most central leader."""
    members = nodes.select("node", "centrality", F.explode("prefix").alias("posting"))
    list_stats = members.groupBy("posting").agg(
        F.max(F.struct("centrality", "node")).alias("head"),
        F.count("*").alias("length"),
    )
    followers = (
        join_lookup(
            members,
            list_stats.filter(F.col("length") >= leader_threshold),
            ["posting"],
            "inner",
        )
        .groupBy("node")
        .agg(F.max(F.struct("head", "length")).alias("best"))
        .select("node", F.col("best.head.node").alias("head"), "best.length")
        .filter("node != head")
    )
    salt = F.pmod(F.xxhash64("node"), ceil_div(F.col("length"), tile_size))
    tile = F.xxhash64("head", "length", salt)
    pair_members = F.array(
        F.struct(*_tile_member_columns(tile, F.lit(LEFT), "head", "head", F.lit(0))),
        F.struct(*_tile_member_columns(tile, F.lit(RIGHT), "node", "node", F.lit(0))),
    )
    return followers.select(F.inline(pair_members)).distinct()


def _build_posting_list_tiles(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that cover all pairs in each posting list, except pairs within its core.

    The core is the largest set of members that share a leader. Non-core members are hashed into the
    first ``outer`` blocks of the list and core members into the rest. A tile is a pair of blocks,
    at least one of which is an outer block.
    """
    members = nodes.select(
        "node", "leader", F.posexplode("prefix").alias("rank", "posting")
    )
    members = materialize(members, "prefix-lists")
    list_stats = (
        members.groupBy("posting", "leader")
        .agg(F.count("*").alias("n"))
        .groupBy("posting")
        .agg(F.sum("n").alias("length"), F.max(F.struct("n", "leader")).alias("core"))
        .filter("length > core.n")
        .select(
            "posting",
            F.col("core.leader").alias("core_leader"),
            ceil_div(F.col("length") - F.col("core.n"), tile_size).alias("outer"),
            ceil_div(F.col("core.n"), tile_size).alias("inner"),
        )
    )
    n_outer, n_inner, own_block, other_block = map(
        F.col, ("outer", "inner", "own", "other")
    )
    in_core = F.col("leader") == F.col("core_leader")
    node_hash = F.xxhash64("node")
    block = F.when(in_core, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    paired_blocks = index_array(F.when(in_core, n_outer).otherwise(n_outer + n_inner))
    tile = F.xxhash64(
        "posting", F.least(own_block, other_block), F.greatest(own_block, other_block)
    )
    side = (
        F.when(own_block == other_block, BOTH)
        .when(own_block < other_block, LEFT)
        .otherwise(RIGHT)
    )
    return (
        join_lookup(members, list_stats, ["posting"], "inner")
        .withColumn("own", block)
        .withColumn("other", F.explode(paired_blocks))
        .select(*_tile_member_columns(tile, side, "node", "leader", F.col("rank")))
    )


def _verify_candidate_pairs(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find candidate pairs by counting collisions per tile, then verify them against the texts.

    Each text is shuffled once to every tile in which it has a candidate pair.
    """
    members = tiles.join(nodes, "node").select(
        *(
            "tile",
            "side",
            "node",
            "leader",
            *rows.DOC_KEY_COLUMNS,
            "n_shingles",
            "marks",
        ),
        F.slice("prefix", 1, F.col("rank")).alias("rarer"),
    )
    by_tile = members.repartition("tile").sortWithinPartitions("tile", "side")
    candidates = materialize(
        by_tile.mapInArrow(minhash.collide, _COLLIDED), "collisions"
    )
    with_texts = join_lookup(
        candidates,
        _fetch_member_texts(candidates, texts),
        rows.DOC_KEY_COLUMNS,
        "inner",
    ).drop(*rows.DOC_KEY_COLUMNS)
    by_tile = with_texts.repartition("tile").sortWithinPartitions("tile", "node")
    return materialize(
        by_tile.mapInArrow(minhash.confirm, "node long, other long"), "links"
    )


def _fetch_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the document key and ``text`` once for each distinct key in ``members``.

    The prefilter saturates with millions of members. Non-member texts then pass it as false
    positives, but they are dropped after this one shuffle.
    """
    prefiltered = rows.prefilter_by_keys(
        texts, members, rows.DOC_KEY_COLUMNS
    ).withColumnRenamed("text", "row")
    return rows.fetch_packed_rows(
        members.select(*rows.DOC_KEY_COLUMNS).distinct(), prefiltered
    ).withColumnRenamed("row", "text")
