"""Near-duplicate detection using an inverted index over MinHash signatures.

1. Collapse documents with identical shingle sets into one node. Index each node by its signature's tokens, where a
   token is a (position, value) pair.
2. Nodes that match in t of n positions must co-occur in one of their n - t + 1 shortest posting lists, so only that
   prefix is merged. Long lists, typically boilerplate, are skipped, and their collisions are counted from the
   signatures (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches", 2008).
3. Compare each node with the most central node in its lists. This connects even a huge group with one pair per member.
4. Split lists that still span several components into bounded tiles, skipping pairs within a component. Unfinished
   lists are reprocessed with higher tile and candidate limits until none remain, so the limits never drop an edge.

Candidate pairs become edges only after verification on their full shingle sets. Duplicate groups are the connected
components of that graph. Text is split into words on ASCII whitespace, and only A to Z are lowercased.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerspark.llm.bloom import build_bloom_predicate
from ledgerspark.llm.frames import (
    broadcast_if_small,
    map_batches,
    small_batches,
    select_text_columns,
)
from ledgerspark.llm.minhash import (
    MAX_SIGNATURE_LENGTH,
    SKETCH_TYPES,
    SimilarityConfig,
    merge_tiles,
    sketch,
)
from ledgerspark.llm.text import WHITE_SPACE
from ledgerspark.operators.graph import connected_components
from ledgerspark.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_from_counts,
    salted_join,
)
from ledgerspark.scratch import ScratchDir, materialize

# Approximate chunk size. Each tile holds two chunks.
CHUNK_NODES = 512
# Limit on chunks per posting list and candidates per node in the first pass over the tiles. Each later pass
# multiplies the limit by this factor.
EFFORT_FACTOR = 8


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and `kept` (whether the row has that id).

    Texts are never truncated. Null, empty and blank texts have no shingles and match nothing. Duplicate rows are all
    returned, with the same result. Rows with a null id are matched as usual, but are marked as kept only if every id
    in their group is null. Other columns are ignored. Empty input returns an empty result.
    """
    group_id = col("keeper.doc_id")
    group_cols = (
        group_id.alias("component_id"),
        col("doc_id").eqNullSafe(group_id).alias("kept"),
    )
    return _assign_representatives(docs, similarity).select(
        "doc_id", col("size").alias("n_shingles"), *group_cols
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns. Very few retained rows are shuffled.

    The row with the smallest id is kept, with nulls last. Different texts that share an id are evaluated separately,
    with ties broken by hash. Rows with the same id and text are deduplicated. Texts without words belong to no group
    and are all kept.
    """
    row_key = struct("doc_id", "row_hash")
    grouped = (
        _assign_representatives(docs, similarity)
        .filter("size > 0")
        .groupBy("doc_id", "row_hash")
    )
    stats = grouped.agg(
        count("*").alias("copies"),
        bool_or(col("keeper") != _dedup_sort_key()).alias("goes"),
    )
    duplicates = materialize(stats.filter("goes or copies > 1"))

    has_words = coalesce(
        col("text").cast("string").rlike(f"[^{WHITE_SPACE}]"), lit(False)
    ).alias("has_words")
    rows = docs.select(
        struct("*").alias("row"), col("doc_id").cast("long"), _row_hash(), has_words
    )
    is_candidate = col("has_words") & build_bloom_predicate(duplicates, col("row_hash"))
    candidates = (
        rows.filter(is_candidate)
        .groupBy(row_key.alias("identity"))
        .agg(F.first("row").alias("row"))
    )
    retained = candidates.join(
        duplicates.filter("goes").select(row_key.alias("identity")),
        "identity",
        "left_anti",
    )
    return rows.filter(~is_candidate).select("row.*").union(retained.select("row.*"))


def _row_hash() -> Column:
    """Hash the id and text into a selective join key, since ids alone may be null or duplicated."""
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string")).alias(
        "row_hash"
    )


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("is_anonymous"), "doc_id", "row_hash")


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `row_hash`, shingle set `size` and `keeper` (its group's smallest sort key)."""
    texts = select_text_columns(docs).select("*", _row_hash())
    with ScratchDir(docs.sparkSession) as scratch, small_batches(docs.sparkSession):
        sketches = scratch.save(_compute_sketches(texts, similarity, in_full=False))
        nodes = scratch.save(_deduplicate_sketches(sketches))
        postings = nodes.select("node", explode("signature").alias("token"))
        lengths = scratch.save(
            postings.groupBy("token")
            .agg(count("*").alias("length"))
            .filter("length > 1")
        )
        hot_tokens = find_hot_keys_from_counts(lengths, "token", "length")
        prefixes = scratch.save(
            _prefixes(
                salted_join(postings, lengths.hint("shuffle_hash"), hot_tokens),
                similarity,
            )
        )
        sets = scratch.save(
            _recompute_shingle_sets(
                texts, nodes.join(prefixes, "node", "left_semi"), similarity, scratch
            )
        )
        components = _PostingListMerger(
            prefixes, sets, hot_tokens, similarity, scratch
        ).components()
        return materialize(
            _resolve_representatives(sketches, nodes, components, scratch)
        )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, in_full: bool
) -> DataFrame:
    sketch_cols = SKETCH_TYPES if in_full else ("size", "digest", "signature")
    columns = [
        *texts.drop("text").dtypes,
        *((name, SKETCH_TYPES[name]) for name in sketch_cols),
    ]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns)
    return map_batches(
        texts, partial(sketch, similarity=similarity, in_full=in_full), schema
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    distinct = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min(_dedup_sort_key()).alias("rank"),
            count("*").alias("copies"),
            F.first("signature").alias("signature"),
        )
    )
    return distinct.withColumn("node", monotonically_increasing_id())


def _prefixes(shared_postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's shortest shared posting lists (`prefix`) and its centrality score (`typical`).

    Nodes in too few shared lists to reach the collision threshold are dropped.
    """
    shortest_first = sort_array(collect_list(struct("length", "token")))["token"]
    nodes = shared_postings.groupBy("node").agg(
        shortest_first.alias("tokens"), F.sum(log("length")).alias("typical")
    )
    # The rest of the prefix consists of singleton posting lists.
    prefix_length = size("tokens") - similarity.min_collisions + 1
    return nodes.filter(prefix_length > 0).select(
        "node", "typical", F.slice("tokens", 1, prefix_length).alias("prefix")
    )


def _recompute_shingle_sets(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Recompute the shingle sets of `nodes`, which is cheaper than storing them for the whole corpus."""
    node_keys = scratch.save(
        nodes.select("rank.row_hash", "node", col("digest").alias("wanted_digest"))
    )
    candidates = texts.filter(build_bloom_predicate(node_keys, col("row_hash")))
    matched = (
        candidates.select("row_hash", "text")
        .distinct()
        .join(node_keys, "row_hash")
        .drop("row_hash")
    )
    return (
        _compute_sketches(matched, similarity, in_full=True)
        .filter("digest = wanted_digest")
        .drop("digest", "wanted_digest")
    )


def _resolve_representatives(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame, scratch: ScratchDir
) -> DataFrame:
    by_component = nodes.join(components, "node").groupBy("component")
    representatives = scratch.save(
        by_component.agg(F.min("rank").alias("keeper"), count("*").alias("nodes"))
    )
    members = salted_join(
        components,
        representatives,
        find_hot_keys_from_counts(representatives, "component", "nodes"),
    )
    groups = nodes.join(members, "node", "left").select(
        "digest", coalesce("keeper", "rank").alias("keeper")
    )
    assigned = salted_join(
        sketches.filter("size > 0"),
        groups,
        find_hot_keys_from_counts(nodes, "digest", "copies"),
    )
    empty_docs = sketches.filter("size = 0").withColumn("keeper", _dedup_sort_key())
    return assigned.unionByName(empty_docs).select(
        "doc_id", "row_hash", "size", "keeper"
    )


class _PostingListMerger:
    """Finds near-duplicate edges among the nodes in `prefixes`. Pairs and edges are (`source`, `target`) rows."""

    def __init__(
        self,
        prefixes: DataFrame,
        sets: DataFrame,
        hot_tokens: HotKeys,
        similarity: SimilarityConfig,
        scratch: ScratchDir,
    ) -> None:
        self._prefixes = prefixes
        self._sets = sets
        self._hot_tokens = hot_tokens
        self._similarity = similarity
        self._save = scratch.save

    def components(self) -> DataFrame:
        """Return the connected `component` of every `node` that has an edge."""
        checked = self._save(self._with_leaders())
        edges = self._confirmed(checked)
        # Nodes with the same leader are known to be connected, which is enough to skip comparing them.
        groups = edges.toDF("node", "component")
        checked = checked.selectExpr(
            "least(source, target) as source", "greatest(source, target) as target"
        )
        limit, pending_tokens = EFFORT_FACTOR, None
        while pending_tokens is None or not pending_tokens.isEmpty():
            postings = self._postings(groups, pending_tokens)
            unresolved_lists = self._save(_find_unresolved_lists(postings))
            merge = partial(merge_tiles, similarity=self._similarity, quota=limit)
            tiles = self._tiles(postings, unresolved_lists, limit)
            candidates = self._save(
                map_batches(tiles, merge, "source long, target long, unfinished long")
            )
            pairs = self._save(candidates.drop("unfinished").subtract(checked))
            new_edges = pairs if pairs.isEmpty() else self._confirmed(pairs)
            checked = checked.union(pairs)
            edges = edges.union(new_edges)
            if pending_tokens is None or not new_edges.isEmpty():
                groups = self._save(
                    connected_components(edges).select("node", "component")
                )
            over_limit = unresolved_lists.filter(col("open_chunks") > limit).select(
                "token"
            )
            limit = limit * EFFORT_FACTOR
            pending_tokens = over_limit.union(candidates.select("unfinished").dropna())
        return groups

    def _with_leaders(self) -> DataFrame:
        """Pair each node with its leader, the most central node in any of its posting lists."""
        priority = struct("typical", "node").alias("standing")
        postings = self._prefixes.select(
            "node", priority, explode("prefix").alias("token")
        )
        leaders = self._save(
            postings.groupBy("token").agg(F.max("standing").alias("leader"))
        )
        joined = salted_join(
            postings, leaders, self._hot_tokens, spread_by=F.hash("node")
        )
        return (
            joined.groupBy("node")
            .agg(F.max("leader")["node"])
            .toDF("source", "target")
            .filter("source != target")
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs that meet both the signature collision threshold and the exact set similarity threshold."""

        def endpoint_sketch(side: str) -> Column:
            node_sketch = when(
                col("node") == col(side), struct("size", "signature", "shingles")
            )
            return F.first(node_sketch, ignorenulls=True).alias(f"at_{side}")

        def overlap(field: str) -> Column:
            return size(
                array_intersect(f"at_source.{field}", f"at_target.{field}")
            ).cast("long")

        endpoints = pairs.withColumn("node", explode(array("source", "target")))
        hot_nodes = find_hot_keys(endpoints, "node")
        joined = salted_join(
            broadcast_if_small(endpoints),
            self._sets,
            hot_nodes,
            spread_by=F.hash("source", "target"),
        )
        pair_sketches = joined.groupBy("source", "target").agg(
            endpoint_sketch("source"), endpoint_sketch("target")
        )
        signatures_match = overlap("signature") >= self._similarity.min_collisions
        is_similar = self._similarity.is_reached(
            overlap("shingles"), col("at_source.size") + col("at_target.size")
        )
        return self._save(
            pair_sketches.filter(signatures_match & is_similar).select(
                "source", "target"
            )
        )

    def _postings(self, groups: DataFrame, tokens: DataFrame | None) -> DataFrame:
        """Explode each node's prefix into postings, optionally filtered to `tokens`.

        `earlier` holds the signature positions of the preceding tokens in the prefix.
        """
        nodes = self._prefixes.join(groups, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        earlier = transform(
            F.slice("prefix", 1, "place"),
            lambda token: pmod(token, MAX_SIGNATURE_LENGTH).cast("short"),
        )
        postings = nodes.select("*", posexplode("prefix").alias("place", "token"))
        if tokens is not None:
            postings = salted_join(
                postings,
                tokens,
                self._hot_tokens,
                "left_semi",
                spread_by=F.hash("node"),
            )
        return postings.select("token", "node", "component", earlier.alias("earlier"))

    def _tiles(
        self, postings: DataFrame, unresolved_lists: DataFrame, limit: int
    ) -> DataFrame:
        """Pair each list's first `limit` open chunks with all its chunks, returning one row of `members` per tile."""
        node_hash = xxhash64("node")
        open_chunks = col("open_chunks")
        main_chunks = col("main_chunks")
        chunk = when(
            col("component") == col("main"), open_chunks + pmod(node_hash, main_chunks)
        )
        active_chunks = least(open_chunks, lit(limit))
        num_tiles = when(
            col("chunk") < active_chunks, open_chunks + main_chunks
        ).otherwise(active_chunks)
        first = least("chunk", "other")
        second = greatest("chunk", "other")
        is_probe = col("chunk") == when(second < open_chunks, second).otherwise(first)
        member = struct(
            "node",
            "component",
            "size",
            "signature",
            "bitmap",
            "earlier",
            is_probe.alias("probes"),
        )
        return (
            salted_join(
                postings, unresolved_lists, self._hot_tokens, spread_by=F.hash("node")
            )
            .join(self._sets.drop("shingles"), "node")
            .withColumn("chunk", chunk.otherwise(pmod(node_hash, open_chunks)))
            .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
            .groupBy("token", first, second)
            .agg(collect_list(member).alias("members"))
            .select("token", "members")
        )


def _find_unresolved_lists(postings: DataFrame) -> DataFrame:
    """Return the posting lists that span multiple components, with their chunk counts.

    Chunks of the largest (`main`) component are never compared with each other. All other nodes go into open chunks.
    """
    component_sizes = postings.groupBy("token", "component").agg(
        count("*").alias("nodes")
    )
    list_stats = component_sizes.groupBy("token").agg(
        max_by("component", "nodes").alias("main"),
        ceil(F.max("nodes") / CHUNK_NODES).alias("main_chunks"),
        ceil((F.sum("nodes") - F.max("nodes")) / CHUNK_NODES).alias("open_chunks"),
    )
    return list_stats.filter("open_chunks > 0")
