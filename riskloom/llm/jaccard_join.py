"""Exact Jaccard similarity self-join of a corpus on word n-grams, using prefix trees.

1. Deduplicate documents with identical shingle sets into a single set.
2. Apply a prefix filter to prune sets with too many unique shingles to match any other. This removes most sets.
3. Sort the shingles of the remaining sets in a global order, rarest first.
4. Use prefix trees to connect sets that are likely to be similar. The cost is linear even for a very large
   cluster of near-duplicates.
5. Use prefix trees to check every unconnected pair that shares a prefix token, which makes the result exact.

Trees are built per tile of bounded size and emit only spanning edges, never all pairs. Shingles are compared
by 64-bit hash. Every step is materialized, so losing an executor only reruns that executor's tasks.

Per-document link counts take a separate pass, over tiles in which each pair of sets in a component is compared once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from riskloom.functions.sql import named_columns
from riskloom.llm.batches import TokenizedWords, map_to_rows, split_batches
from riskloom.llm.components import connected_components
from riskloom.llm.frames import releasing_shuffles, sanitize_text, with_group_totals
from riskloom.llm.link_counts import count_in_tiles
from riskloom.llm.set_trie import OrderedSet, merge_similar_groups
from riskloom.operators.records import bloom_filter_by_keys
from riskloom.session import materialize

# Extend prefixes by this percentage of the set size, so a shared boilerplate line alone does not pass the filter.
PREFIX_MARGIN_PERCENT = 8
# A token's low bits are a signature of the sets containing its shingles. The high bits hold their frequency class.
SIGNATURE_BITS = 57


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings. Documents are linked if their ``width``-word shingles have Jaccard similarity >= ``percent``%.

    Each side of a tile is limited to about ``tile_sets`` sets or ``tile_tokens`` tokens. Neither affects the result.
    """

    width: int = 5
    percent: int = 80
    tile_sets: int = 256
    tile_tokens: int = 250_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage within 1 to 100"
            )


def similarity_components(
    docs: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id``, the smallest id in the connected component, for each ``doc_id``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width is a single
    shingle, and a text with no words matches nothing. Rows with a null id are dropped. Rows that share an id are
    deduplicated, keeping the text with the greatest hash.

    ``count_links`` adds ``n_links``, the exact number of other documents linked to each one, including exact duplicates.
    Its cost is quadratic in the number of distinct texts in a cluster of near-duplicates.
    """
    return _compute_components(docs, join, count_links).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns. Rows with a null id are kept."""
    representatives = (
        _compute_components(docs, join)
        .filter("doc_id = component_id")
        .select("doc_id", col("text_hash").alias("chosen"))
    )
    hashed_docs = docs.select(
        "doc_id", struct("*").alias("row"), xxhash64(sanitize_text()).alias("text_hash")
    )
    deduplicated = (
        hashed_docs.join(representatives, "doc_id")
        .filter("text_hash >= chosen")
        .dropDuplicates(["doc_id"])
    )
    return deduplicated.select("row.*").unionByName(docs.filter("doc_id IS NULL"))


def _compute_components(
    docs: DataFrame, join: JaccardJoinConfig, count_links: bool = False
) -> DataFrame:
    valid_docs = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    texts = valid_docs.withColumn("text_hash", xxhash64("text"))
    with releasing_shuffles(docs.sparkSession):
        sketches = materialize(_build_shingle_sets(texts, join, only_prefix=True))
        members = materialize(_assign_set_ids(sketches))
        sets = _build_ordered_sets(
            texts, materialize(_find_candidate_sets(sketches, members, join)), join
        )
        initial_roots = connected_components(
            _link(_anchor_tiles(sets, join), sets, join)
        )
        remaining_edges = materialize(
            _link(_build_prefix_tiles(sets, initial_roots, join), sets, join)
        )
        roots = (
            initial_roots
            if remaining_edges.isEmpty()
            else connected_components(initial_roots.unionByName(remaining_edges))
        )
        doc_components = members.join(
            roots.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        columns = [
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, set_id) AS component_id",
            "text_hash",
        ]
        if count_links:
            doc_components = materialize(doc_components).join(
                _count_links(members, sets, roots, join), "set_id", "left"
            )
            columns.append("coalesce(n_links, 0) AS n_links")
    return doc_components.selectExpr(*columns)


def _count_links(
    members: DataFrame, sets: DataFrame, roots: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return the per-document ``n_links`` of each set that has any: exact duplicates plus documents in similar sets."""
    doc_counts = materialize(
        members.groupBy("set_id").agg(*named_columns(copies="count(*)"))
    )
    root_nodes = roots.selectExpr("root AS node", "root").distinct()
    set_roots = roots.unionByName(root_nodes).withColumnRenamed("node", "set_id")
    component_sets = materialize(
        sets.select("set_id", "load")
        .join(set_roots, "set_id")
        .join(doc_counts, "set_id")
    )
    component_loads = materialize(
        component_sets.groupBy("root").agg(*named_columns(total="sum(load)"))
    )
    block_cols = named_columns(
        own=_block("total"), other="explode(sequence(0L, ceil(total) - 1))"
    )
    tile_expr = "xxhash64(root, least(own, other), greatest(own, other)) AS tile"
    block_pairs = component_sets.join(component_loads, "root").select("*", *block_cols)
    tiles = block_pairs.selectExpr(
        tile_expr,
        "set_id",
        "copies",
        "own <= other AS `left`",
        "own >= other AS `right`",
    )
    tiled_sets = (
        tiles.join(sets.drop("load"), "set_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    near_counts = map_to_rows(
        tiled_sets,
        partial(count_in_tiles, percent=join.percent),
        "set_id long, n_links long",
    )
    exact_counts = doc_counts.filter("copies > 1").selectExpr(
        "set_id", "copies - 1 AS n_links"
    )
    return materialize(
        near_counts.unionByName(exact_counts)
        .groupBy("set_id")
        .agg(*named_columns(n_links="sum(n_links)"))
    )


def _build_shingle_sets(
    texts: DataFrame, join: JaccardJoinConfig, only_prefix: bool
) -> DataFrame:
    """Return the size, digest and sorted hashes of each text's shingle set. ``only_prefix`` truncates the hashes."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in split_batches(batches):
            sets = TokenizedWords(pc.ascii_lower(chunk["text"])).ngram_sets(join.width)
            for doc_id, text_hash, shingles in zip(
                chunk["doc_id"].to_pylist(), chunk["text_hash"].to_pylist(), sets
            ):
                size = len(shingles)
                prefix_length = (
                    (100 - join.percent) * size // 100
                    + PREFIX_MARGIN_PERCENT * size // 100
                    + 1
                )
                digest = xxhash.xxh3_128_digest(shingles.tobytes())
                yield doc_id, text_hash, size, digest, (
                    shingles[:prefix_length] if only_prefix else shingles
                )

    return map_to_rows(
        texts,
        shingle_batches,
        "doc_id long, text_hash long, size long, digest binary, shingles array<long>",
    )


def _assign_set_ids(sketches: DataFrame) -> DataFrame:
    """Assign each document a ``set_id``, the smallest id with an identical set. Empty sets are never merged."""
    dedup_aggs = named_columns(
        text_hash="max(text_hash)",
        size="max_by(size, text_hash)",
        digest="max_by(digest, text_hash)",
    )
    grouped = with_group_totals(
        sketches.groupBy("doc_id").agg(*dedup_aggs),
        ["digest"],
        "doc_id",
        first=("min", "doc_id"),
    )
    return grouped.selectExpr(
        "doc_id", "text_hash", "size", "if(size = 0, doc_id, first) AS set_id"
    )


def _find_candidate_sets(
    sketches: DataFrame, members: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Apply the prefix filter and return the distinct sets that could be similar to another set.

    At most (100 - percent)% of a set's shingles can be missing from a similar set. If both prefixes exceed that
    length by a margin, their overlap is at least the smaller margin (Wang, Li and Feng, 2012).
    """
    distinct_sets = members.filter("doc_id = set_id AND size > 0")
    prefixes = sketches.join(distinct_sets, ["doc_id", "text_hash"], "left_semi")
    by_shingle = prefixes.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        *named_columns(doc_id="min(doc_id)", last="max(doc_id)")
    ).filter("doc_id = last")
    prefix_length = f"least(size, {100 - join.percent} * size div 100 + {PREFIX_MARGIN_PERCENT} * size div 100 + 1)"
    min_overlap = (
        f"{PREFIX_MARGIN_PERCENT} * ({join.percent} * size div 100) div 100 + 1"
    )
    unique_counts = distinct_sets.join(
        unique_shingles.groupBy("doc_id").count(), "doc_id", "left"
    )
    return unique_counts.filter(
        f"{prefix_length} - coalesce(count, 0) >= {min_overlap}"
    ).select("doc_id", "text_hash")


def _build_ordered_sets(
    texts: DataFrame, candidates: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return each candidate's ``set_id``, ``size``, ``tokens``, ``rests`` (suffix sizes) and ``load`` (tile fraction).

    Shingles unique to one set sort first and cannot match, so they are only counted. Shingles that occur in exactly
    the same sets are merged into one weighted token, so a passage shared by two near-duplicates costs one token.
    """
    key_cols = ["doc_id", "text_hash"]
    candidate_texts = (
        bloom_filter_by_keys(texts, candidates, "doc_id")
        .join(candidates, key_cols, "left_semi")
        .dropDuplicates(key_cols)
    )
    full_sets = materialize(
        _build_shingle_sets(candidate_texts, join, only_prefix=False).selectExpr(
            "doc_id AS set_id", "size", "shingles"
        )
    )
    postings = full_sets.select("set_id", "size", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        *named_columns(n_sets="count(*)", signature="bit_xor(xxhash64(set_id))")
    )
    frequency_class = (
        f"shiftleft(least(floor(1.5 * log2(n_sets)), 63), {SIGNATURE_BITS})"
    )
    token_expr = f"{frequency_class} | shiftrightunsigned(signature, {64 - SIGNATURE_BITS}) AS token"
    # Materialize so adaptive query execution can split the skewed postings of a very common shingle.
    vocabulary = materialize(
        shingle_stats.filter("n_sets > 1").selectExpr("shingle", token_expr)
    )
    token_weights = (
        postings.join(vocabulary, "shingle").groupBy("set_id", "size", "token").count()
    )
    suffix_sizes = token_weights.withColumn(
        "rest", F.sum("count").over(Window.partitionBy("set_id").orderBy(desc("token")))
    )
    sets = suffix_sizes.groupBy("set_id", "size").agg(
        sort_array(collect_list(struct("token", "rest"))).alias("entries")
    )
    load_expr = f"greatest(1D / {join.tile_sets}, least(1D, size(entries) / {join.tile_tokens})) AS load"
    return materialize(
        sets.selectExpr(
            "set_id",
            "size",
            "entries.token AS tokens",
            "entries.rest AS rests",
            load_expr,
        )
    )


def _entries(sets: DataFrame) -> DataFrame:
    """Explode sets to one row per token, with the suffix size including it (``rest``) and excluding it (``after``)."""
    entry = inline(
        arrays_zip(
            "tokens", "rests", expr("array_append(slice(rests, 2, size(rests)), 0L)")
        )
    )
    return sets.select("*", entry.alias("token", "rest", "after")).drop(
        "tokens", "rests"
    )


def _block(load: str, *salt_cols: str) -> str:
    """Return a SQL expression that hashes a set into one of ``ceil(load)`` blocks, with a minimum of one block."""
    return f"pmod(xxhash64({', '.join(['set_id', *salt_cols])}), greatest(ceil({load}), 1))"


def _anchor_tiles(sets: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Assign each set to two tiles, using two MinHashes of the tokens that follow its prefix as anchors.

    Near-duplicates agree on those tokens, since edits sort earlier and common passages later. A hot anchor is
    split into blocks with two different salts, so components from different blocks overlap and can merge.
    """
    middle_tokens = _entries(
        sets.filter(f"100 * rests[0] >= {join.percent} * size")
    ).filter(
        f"100 * after < {join.percent} * size AND 200 * rest >= {join.percent} * size"
    )
    by_seed = middle_tokens.withColumn("way", explode(lit([0, 1]))).groupBy(
        "set_id", "load", "way"
    )
    anchors = materialize(
        by_seed.agg(*named_columns(token="min_by(token, xxhash64(token, way))"))
    )
    anchor_loads = materialize(
        anchors.groupBy("token").agg(*named_columns(total="sum(load)"))
    )
    tile_expr = f"xxhash64(token, {_block('total', 'way')}) AS tile"
    anchors_with_load = anchors.join(anchor_loads, "token")
    return anchors_with_load.selectExpr(
        tile_expr, "set_id", "set_id AS component", "true AS stored", "true AS probing"
    ).distinct()


def _build_prefix_tiles(
    sets: DataFrame, roots: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Build tiles so that every potentially similar pair of sets from different components shares a tile.

    If a token is the first one two sets share, one set's suffix size gives an upper bound, ``reach``, on the other's
    size. The smaller of two similar sets has ``reach >= size`` at that token, so only such sets are indexed in the
    tree. Each token's sets are split into blocks, and its largest component (``lead``) is never compared with itself.
    """
    percent = join.percent
    sets_with_roots = sets.join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    prefixes = _entries(sets_with_roots).filter(f"100 * rest >= {percent} * size")
    reach_expr = f"{100 + percent} * rest div {percent} - size AS reach"
    component_expr = "coalesce(root, set_id) AS component"
    entries = materialize(
        prefixes.selectExpr(
            "token", "set_id", "size", "load", reach_expr, component_expr
        )
    )

    component_aggs = named_columns(
        load="sum(load)",
        stored="sum(if(reach >= size, load, 0))",
        size="min(size)",
        reach="max(reach)",
    )
    component_stats = materialize(
        entries.groupBy("token", "component").agg(*component_aggs)
    )
    token_stats = component_stats.groupBy("token").agg(
        *named_columns(
            lead="max_by(component, struct(load, component))",
            n_parts="count(*)",
            any_stored="sum(stored) > 0",
        )
    )
    shared_tokens = materialize(
        token_stats.filter("n_parts > 1 AND any_stored").select("token", "lead")
    )
    grid_aggs = named_columns(
        smallest="min(size)",
        others_reach="max(if(component = lead, NULL, reach))",
        others_stored="ceil(sum(if(component = lead, 0, stored)))",
        others_probing="ceil(sum(if(component = lead, 0, load)))",
        lead_stored="ceil(sum(if(component = lead, stored, 0)))",
        lead_probing="ceil(sum(if(component = lead, load, 0)))",
    )
    grids = materialize(
        component_stats.join(shared_tokens, "token")
        .groupBy("token", "lead")
        .agg(*grid_aggs)
    )
    candidates = entries.join(grids, "token").filter(
        "reach >= smallest AND (component != lead OR size <= others_reach)"
    )
    stored_cells = candidates.filter("reach >= size").select(
        "*", *_get_tile_cells("stored", "probing")
    )
    cells = stored_cells.unionByName(
        candidates.select("*", *_get_tile_cells("probing", "stored"))
    )
    tile = xxhash64("token", "stored_block", "probing_block").alias("tile")
    role_flags = named_columns(
        stored="bool_or(role = 'stored')", probing="bool_or(role = 'probing')"
    )
    return cells.groupBy(tile, "set_id", "component").agg(*role_flags)


def _get_tile_cells(role: str, opposite_role: str) -> list[Column]:
    """Pair a set's block in ``role`` with each block of ``opposite_role``. The lead component's block ids are negative."""
    own_block = f"if(component = lead, -1 - {_block(f'lead_{role}')}, {_block(f'others_{role}')})"
    first_block = f"if(component = lead, 0, -lead_{opposite_role})"
    last_block = f"others_{opposite_role} - 1"
    opposite_blocks = f"explode(if({first_block} <= {last_block}, sequence({first_block}, {last_block}), NULL))"
    return named_columns(
        **{
            "role": f"'{role}'",
            f"{role}_block": own_block,
            f"{opposite_role}_block": opposite_blocks,
        }
    )


def _link(tiles: DataFrame, sets: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Build and probe one prefix tree per tile, and return edges between the components it connects."""
    tiled_sets = (
        tiles.join(sets.drop("load"), "set_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_to_rows(
        tiled_sets, partial(_link_tiles, percent=join.percent), "node long, root long"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[tuple[int, int]]:
    def iter_members() -> Iterator[tuple[int, bool, bool, OrderedSet]]:
        for batch in batches:
            scalar_cols = (
                batch[name].to_pylist()
                for name in ("tile", "stored", "probing", "component", "size")
            )
            for tile, stored, probing, component, size, tokens, suffix_sizes in zip(
                *scalar_cols, batch["tokens"], batch["rests"]
            ):
                list_fields = np.asarray(tokens.values).tolist(), [
                    *np.asarray(suffix_sizes.values).tolist(),
                    0,
                ]
                yield tile, stored, probing, OrderedSet(component, size, *list_fields)

    for _, tile_rows in groupby(iter_members(), itemgetter(0)):
        rows = list(tile_rows)
        stored_sets = [member for _, is_stored, _, member in rows if is_stored]
        yield from merge_similar_groups(
            stored_sets,
            [member for _, _, is_probing, member in rows if is_probing],
            percent,
        ).items()
