import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import jaccard_join
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    similarity_components,
)
from riskloom.llm.set_trie import OrderedSet, SetTrie, merge_similar_groups
from tests.helpers import assert_rows_equal, create_df, settings
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    words,
)


def smallest_reachable(sets, percent):
    component_ids = {key: key for key in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * (
            len(sets[a]) + len(sets[b]) - len(sets[a] & sets[b])
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                key: min_id if value == max_id else value
                for key, value in component_ids.items()
            }
    return component_ids


def build_shingle_sets(rows, width):
    sets = {}
    for doc_id, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
        sets[doc_id] = {tuple(tokens[start : start + width]) for start in starts}
    sets.pop(None, None)
    return sets


def brute_force_clusters(rows, width=5, percent=80):
    sets = build_shingle_sets(rows, width)
    return [
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in smallest_reachable(sets, percent).items()
    ]


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(4)}"
    return edited


def generate_near_duplicates(rng):
    """Generate near-duplicates above and below the threshold, a chain of overlapping texts, and texts sharing a passage."""
    base_texts = [words(seed, 60 + 40 * seed) for seed in range(4)]
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 6))
        for base in base_texts
        for _ in range(30)
    ]
    texts += [words("chain", 400)[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        words("passage", 80) + words(f"own {length}", length)
        for length in range(0, 40, 2)
    ]
    texts += [words("edge", length) for length in (104, 84, 67)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts), -20))


def make_ordered_set(group, elements):
    return OrderedSet(
        group, len(elements), sorted(elements), list(range(len(elements), -1, -1))
    )


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), max_size=12),
    st.integers(1, 100),
)
def test_merge_similar_groups_matches_brute_force(sets, percent):
    ordered_sets = [make_ordered_set(i, elements) for i, elements in enumerate(sets)]
    expected = smallest_reachable(dict(enumerate(sets)), percent)
    assert merge_similar_groups(ordered_sets, ordered_sets, percent) == {
        key: root for key, root in expected.items() if key != root
    }


def test_trie_prunes_subtrees_below_threshold():
    indexed_sets = [
        make_ordered_set(i, {*range(i % 2 * 50, i % 2 * 50 + 20), 1_000 + i})
        for i in range(200)
    ]
    trie = SetTrie(indexed_sets, 80)
    assert not list(
        trie.similar(
            make_ordered_set(-1, {*range(5), *range(2_000, 2_016)}), lambda group: group
        )
    )
    assert trie.nodes_visited <= 3


def test_components_match_brute_force(spark):
    mixed_case_rows = [
        (2_000, "Émile ate THE pie"),
        (2_001, "Émile\tate the  pie\n"),
        (2_002, "émile ate the pie"),
    ]
    rows = [
        *generate_near_duplicates(random.Random(1)),
        *make_edge_case_rows(),
        *mixed_case_rows,
        (2_003, generate_text("long", 60_000) + " more"),
    ]
    assert_rows_equal(
        similarity_components(create_corpus_df(spark, rows)), brute_force_clusters(rows)
    )


def test_exact_pass_finds_all_links_across_small_tiles(spark, monkeypatch):
    original_anchor_tiles = jaccard_join._anchor_tiles
    monkeypatch.setattr(
        jaccard_join,
        "_anchor_tiles",
        lambda *args: original_anchor_tiles(*args).filter("set_id % 3 = 0"),
    )
    rng = random.Random(2)
    small_vocab_rows = (
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(1, 12))))
        for doc_id in range(500, 600)
    )
    rows = [*generate_near_duplicates(rng), *small_vocab_rows]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        components_df = similarity_components(
            create_corpus_df(spark, rows),
            JaccardJoinConfig(2, 88, tile_sets=4, tile_tokens=100),
        )
        assert_rows_equal(components_df, brute_force_clusters(rows, 2, 88))


def test_link_counts_match_brute_force_across_small_tiles(spark):
    rng = random.Random(3)
    small_vocab_rows = (
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(1, 12))))
        for doc_id in range(500, 600)
    )
    rows = [
        *generate_near_duplicates(rng),
        *small_vocab_rows,
        (700, ""),
        (701, ""),
        (702, None),
    ]
    rows += [
        *((800 + i, rows[i % 7][1]) for i in range(20)),
        rows[0],
        (None, rows[0][1]),
    ]
    sets = build_shingle_sets(rows, 2)
    n_links = {
        doc_id: (
            sum(
                100 * len(shingles & other) >= 80 * len(shingles | other)
                for other in sets.values()
            )
            - 1
            if shingles
            else 0
        )
        for doc_id, shingles in sets.items()
    }
    components_df = similarity_components(
        create_corpus_df(spark, rows),
        JaccardJoinConfig(2, 80, tile_sets=8),
        count_links=True,
    )
    assert_rows_equal(
        components_df,
        [(*row, n_links[row[0]]) for row in brute_force_clusters(rows, 2, 80)],
    )


def test_large_near_duplicate_cluster_scales_linearly_with_bounded_tiles(
    spark, monkeypatch
):
    original_link, tile_sizes = jaccard_join._link, []

    def link_spy(tiles_df, *args):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("tile").count().collect()
        )
        return original_link(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_link", link_spy)
    base_words = words("hot", 200)
    rows = [
        (n, " ".join([*base_words[: n % 200], f"own{n}", *base_words[n % 200 :]]))
        for n in range(1_500)
    ]
    components_df = similarity_components(
        create_corpus_df(spark, rows), JaccardJoinConfig(tile_sets=50)
    )
    assert components_df.filter("component_id = 0").count() == len(rows)
    assert max(tile_sizes) <= 100 and sum(tile_sizes) <= 3 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    expected_rows = [
        (1, generate_text(1, 200)),
        (4, generate_text(4)),
        (5, None),
        (6, ""),
        (None, generate_text(4)),
    ]
    duplicate_rows = [
        (2, generate_text(1, 200) + " more"),
        (3, generate_text(1, 200).upper()),
        expected_rows[1],
    ]
    deduped_rows = drop_near_duplicates(
        create_corpus_df(
            spark,
            [
                *expected_rows,
                *duplicate_rows,
                (7, generate_text(7)),
                (7, generate_text(8)),
            ],
        )
    ).collect()
    assert_rows_equal(
        [row for row in deduped_rows if row.doc_id != 7],
        [(*row, *CONFLICTING_COLUMNS) for row in expected_rows],
    )
    assert len(deduped_rows) == len(expected_rows) + 1


def test_empty_corpus_has_no_components(spark):
    assert similarity_components(create_corpus_df(spark, [])).count() == 0


def test_connected_components_label_paths_and_stars_with_min_node_id(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 150)),
        (500, 500),
        (None, 1),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 150), 999)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a long, b long", edges)), expected
    )


@pytest.mark.parametrize("settings_", [{"width": 0}, {"percent": 0}, {"percent": 101}])
def test_rejects_invalid_config(settings_):
    with pytest.raises(ValueError):
        JaccardJoinConfig(**settings_)
