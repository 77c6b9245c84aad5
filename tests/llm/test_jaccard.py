"""Test that the Jaccard similarity join matches a brute-force all-pairs comparison exactly."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    make_long_text,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_df
from tickloom.llm import queries, shingles, verification
from tickloom.llm.arrays import mix64
from tickloom.llm.components import connected_components
from tickloom.llm.jaccard import drop_near_duplicates, jaccard_classes
from tickloom.llm.shingles import prefix_signatures


def brute_force_clusters(texts, width, threshold):
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        n_shingles = max(len(words) - width + 1, bool(words))
        sets.append(
            {tuple(words[start : start + width]) for start in range(n_shingles)}
        )
    component_ids, degrees = list(range(len(sets))), [0] * len(sets)
    for (i, x), (j, y) in combinations(enumerate(sets), 2):
        if x and Fraction(len(x & y), len(x | y)) >= Fraction(str(threshold)):
            degrees[i] += 1
            degrees[j] += 1
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return list(
        zip(range(len(sets)), map(len, sets), component_ids, degrees, strict=True)
    )


def make_near_duplicate_texts(seed):
    """Generate near-duplicate chains and stars of varied text length, some sharing boilerplate."""
    rng = random.Random(seed)
    boilerplate, texts = generate_words(rng, 25), []
    for n_words, n_copies in [
        (1, 4),
        (5, 9),
        (9, 20),
        (30, 40),
        (66, 40),
        (130, 90),
        (600, 8),
    ]:
        variants = [generate_words(rng, n_words)]
        for _ in range(n_copies):
            words = list(rng.choice(variants))
            edit_pos = rng.randrange(len(words) + 1)
            words[edit_pos : edit_pos + rng.randrange(3)] = generate_words(
                rng, rng.randrange(3)
            )
            variants.append(words)
        texts += [
            " ".join(words + boilerplate * (rng.random() < 0.3)) for words in variants
        ]
    texts += [text.title() for text in rng.sample(texts, 10)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"), [(5, 0.8, 256), (2, 0.6, 7)]
)
def test_clusters_and_degrees_match_brute_force(
    spark, monkeypatch, width, threshold, block_sets
):
    monkeypatch.setattr(shingles, "CLASS_LIMITS", (3, 30))
    texts = make_near_duplicate_texts(width) + EDGE_CASE_TEXTS * 2
    clusters_df = jaccard_classes(documents(spark, texts), width, threshold, block_sets)
    assert_rows(clusters_df, brute_force_clusters(texts, width, threshold))


def compute_signatures(shingle_ids, frequencies, threshold):
    ordered = np.array(
        sorted(shingle_ids, key=lambda shingle: (frequencies[shingle], shingle))
    )
    return set(
        prefix_signatures(
            mix64(ordered + 1), frequencies[ordered], len(ordered), threshold
        )
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(17, 20), Fraction(1)])
def test_sets_at_threshold_share_a_signature(threshold):
    rng = random.Random(4)
    for _ in range(1_500):
        union_size = rng.choice([rng.randint(1, 20), rng.randint(1, 300)])
        weights = [rng.random() for _ in range(3)]
        frequencies = np.sort(rng.choices([2, 100, 5_000], weights, k=union_size))
        # Worst case for prefix filtering: the two sets differ in their rarest shingles.
        diff_size = int(union_size * (1 - threshold))
        only_x = set(rng.sample(range(diff_size), rng.choice([0, diff_size // 2])))
        x = only_x | set(range(diff_size, union_size))
        y = set(range(union_size)) - only_x
        assert compute_signatures(x, frequencies, threshold) & compute_signatures(
            y, frequencies, threshold
        )


def test_single_shared_frequent_shingle_yields_no_candidate_pair():
    x, y = {0, *range(1, 100)}, {0, *range(100, 199)}
    for frequency, is_candidate in [(2, True), (100, False)]:
        signatures = [
            compute_signatures(s, np.full(199, frequency), Fraction(4, 5))
            for s in (x, y)
        ]
        assert bool(signatures[0] & signatures[1]) == is_candidate


def test_intersection_sizes_accumulate_across_matrix_chunks(monkeypatch):
    def make_block(sets):
        metadata = dict.fromkeys(
            ["block", "set_id", "size", "copies"], range(len(sets))
        )
        return verification.unpack(
            verification.pack(pa.table(metadata | {"shingles": sets}))
        )[0]

    monkeypatch.setattr(verification, "MATRIX_ENTRIES", 50)
    rng = random.Random(11)
    sets = [rng.sample(range(-20, 20), rng.randrange(30)) for _ in range(20)]
    expected = [[len(set(x) & set(y)) for y in sets[9:]] for x in sets[:9]]
    assert (
        verification.intersection_sizes(
            make_block(sets[:9]), make_block(sets[9:])
        ).tolist()
        == expected
    )


def test_variants_cluster_directly_transitively_or_not_at_all(spark):
    direct, transitive, isolated = (
        " ".join(generate_words(random.Random(n), 44)) for n in range(3)
    )
    texts = [f"{direct} number{n // 2}" for n in range(9)] + [transitive]
    texts += [
        text + f" a{n} b{n} c{n}" * 3
        for text in (transitive, isolated)
        for n in range(4)
    ]
    expected = brute_force_clusters(texts, 5, 0.8)
    assert [row[3] for row in expected] == [8] * 9 + [4] + [1] * 4 + [0] * 4
    assert_rows(jaccard_classes(documents(spark, texts)), expected)


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(nodes, nodes[1:], strict=False),
        *((200, n) for n in range(100, 200)),
        (300, 300),
    ]
    expected = [(n, 0) for n in range(1, 40)] + [(n, 100) for n in range(101, 201)]
    assert_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    long_text = make_long_text(100_000)
    retained = [
        (1, long_text),
        (3, "a b"),
        (5, None),
        (6, None),
        (7, ""),
        (None, "a b"),
        (3, "other"),
    ]
    duplicates = [(2, f"{long_text} and more"), (4, "A  b"), (3, "a b")]
    extra_cols = ["size", "high", "found", "component_id", "stays"]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", retained + duplicates), extra_cols
    )
    assert_rows(
        drop_near_duplicates(docs),
        [(*row, *["mine"] * len(extra_cols)) for row in retained],
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard_classes(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard_classes(documents(spark, "a"), threshold=0)


def test_sample_clusters_match_sql(spark, sample_dir):
    clusters_df = queries.near_duplicate_clusters(spark, sample_dir)
    assert_matches_corpus_sql(
        clusters_df, queries.NEAR_DUPLICATE_CLASSES_SQL, sample_dir
    )
