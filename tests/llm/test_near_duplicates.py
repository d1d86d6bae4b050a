"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from epiloom.llm.components import connected_components
from epiloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from epiloom.llm.weighted_minhash import Shingles, compute_band_keys, build_shingles
from tests.llm.corpus import EDGE_CASE_ROWS, normalize_rows, documents, random_text


def apply_random_edits(random, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[random.randrange(len(words))] = random_text(random, 1)
    return " ".join(words)


def brute_force(rows, config):
    texts = sorted({text or "" for _, text in rows})
    shingle_counts = {}
    shingles = {}
    bigram_counts = {}
    for text in texts:
        words = [
            word.lower()
            for word in re.findall(rb"[0-9A-Za-z\x80-\xff]+", text.encode())
        ]
        shingles[text] = [
            tuple(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, bool(words)))
        ]
        shingle_counts[text] = Counter(shingles[text])
        bigram_counts[text] = Counter(
            tuple(words[pos : pos + 2])
            for pos in range(max(len(words) - 1, bool(words)))
        )
    doc_freq = Counter(term for terms in shingle_counts.values() for term in terms)
    rare_threshold = max(config.rare_share * len(texts), config.rare_count)
    tfidf_weights = {
        text: Counter(
            {
                t: (1 + math.log(n))
                * math.log1p(len(texts) / max(doc_freq[t], rare_threshold))
                for t, n in terms.items()
            }
        )
        for text, terms in shingle_counts.items()
    }
    tf_weights, bigram_weights = {}, {}
    for text, terms in shingles.items():
        covered = {
            pos + offset
            for pos, term in enumerate(terms)
            if doc_freq[term] > rare_threshold
            for offset in range(5)
        }
        covered |= {
            pos
            for a, b in itertools.pairwise(sorted(covered))
            if b - a <= 6
            for pos in range(a, b)
        }
        is_copy = len(covered) / (len(terms) + 4) >= 0.9
        tf_weights[text] = Counter(
            {t: 1 + math.log(n) for t, n in shingle_counts[text].items() if is_copy}
        )
        bigram_weights[text] = Counter(
            {t: 1 + math.log(n) for t, n in bigram_counts[text].items() if is_copy}
        )

    def is_similar(left, right):
        return (
            not left.keys().isdisjoint(right)
            and (left & right).total() >= 0.8 * (left | right).total()
        )

    clusters = {text: {text} for text in texts}
    for a, b in itertools.combinations(texts, 2):
        if (
            is_similar(tfidf_weights[a], tfidf_weights[b])
            or is_similar(tf_weights[a], tf_weights[b])
            or is_similar(bigram_weights[a], bigram_weights[b])
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        yield doc_id, min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        ), len(member_ids)


@pytest.fixture(scope="module")
def rows():
    random = Random(0)
    common_text = random_text(random, 150)
    footer = random_text(random, 60)
    edit_chain = [random_text(random, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(random, edit_chain[-1], 3))
    texts = [
        *edit_chain,
        *(
            apply_random_edits(random, common_text, random.randint(0, 5))
            for _ in range(70)
        ),
    ]
    texts += [
        f"{random_text(random, random.randint(3, 40))} {footer}" for _ in range(40)
    ]
    for n_words in (1, 4, 12, 30, 100, 400, 20_000):
        text = random_text(random, n_words)
        texts += [
            text,
            text,
            text.upper(),
            apply_random_edits(random, text, n_words // 100),
            apply_random_edits(random, text, 1 + n_words // 10),
        ]
    random.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(rare_count=10, tile_bytes=10_000)],
    ids=["defaults", "common and tiled"],
)
def test_clusters_match_brute_force(spark, rows, similarity):
    assert normalize_rows(
        cluster_near_duplicates(documents(spark, rows, digest=1), similarity)
    ) == normalize_rows(brute_force(rows, similarity))


@pytest.mark.parametrize("rare_count", [1, 10])
def test_joins_document_frequencies_when_too_large_to_broadcast(
    spark, rows, no_broadcasts, rare_count
):
    similarity = SimilarityConfig(rare_count=rare_count)
    assert normalize_rows(
        cluster_near_duplicates(documents(spark, rows), similarity)
    ) == normalize_rows(brute_force(rows, similarity))


def test_shared_footer_is_downweighted_even_in_small_fraction_of_corpus(spark):
    random = Random(2)
    footer = random_text(random, 170)
    texts = [f"{random_text(random, 20)} {footer}" for _ in range(300)] + [
        random_text(random, 6) for _ in range(20_000)
    ]
    assert (
        cluster_near_duplicates(documents(spark, enumerate(texts)))
        .filter("class_size > 1")
        .isEmpty()
    )


def test_finds_near_duplicates_in_large_cluster(spark):
    random = Random(3)
    original = random_text(random, 200)
    texts = [
        original,
        *(apply_random_edits(random, original, 3) for _ in range(1500)),
        *(random_text(random, 50) for _ in range(100)),
    ]
    cluster_ids = dict(
        cluster_near_duplicates(documents(spark, enumerate(texts)))
        .select("doc_id", "class_id")
        .collect()
    )
    assert cluster_ids == {
        doc_id: 0 if doc_id <= 1500 else doc_id for doc_id in range(len(texts))
    }


def test_assigns_copies_with_scattered_edits_to_their_large_cluster(spark):
    random = Random(4)
    originals = [random_text(random, 400), random_text(random, 400)]
    texts = [
        apply_random_edits(random, original, n % 19)
        for original in originals
        for n in range(200)
    ]
    texts += [f"{random_text(random, 100)} {originals[0]}" for _ in range(20)]
    cluster_ids = dict(
        cluster_near_duplicates(documents(spark, enumerate(texts)))
        .select("doc_id", "class_id")
        .collect()
    )
    assert cluster_ids == {
        doc_id: doc_id // 200 * 200 if doc_id < 400 else doc_id
        for doc_id in range(len(texts))
    }


def test_drop_duplicates_keeps_one_row_per_cluster_and_preserves_columns(
    spark, no_broadcasts
):
    random = Random(1)
    text = random_text(random, 300)
    other_text = random_text(random, 300)
    rows = [
        (7, text),
        (3, apply_random_edits(random, text, 2)),
        (5, text),
        (8, other_text),
        (8, other_text),
        (None, "alone"),
        (9, None),
        (10, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, class_id="mine", digest=2)
    )
    assert normalize_rows(deduplicated_df) == normalize_rows(
        (*rows[i], "web", "mine", 2) for i in (1, 3, 5, 6)
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("n_terms", [6, 300])
def test_minhash_collision_rate_approximates_weighted_jaccard(n_terms):
    random = np.random.default_rng(0)
    n_pairs = 300
    hashes = np.repeat(
        random.integers(0, 1 << 48, (n_pairs, n_terms)), 2, axis=0
    ).ravel()
    weights = random.uniform(0.2, 3, (n_pairs, 2, n_terms)).astype(np.float32)
    shingles = Shingles(
        hashes, np.ones(len(hashes)), np.arange(2 * n_pairs + 1) * n_terms
    )
    keys = compute_band_keys(shingles, weights.ravel(), n_bands=48, band_size=1)
    expected = (
        weights.min(axis=1).sum(axis=1) / weights.max(axis=1).sum(axis=1)
    ).mean()
    assert (keys[::2] == keys[1::2]).mean() == pytest.approx(expected, abs=0.04)


def test_shingles_ignore_case_and_punctuation_and_count_repeats():
    shingles = build_shingles(
        pa.array(["A b, c d e!", "a b c d e", None, "x y", "a a a a a a"]), 5
    )
    assert (
        shingles.offsets.tolist() == [0, 1, 2, 2, 3, 4]
        and shingles.hashes[0] == shingles.hashes[1]
    )
    assert shingles.counts.tolist() == [1, 1, 1, 2]


def test_connected_components_of_path_and_star_graphs(spark):
    path = list(range(60))
    Random(0).shuffle(path)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (7000, 7000),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(components_df.collect()) == dict.fromkeys(path, 0) | dict.fromkeys(
        [500, *range(100, 140)], 100
    )
