import numpy as np
import pytest

from tests.llm.support import label_components
from tripmart.llm import cross_polytope, linking
from tripmart.llm.cross_polytope import hadamard_transform
from tripmart.llm.embedding_duplicates import Settings, link_vectors

SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_anisotropic_vectors(directions, mean_cosine):
    """Build unit vectors with a shared component, mimicking the anisotropy of many encoders."""
    shared_component = np.full((len(directions), 1), mean_cosine**0.5)
    return np.hstack([shared_component, (1 - mean_cosine) ** 0.5 * directions])


def test_transform_matches_hadamard_matrix():
    expected = (
        np.array([[(-1) ** (i & j).bit_count() for i in range(16)] for j in range(16)])
        / 4
    )
    assert hadamard_transform(np.identity(16)) == pytest.approx(expected)


@pytest.mark.parametrize("dimensions", [20, 64, 300])
def test_pairs_at_threshold_share_bucket_and_unrelated_pairs_rarely_do(dimensions):
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.normal(size=(1000, dimensions)))
    index = cross_polytope.fit(vectors, len(vectors), 0.95, Settings().recall)
    buckets, near_dup_buckets = map(
        index.buckets, (vectors, make_vectors_at_cosine(vectors, 0.95, rng))
    )

    def collision_rate(other_buckets):
        return np.mean(
            [len(np.intersect1d(a, b)) > 0 for a, b in zip(buckets, other_buckets)]
        )

    assert collision_rate(near_dup_buckets) >= 0.99
    assert collision_rate(np.roll(buckets, 1, axis=0)) <= 0.005


@pytest.mark.parametrize("mean_cosine", [0.5, 0.75])
def test_anisotropic_vectors_have_high_recall_and_few_false_positives_across_sizes(
    mean_cosine,
):
    rng = np.random.default_rng(2)
    for num_vectors in (1000, 8000):
        directions = normalize_rows(rng.normal(size=(num_vectors, 63)))
        perturbed = make_vectors_at_cosine(
            directions[:500], (0.95 - mean_cosine) / (1 - mean_cosine), rng
        )
        vectors = make_anisotropic_vectors(directions, mean_cosine)
        near_dups = make_anisotropic_vectors(perturbed, mean_cosine)
        index = cross_polytope.fit(vectors[:1000], num_vectors, 0.95, Settings().recall)
        buckets, near_dup_buckets = map(index.buckets, (vectors, near_dups))
        assert (
            np.mean(
                [
                    len(np.intersect1d(a, b)) > 0
                    for a, b in zip(buckets, near_dup_buckets)
                ]
            )
            >= 0.99
        )
        bucket_sizes = np.unique(buckets, return_counts=True)[1]
        assert (bucket_sizes * (bucket_sizes - 1) // 2).sum() < 4 * num_vectors


def test_comparisons_scale_linearly_for_anisotropic_chain(spark, comparisons):
    def count_comparisons(chain_length):
        rng = np.random.default_rng(chain_length)
        chain = [normalize_rows(rng.normal(size=(1, 63)))]
        while len(chain) < chain_length:
            chain.append(make_vectors_at_cosine(chain[-1], 0.85, rng))
        vectors = make_anisotropic_vectors(np.vstack(chain), 0.75)
        expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
        comparisons.clear()
        embeddings_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
        actual = np.array(
            [row.n_links for row in sorted(link_vectors(embeddings_df).collect())]
        )
        assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()
        return sum(comparisons)

    assert count_comparisons(3000) < 2.5 * count_comparisons(1500)


def test_links_and_components_match_brute_force_across_multiple_tiles(spark):
    rng = np.random.default_rng(1)
    centres = normalize_rows(rng.normal(size=(60, 64)))
    cluster = make_vectors_at_cosine(np.repeat(centres[:1], 150, axis=0), 0.972, rng)
    chain = [centres[1:2]]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(chain[-1], 0.97, rng))
    below_threshold = make_vectors_at_cosine(centres[2:30], 0.9499, rng)
    vectors = rng.permutation(
        np.vstack(
            [centres, cluster, *chain, below_threshold, cluster[:3], 5 * cluster[:2]]
        )
    )
    adjacency = (
        normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    ) & ~np.identity(len(vectors), bool)
    components = label_components(len(vectors), np.argwhere(np.triu(adjacency)))
    embeddings_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    rows = link_vectors(embeddings_df, Settings(block_size=40 * 4096)).collect()
    assert sorted(map(tuple, rows)) == [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(vectors))
    ]


def test_only_boundary_vectors_of_near_duplicate_cluster_are_probed(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centre = normalize_rows(rng.normal(size=(1, 64)))
    core = make_vectors_at_cosine(np.repeat(centre, 300, axis=0), 0.999, rng)
    boundary = make_vectors_at_cosine(np.repeat(centre, 12, axis=0), 0.951, rng)
    vectors = np.vstack([core, boundary, core[:3], boundary[:3]])
    probe_counts = []
    original_compare = linking.compare_in_tiles

    def compare_spy(members_df, *args):
        probe_counts.append(members_df.filter("is_probe").count())
        return original_compare(members_df, *args)

    monkeypatch.setattr(linking, "compare_in_tiles", compare_spy)
    embeddings_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    rows = sorted(link_vectors(embeddings_df, Settings(block_size=40 * 4096)).collect())
    assert [row.n_links for row in rows] == list(
        (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    )
    assert probe_counts[-1] == len(boundary)


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
    ]
    rows += [(21, [1.0, 2.0, 0.0]), (22, [-1.0, -2.0])]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS kept"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 21, 22)]
    expected += [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)]
    assert sorted(
        repr(tuple(row)) for row in link_vectors(embeddings_df).collect()
    ) == sorted(map(repr, expected))
    assert link_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
