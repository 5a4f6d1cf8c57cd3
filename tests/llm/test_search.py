"""Spelling variants, nearest vectors and hard negatives against plain computations on rows made up for these tests."""

import math

import numpy as np
import pytest

from reelpulse.llm import hard_negatives, nearest_vectors, spelling_variants, vectors

NAN, INF = float("nan"), float("inf")


def _near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("part_words", [100, 3])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling_variants, "PART_WORDS", part_words)
    rng = np.random.default_rng(1)
    counts = {"".join(rng.choice(list("abé"), rng.integers(1, 7))): int(rng.choice([1, 2, 5, 25, 125])) for _ in range(150)}
    # Longer than a part may be, without white space, and near each other.
    counts |= {"ab" * 90: 50, "ab" * 90 + "b": 9, "a" + "ab" * 90: 10, "😀x": 7, "😁x": 7, "": 3, "Ab": 1}
    near = {w: [v for v in counts if w and v and v != w and _near(v, w)] for w in counts}
    best = {w: min(n, key=lambda v: (-counts[v], v)) for w, n in near.items() if n}
    forms = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}
    found = spelling_variants.spelling_variants(spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string"))
    rows = {r["word"]: r for r in found.collect()}
    assert len(rows) == len(counts) == found.count()
    for word, r in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        assert (r["form"], r["root"], r["n_near"], r["form_n"]) == (forms.get(word), root, len(near[word]), counts.get(forms.get(word)))


def test_no_words_have_no_variants(spark):
    runs = spark.createDataFrame([("seldom",), (None,), ("a",)], "word string")
    assert spelling_variants.spelling_variants(spelling_variants.count_words(runs)).count() == 0


@pytest.fixture(scope="module")
def embeddings(spark):
    """Clusters of vectors with whole components: many copies, ties, and rows that can't take part."""
    rng = np.random.default_rng(2)
    centres = rng.integers(-9, 10, (6, 5))
    rows = [(i, (centres[i % 6] + rng.integers(-2, 3, 5)).astype(float).tolist(), i % 3) for i in range(600)]
    rows += [(i, [7.0, -7.0, 7.0, 1.0, 0.0], i % 2) for i in range(600, 900)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0, None, 0.0, 0.0, 0.0], 1), (903, [NAN] * 5, 1), (904, [INF, 0.0, 0.0, 0.0, 0.0], 1)]
    odd += [(905, [0.0] * 5, 1), (None, [9.0] * 5, 1), (906, [9.0] * 5, None), rows[0], rows[0]]
    table = [(i, v, label, 0, "x", 0.5) for i, v, label in rows + odd]
    return spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, id int, part string, score double").cache()


def _usable(df, labelled):
    rows = {r["vec_id"]: (np.array(r["embedding"]), r["label"]) for r in df.collect() if r["vec_id"] is not None and r["embedding"] and None not in r["embedding"]}
    return {i: (v, label) for i, (v, label) in rows.items() if np.isfinite(v).all() and (label is not None if labelled else v.any())}


def test_nearest_vectors_reach_the_promised_recall(spark, embeddings, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "PART_ROWS", 50)
    rows = _usable(embeddings, False)
    queries = embeddings.filter("vec_id % 7 = 0 OR vec_id IS NULL")
    found = {}
    for r in nearest_vectors.nearest_vectors(embeddings, queries, k=10).orderBy("query_id", "rank").collect():
        assert r["score"] == rows[r["query_id"]][0] @ rows[r["id"]][0]
        found.setdefault(r["query_id"], []).append((-r["score"], r["id"]))
    asked = [i for i in rows if i % 7 == 0]
    assert sorted(found) == sorted(asked) and all(len(f) == 10 and f == sorted(f) for f in found.values())
    hits = 0
    for i in asked:
        best = sorted((-(rows[i][0] @ v), j) for j, (v, _) in rows.items() if j != i)[:10]
        hits += len({*best} & {*found[i]})
    assert hits >= 0.9 * 10 * len(asked)


def test_few_vectors_are_all_returned(spark, embeddings):
    few = embeddings.filter("vec_id < 4")
    assert nearest_vectors.nearest_vectors(few, few, k=20).count() == 4 * 3
    none = few.limit(0)
    assert nearest_vectors.nearest_vectors(none, none).count() == nearest_vectors.nearest_vectors(few, none).count() == 0
    assert hard_negatives.hard_negatives(none, none).count() == 0


def test_quantile_bounds_squared_normal_numbers():
    numbers = np.square(np.random.default_rng(3).standard_normal((100_000, 8))).sum(1)
    assert math.isclose((numbers <= nearest_vectors.chi_square_quantile(0.95, 8)).mean(), 0.95, abs_tol=0.005)


@pytest.mark.parametrize("width", [5, 1])
def test_hard_negatives_equal_a_comparison_with_all_rows(spark, embeddings, monkeypatch, width):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 300)
    df = embeddings.selectExpr("vec_id", f"slice(embedding, 1, {width}) AS embedding", "label", "id", "part", "score")
    rows, expected = _usable(df, True), []
    for i in [i for i in rows if i % 25 == 0]:
        vector, label = rows[i]
        order = sorted((-(vector @ v), j) for j, (v, _) in rows.items() if j != i)
        for less, p in [x for x in order if rows[x[1]][1] == label][:5]:
            inside = [x for x in order if rows[x[1]][1] != label and 30 * -less <= 100 * -x[0] <= 90 * -less][:10]
            expected += [(i, p, rank, j, -less, -score) for rank, (score, j) in enumerate(inside, 1)]
    found = hard_negatives.hard_negatives(df, df.filter("vec_id % 25 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def test_visits_cover_all_rows_within_their_bounds():
    points = np.random.default_rng(4).standard_normal((500, 6))
    books = [hard_negatives.fit_codebook(points[:, :3], 4), hard_negatives.fit_codebook(points[:, 3:], 4)]
    monotone, seen = INF, []
    for rows, scores, bound in hard_negatives.MultiIndex(points, books).visit(points[0]):
        assert (scores <= monotone).all() and np.allclose(scores, points[rows] @ points[0])
        monotone, seen = bound, [*seen, *rows]
    assert sorted(seen) == [*range(500)]


def test_usable_vectors_are_one_row_per_id(spark, embeddings):
    assert vectors.usable_vectors(embeddings, "vec_id", "embedding", ["label"]).count() == len(_usable(embeddings, True))
