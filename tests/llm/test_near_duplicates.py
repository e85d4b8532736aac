"""Near-duplicate classes of large groups of edited copies, against a comparison of all pairs."""

import itertools

import numpy as np
import pytest

from lumen.llm import near_duplicates


def classes_by_all_pairs(texts):
    """Smallest id reachable from each id through links of 75 % of the five-word shingles."""
    sets = {i: {tuple(t[k:k + 5]) for k in range(max(1, len(t) - 4))} for i, t in texts.items()}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.mark.parametrize("seed", [1, 2])
def test_edited_copies_around_the_threshold(spark, seed):
    """Texts made up for the test: copies with so many edits that only some of them link."""
    rng = np.random.default_rng(seed)
    texts = {}
    for group, (size, copies) in enumerate([(120, 150), (40, 60), (300, 40)]):
        base = [f"g{group}w{i}" for i in range(size)]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.integers(0, size // 18)):
                at = int(rng.integers(0, len(text)))
                edit = rng.integers(0, 4)
                text[at:at + (edit > 0)] = [f"new{rng.integers(0, 40)}"] if edit < 3 else []
            if rng.random() < 0.1:
                text = text[:int(len(text) * rng.uniform(0.6, 1))]
            texts[int(rng.integers(0, 10**9))] = text
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()],
                                 "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    want = classes_by_all_pairs(texts)
    assert got == want
    assert len(set(want.values())) > 10
