"""SimHash fingerprints, covering tables and near-duplicate groups."""

import itertools
import random

import numpy as np
import xxhash

from claimspark.llm.simhash import covering_masks, fingerprint, near_duplicate_groups, without_near_duplicates


def plain_fingerprint(text, width=4):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_each_bit(odd_texts):
    for text in ("", "one", "A b c d", "a b c d e f a b c d", *(t or "" for t in odd_texts)):
        assert fingerprint(text.encode(), 4) == plain_fingerprint(text)


def test_every_pair_within_the_radius_agrees_under_some_mask():
    for radius in (1, 2, 4):
        masks = covering_masks(radius)
        places = itertools.combinations(range(64), radius) if radius < 3 else (random.Random(i).sample(range(64), radius) for i in range(5000))
        assert all(any(sum(1 << p for p in own) & m == 0 for m in masks) for own in places)


def test_groups_match_all_pairs(spark, nothing):
    draw = random.Random(2)
    base = [[f"w{draw.randrange(500)}" for _ in range(200)] for _ in range(15)]
    rows = []
    for i in range(150):
        words = list(draw.choice(base))
        for _ in range(draw.randrange(3)):
            words[draw.randrange(200)] = "new"
        rows.append((1000 - i, " ".join(words)))
    rows += [(2000, None), (2001, " "), (None, "alone"), (7, "alone"), (7, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    prints = np.array([fingerprint((t or "").encode(), 4) for _, t in rows], np.uint64)
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if int(prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
    smallest = {g: min((rows[i][0] if rows[i][0] is not None else -1) for i in range(len(rows)) if group[i] == g) for g in set(group)}
    expected = sorted((d or -1, smallest[group[i]]) for i, (d, _) in enumerate(rows))
    found = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or -1, -1 if r.component_id is None else r.component_id) for r in found) == expected
    kept = without_near_duplicates(docs).collect()
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept) == sorted(smallest.values())
    assert near_duplicate_groups(nothing).count() == 0 == without_near_duplicates(nothing).count()


def test_rows_keep_their_columns(documents):
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert 0 < kept.count() < documents.count()
