"""Near duplicates: groups equal those from comparing every pair of shingle sets."""

import random
import re

from farebox.llm.near_duplicates import near_duplicate_groups
from farebox.llm.tables import components


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(docs):
    sets = {i: shingles(t) for i, t in docs}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_matches_all_pairs(spark):
    draw = random.Random(3)
    docs = []
    for group in range(12):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.choice([30, 120, 400]))]
        for _ in range(draw.choice([1, 3, 60])):
            words = list(base)
            for _ in range(draw.randrange(1 + len(base) // 60)):
                words[draw.randrange(len(words))] = f"New{draw.randrange(99)}"
            docs.append(" ".join(words))
    draw.shuffle(docs)
    docs += [None, "", " \n", "one two", "One\ttwo", "one", docs[0], docs[0].upper(), "a " * 5000, "a " * 4000]
    docs = list(enumerate(docs))
    frame = spark.createDataFrame([(*d, "clash", 0) for d in docs], "doc_id long, text string, a string, id int")
    found = near_duplicate_groups(frame).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain(docs)


def test_no_documents_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None), (4, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str) == [
        (4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True), (None, 1, None, True)]


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(99, 98)], "a long, b long")
    assert {r.id: r.component for r in components(links).collect()} == {**{i: 1 for i in range(1, 61)}, 98: 98, 99: 98}


def test_pairs_in_a_crowd_of_similar_documents(spark):
    draw = random.Random(5)
    base, docs = [f"w{i}" for i in range(600)], []
    for i in range(1500):
        # Any two of these share about 0.77 of their shingles, but each has one copy that shares 0.87.
        words = list(base)
        for place in draw.sample(range(600), 8):
            words[place] = f"x{i}-{place}"
        near = list(words)
        for place in draw.sample(range(600), 8):
            near[place] = f"y{i}-{place}"
        docs += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(near))]
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i in range(3000)}
