"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from casewise.llm import simhash


def expected_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(prints: dict[int, int]) -> dict[int, int]:
    """The smallest id that each id reaches over pairs within two bits."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"Word{i}" for i in range(200)]
    texts: list[str | None] = [None, "", " \n", "one", "one two", "One TWO", "a\x00b c d e", "ä ö ü ß é"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=300)
        for _ in range(4):
            edited = list(base)
            for _ in range(rng.randrange(3)):
                edited[rng.randrange(len(edited))] = "changed"
            texts.append(rng.choice([" ", "\t\n"]).join(edited))
    texts.append(" ".join(rng.choices(vocabulary, k=60_000)))
    prints = {i: expected_fingerprint(t) for i, t in enumerate(texts)}
    least = expected_groups(prints)
    assert len(set(least.values())) < len(set(prints.values())), "some differing texts must be linked"

    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.simhash % (1 << 64) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == least


def test_crowded_places_lose_no_link(spark):
    rng = random.Random(5)
    start = rng.getrandbits(64)
    prints = {start}
    while len(prints) < 3 * simhash.PAIRED:  # all agree in their first 28 bits
        changed = start
        for _ in range(rng.randrange(1, 5)):
            changed ^= 1 << rng.randrange(28, 64)
        prints.add(changed)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "simhash long")).collect()
    least = {p: p for p in signed}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    assert least == expected_groups({p: p % (1 << 64) for p in signed})


def test_one_row_of_each_group_is_kept(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(7, text, "x"), (3, text, "y"), (3, text, "y"), (None, text, "z"), (9, "something else entirely", "x"), (None, None, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, row string"))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[4], rows[5]], key=str)
