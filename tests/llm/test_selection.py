"""Quality resampling, near duplicates, decontamination and source mixing on small tables, odd rows included.

All texts here are made up for the tests.
"""

import random

import numpy as np
import pytest

from ledgerline.llm import decontamination, mixing, quality, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "sun", "ve"]) for _ in range(rng.randint(1, 4))) for _ in range(count))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t) if t else None) for i, t, s in rows], DOCS)


def components_of(codes):
    """Smallest reachable id for each id, over codes that differ in at most three bits."""
    found = {i: i for i in codes}
    while True:
        new = {i: min(found[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3) for i in codes}
        if new == found:
            return found
        found = new


def test_near_duplicates_equal_brute_force(spark):
    base = words(1, 400).split()
    rows = [(n, words(n, 60), "a") for n in range(10, 60)]
    for n in range(100, 130):  # near copies, each with one word changed
        copy = list(base)
        copy[n] = "changed"
        rows.append((n, " ".join(copy), "a"))
    rows += [(200, None, "a"), (201, "", "a"), (202, " \n\t", "a"), (203, "one two", None), (204, "ONE  two", None), (205, words(5, 30000), "a")]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    codes = {i: r["fingerprint"] & (2**64 - 1) for i, r in found.items()}
    assert codes == {i: simhash.fingerprint_of((t or "").encode()) for i, t, _ in rows}
    assert {i: r["component_id"] for i, r in found.items()} == components_of(codes)
    assert codes[200] == 0 and found[202]["component_id"] == found[200]["component_id"] and found[204]["component_id"] == 203


def test_index_links_dense_groups_without_losing_any():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**48, 400, dtype=np.uint64) | np.uint64(5 << 48)
    flips = np.uint64(1) << rng.integers(0, 48, (300, 3), dtype=np.uint64)
    codes = np.unique(np.concatenate((codes, codes[:300] ^ flips[:, 0], codes[:300] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    labels = simhash.linked(codes)
    assert dict(enumerate(labels.tolist())) == components_of(dict(enumerate(codes.tolist())))


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "same text here again", "a"), (1, "same text here again", "b"), (7, words(7, 50), "a"), (7, words(7, 50), "a"), (None, "same text here again", "a")]
    kept = simhash.without_near_duplicates(documents(spark, rows))
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "7", "None"]
    assert simhash.without_near_duplicates(documents(spark, [])).count() == 0


def test_different_texts_under_one_id_are_judged_apart(spark):
    copied, alone, other, last = (words(n, 50) for n in range(4))
    rows = [(1, copied, "a"), (7, copied, "a"), (7, alone, "a"), (7, alone, "a"), (8, other, "a"), (8, last, "a"), (9, last, "a")]
    kept = simhash.without_near_duplicates(documents(spark, rows)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([(1, copied), (7, alone), (8, other), (8, last)])


def test_quality_keeps_prose_and_rejects_noise(spark):
    good = [(n, words(n, 150) + ".", "a") for n in range(300)]
    noise = [(n, " ".join(w + "$$$" for w in words(n, 150).split()), "a") for n in range(300, 360)]
    docs = documents(spark, good + noise + [(900, None, "a"), (901, "", None)]).selectExpr("*", "1 AS key")
    labels = spark.createDataFrame([(n, int(n < 300)) for n in range(0, 360, 2)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.resampled(docs, labels).collect()}
    assert len(kept & set(range(300))) >= 294 and len(kept & set(range(300, 360))) <= 2 and not kept & {900, 901}
    assert quality.resampled(docs.limit(0), labels).count() == 0


def test_kth_highest_is_exact(spark, monkeypatch):
    monkeypatch.setattr(quality, "_SETTLED", 10)
    values = [float(v) for v in range(1000)] + [500.0] * 5
    table = spark.createDataFrame([(v,) for v in values], "key double")
    for k in (1, 17, 500, 503, 1005):
        assert quality.kth_highest(table, k) == sorted(values, reverse=True)[k - 1]


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [(n, (words(1000 + n, 40) + ". The answer is " + words(2000 + n, 4) + ".").replace("e", "é")) for n in range(12)]
    benchmark = spark.createDataFrame([*items, (50, None), (51, " "), (None, "x")], "item_id long, text string")
    rows = [(n, words(n, 300), "a") for n in range(200)]
    held = {}
    for n in range(200, 230):
        item = items[n % 12]
        told = item[1].upper() if n % 2 else " ".join(w for k, w in enumerate(item[1].split()) if k % 8)  # shouted, or every eighth word lost
        rows.append((n, f"{words(n, 77)} {told} {words(n + 500, 90)}", "a"))
        held[n] = item[0]
    docs = documents(spark, [*rows, (300, None, "a"), (301, "", "a")])
    found = decontamination.leaks(docs, benchmark).collect()
    assert {r["doc_id"]: r["item_id"] for r in found} == held
    assert {r["doc_id"] for r in decontamination.without_leaks(docs, benchmark).collect()} == set(range(200)) | {300, 301}
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_only_as_a_whole(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_PASS_ITEMS", 2)
    items = [(1, "What is it?"), (2, "Name the largest moon."), (3, "Yes"), (4, words(3, 40))]
    texts = ["what was said is that it rained", "He asked: what is it, then?", "name of the largest of all, the moon", "", words(3, 40), f"{words(9, 70)} name the LARGEST moon"]
    found = decontamination.leaks(documents(spark, [(n, t, "a") for n, t in enumerate(texts)]), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (4, 4), (5, 2)}


def test_copies_are_found_among_thousands_of_items(spark):
    rng = random.Random(6)
    items = [(n, " ".join(f"term{rng.randrange(50_000)}" for _ in range(40))) for n in range(2500)]
    held = {n: 2 * n for n in range(1250)}
    docs = documents(spark, [(n, f"{words(n, 50 + n % 32)} {items[item][1]} {words(n + 500, 60)}", "a") for n, item in held.items()])
    found = decontamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == set(held.items())


def test_paraphrases_without_the_rare_words_are_found_at_every_offset(spark):
    rng = random.Random(7)
    frequent = sorted(set(words(1, 80).split()))
    body = [rng.choice(frequent) if n % 2 else f"rare{n}" for n in range(36)]
    answer = ". It is " + " ".join(rng.sample(frequent, 4)) + "."
    told = " ".join(w.replace("rare", "other") for w in body) + answer  # 24 of 42 words are left
    filler = [" ".join(rng.choices(frequent, k=200)).split() for _ in range(132)]
    rows = [(n, " ".join([*filler[n][: 64 + n], told, *filler[n][100:]]), "a") for n in range(32)]
    docs = documents(spark, rows + [(n, " ".join(filler[n]), "a") for n in range(32, 132)])
    found = decontamination.leaks(docs, spark.createDataFrame([(1, " ".join(body) + answer)], "item_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(32)) and all(0.5 <= r["overlap"] < 0.65 for r in found)


@pytest.mark.parametrize("a, b, length", [("abcde", "xaxcxe", 3), ("aaa", "aa", 2), ("abc", "", 0), ("", "abc", 0)])
def test_common_subsequence(a, b, length):
    assert decontamination.common_subsequence(list(map(ord, a)), list(map(ord, b))) == length


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(n, words(n, rng.randint(1, 80)), rng.choice(["a", "b", "b", "b", "b", "c", None])) for n in range(600)] + [(700, None, "a"), (701, "", "c")]
    docs = documents(spark, rows).selectExpr("*", "'x' AS block", "1 AS shard")
    plan = mixing.mix_plan(docs).collect()
    source = {i: s for i, _, s in rows}
    size = {s: sum(r["size"] for r in plan if source[r["doc_id"]] == s) for s in set(source.values())}
    whole, weights = sum(size.values()), {"a": 1, "b": 2, "c": 3, None: 1}
    level = {s: None for s in size}
    capped = set()
    while True:  # share what is left by weight until no source is above three times its size
        rest = whole - sum(3 * size[s] for s in capped)
        level = {s: 3 * size[s] if s in capped else rest * weights[s] / sum(w for t, w in weights.items() if t not in capped) for s in size}
        over = {s for s in size if level[s] > 3 * size[s] + 1e-9}
        if not over:
            break
        capped |= over
    for s in size:
        rows_of = [r for r in plan if source[r["doc_id"]] == s]
        assert {round(r["target"], 6) for r in rows_of} == {round(level[s], 6)} and {r["source_size"] for r in rows_of} == {size[s]}
        assert abs(sum(r["taken"] for r in rows_of) - level[s]) <= 10  # half the smallest block at most
    assert all(r["taken"] <= 3 * r["size"] for r in plan)
    assert sorted(map(str, mixing.mix_plan(docs).collect())) == sorted(map(str, plan))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r["shards"]) for r in plan)
    assert mixing.mix_plan(docs.limit(0)).count() == 0
