"""Each operator against a brute-force version on small made-up rows, odd and empty tables included."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from visitlake.llm import (
    decontaminate,
    exact_dedup,
    fixity,
    language_model,
    packing,
    passage_dedup,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from visitlake.llm.elias_fano import EliasFano
from visitlake.llm.suffix_array import suffix_array


def texts(spark, *rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def made_up(words, seed=0, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def test_suffix_array_equals_sorted_suffixes():
    rng = np.random.default_rng(0)
    for n in [*range(30), 400]:
        text = rng.integers(1, 4, n)
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda k: text[k:].tolist())


@pytest.mark.parametrize("top", [3, 2**20, 2**63])
def test_elias_fano_round_trip_and_search(top):
    values = np.unique(np.random.default_rng(top % 97).integers(0, top, 500).astype(np.uint64))
    coded = EliasFano.from_buffer(EliasFano(values).to_bytes())
    assert (coded.decode() == values).all()
    assert (coded.find(values) == np.arange(len(values))).all()
    assert (coded.find(np.setdiff1d(np.arange(50, dtype=np.uint64), values)) == -1).all()


def test_exact_copies_keep_the_longest_original(spark):
    docs = texts(spark, "ab", "a b", " a b", "other", None, "")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.mark_copies(docs).collect()}
    assert got == {0: (2, 3), 1: (2, 3), 2: (2, 3), 3: (3, 1), 4: (4, 2), 5: (4, 2)}


def test_exact_copies_split_groups_whose_hashes_collide(spark):
    docs = texts(spark, "ab", "ba", "a b", "abc")
    got = {r["doc_id"]: r["keep_id"] for r in exact_dedup.mark_copies(docs, digest=lambda t: F.length(t).cast("string")).collect()}
    assert got == {0: 2, 1: 1, 2: 2, 3: 3}


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_group_stays_whatever_its_id(spark, stage):
    a, b, c, d = (made_up(200, k, 5000) for k in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (None, d), (7, d), (9, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in stage(spark, docs, "").collect()]
    assert sorted(kept, key=lambda r: r[1]) == sorted([(1, a), (None, b), (None, c), (7, d)], key=lambda r: r[1])


def test_near_links_connect_all_fingerprints_within_two_bits(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(63) for _ in range(50)}
    crowd = rng.getrandbits(63)  # more neighbours of one fingerprint than are compared in pairs
    prints |= {crowd ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a, 20)} | {crowd}
    found = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "p long"))
    labels = {r["node"]: r["label"] for r in simhash.star_components(found).collect()}
    want, order = {}, sorted(prints)
    for start in order:
        if start not in want:
            todo = [start]
            while todo:
                at = todo.pop()
                if at not in want:
                    want[at] = start
                    todo += [p for p in order if (p ^ at).bit_count() <= 2]
    assert {p: labels.get(p, p) for p in prints} == want


def test_decontamination_in_blocks_equals_one_pass_and_cuts_passages(spark):
    item = made_up(40, 1)
    docs = texts(spark, f"{made_up(30, 2)} {item.upper()} {made_up(30, 3)}", made_up(60, 4), "tiny item!", None)
    benchmark = spark.createDataFrame([("a", item), ("b", "tiny item"), ("c", ""), ("d", None)], "item_id string, text string")
    whole = decontaminate.find_benchmark_passages(docs, benchmark).orderBy("doc_id")
    parts = decontaminate.find_benchmark_passages(docs, benchmark, block_bytes=100).orderBy("doc_id")
    assert whole.collect() == parts.collect()
    rows = whole.collect()
    assert [(r["n_words"], [tuple(h) for h in r["hits"]], r["items"]) for r in rows] == [
        (100, [(30, 70)], ["a"]), (60, [], []), (2, [(0, 2)], ["b"]), (0, [], [])
    ]
    cut = {r["doc_id"]: r["text"] for r in decontaminate.without_hits(whole).collect()}
    assert cut[0] == f"{made_up(30, 2)}  {made_up(30, 3)}" and cut[2] == "!"


def test_passages_are_removed_from_later_documents_only(spark):
    shared, other = made_up(30, 5), made_up(30, 6)
    rows = [f"first {shared} end", f"x{shared}y{other}", other + other, "é" * 60, "é" * 60, None, made_up(9, 7)]
    got = passage_dedup.remove_repeated_passages(texts(spark, *rows), chunk_bytes=200).collect()
    seen = set()
    for row, text in zip(sorted(got, key=lambda r: r["doc_id"]), rows):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        covered = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        assert bytes(row["kept"]) == bytes(b for k, b in enumerate(data) if k not in covered)
        assert sum(r["last"] - r["first"] for r in row["removed"]) == len(covered)


def test_shards_have_exact_sizes_and_every_row_once(spark):
    docs = spark.range(1003).selectExpr("id as doc_id", "'t' as text").repartition(5)
    rows = sharding.shuffle_into_shards(docs, 4, block_rows=60).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert sorted(sizes.values()) == [250, 251, 251, 251] and len({r["doc_id"] for r in rows}) == 1003
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_large_hypergeometric_draws_follow_the_law():
    rng = np.random.default_rng(0)
    draws = [sharding.draw_hypergeometric(rng, 6 * 10**9, 4 * 10**9, 10**4) for _ in range(300)]
    assert abs(np.mean(draws) - 6000) < 15 and 35 < np.std(draws) < 65


def test_packing_reaches_the_bound_and_leaves_no_gaps(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    rows = packing.pack(pieces, 100, group_rows=700).collect()
    assert sorted(r["length"] for r in rows) == sorted(lengths)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 100 and len(ends) <= 1.02 * packing.least_bins(np.array(lengths), 100)
    assert packing.least_bins(np.array([51] * 7), 100) == 7


def test_token_ids_equal_the_tokenizer(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = packing.WordIds(path)
    for text in ["It's 3.5% of Σας ΟΔΟΣ, naïve İstanbul...", "e\u0301te\u0301\u00a0x\u2003y ,. a,.b", "don't\nSTOP  now ½ ② __x__"]:
        assert np.frombuffer(ids.of(text), "<u4").tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids


def test_maximal_passages_on_a_worked_example():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert toxicity.maximal_passages(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_maximal_passages_equal_the_best_parts_taken_one_after_another():
    def best_parts(scores, start=0):
        parts = [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        score, _, i, j = max(parts, default=(0, 0, 0, 0))
        if score <= 0:
            return []
        return best_parts(scores[:i], start) + [(start + i, start + j, score)] + best_parts(scores[j:], start + j)

    draw = random.Random(5)
    for _ in range(300):
        scores = [draw.choice([-1, 1]) * draw.randrange(1, 1 << 20) for _ in range(draw.randrange(14))]
        assert toxicity.maximal_passages(np.array(scores, float)) == best_parts(scores)


def test_maximal_passages_of_a_very_long_text():
    toxic_words = 200_000  # each further one starts from a lower total than all before it, then the totals rise
    scores = np.tile([1.0, -2.0], toxic_words)
    assert len(toxicity.maximal_passages(scores)) == toxic_words
    assert len(toxicity.maximal_passages(-scores[::-1])) > 0


def test_passages_of_words_seen_before_are_found():
    model = toxicity.ToxicityModel({b"aa": 4.0, b"bb": 3.0, b"cc": 5.0}, -0.1)
    gap = " x" * 90
    [(_, passages, _)] = model.judge([f"aa{gap} bb{gap} cc{gap} aa bb cc aa{gap} bb bb"])
    assert [(a, b, round(s, 6)) for a, b, s in passages] == [(0, 1, 4), (91, 92, 3), (182, 183, 5), (273, 277, 12), (367, 369, 3)]


def test_repeats_within_a_passage_count_once():
    draw = random.Random(3)
    for _ in range(300):
        worth = {b"a": 2.0, b"b": 3.5, b"c": 1.0, b"d": -1.5, b"e": -0.5}
        words = draw.choices(list(worth), k=draw.randrange(1, 14))
        parts = [words[i:j] for i in range(len(words)) for j in range(i + 1, len(words) + 1)]
        value = lambda part: sum(worth[w] if worth[w] < 0 or w not in part[:k] else -0.5 for k, w in enumerate(part))
        scores = np.array([worth[w] for w in words])
        for a, b, _ in toxicity.maximal_passages(scores):
            inside = [words[i:j] for i in range(a, b) for j in range(i + 1, b + 1)]
            assert toxicity.score_without_repeats(words[a:b], scores[a:b], -0.5) == pytest.approx(max(map(value, inside)))
        assert max((toxicity.score_without_repeats(words[a:b], scores[a:b], -0.5) for a, b, _ in toxicity.maximal_passages(scores)), default=0) == pytest.approx(max(0, *map(value, parts)))


def test_toxicity_finds_a_new_inflection(spark):
    bad = [f"{made_up(40, k)} grumblax{k % 9} {made_up(40, k + 999)}" for k in range(150)]  # an invented insult
    docs = texts(spark, *bad, *(made_up(80, 5000 + k) for k in range(600)))
    labels = docs.select("doc_id", (F.col("doc_id") < 150).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    new = texts(spark, f"{made_up(60, 1)} grumblaxity {made_up(20, 2)}", made_up(500, 3), None)
    a, b, c = (r["score"] for r in toxicity.score_toxicity(new, model).orderBy("doc_id").collect())
    assert a > 0.7 and b < 0.3 and c < 0.3


def test_urls_follow_rules_and_then_their_branch(spark):
    urls = [f"http://A.com/bad/{k}" for k in range(30)] + [f"http://a.com/good/{k}" for k in range(30)]
    urls += ["https://a.com/other?x=/bad/", "http://a.com", None, "no address", "x://b.a.com/bad/1#y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [url_filter.Rule("block", "a.com", "/bad/"), url_filter.Rule("allow", "a.com", "/good/"), url_filter.Rule("allow", "a.com", "/bad/7")]
    rows = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [rows[k]["verdict"] for k in (0, 7, 30, 64)] == ["block", "allow", "allow", "block"]
    assert [(r["host"], r["path"], r["rule"]) for r in rows[60:64]] == [("a.com", "/other", None), ("a.com", "", None), ("", "", None), ("", "", None)]


def test_each_decided_page_counts_once(spark):
    urls = [f"http://h{k}.com/good/a" for k in range(98)] + ["http://one.com/bad/a/b/c", "http://one.com/x/a/b/c"]
    urls += [f"http://two.com/{part}/p" for part in ["bad"] * 20 + ["good"] * 60 + ["new"]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [url_filter.Rule("block", "com", "/bad/"), url_filter.Rule("allow", "com", "/good/")]
    rows = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    others = (20 + 1) / (98 + 80 + 2)  # blocked pages of all other hosts
    assert [rows[k]["blocked_share"] for k in (98, 99)] == pytest.approx([(1 + 5 * others) / 6] * 2)
    host = 5 * (1 + 1) / (99 + 2)
    assert rows[-1]["blocked_share"] == pytest.approx((20 + host) / 85)
    assert rows[100]["blocked_share"] == pytest.approx((20 + 5 * host / 65) / 25)
    assert [rows[k]["verdict"] for k in (99, len(rows) - 1)] == ["allow", "allow"]


def test_branches_are_told_apart_at_any_depth(spark):
    urls = [f"http://a.com/a/b/c/d/e/{part}/{k}" for part in ("bad", "good") for k in "abcdefghijklmnopqrstuvwxyz"]
    pages = spark.createDataFrame([(k, u + end) for k, u in enumerate(urls) for end in ("/x", "/y")], "page_id long, url string")
    rules = [url_filter.Rule(v, "a.com", f"/a/b/c/d/e/{part}/{k}/x") for v, part in (("block", "bad"), ("allow", "good")) for k in "abcdefghijklmnopqrstuvwxyz"]
    judged = url_filter.judge_urls(pages, rules).where("rule is null")
    assert {tuple(r) for r in judged.select(F.col("url").contains("/bad/"), "verdict").collect()} == {(True, "block"), (False, "allow")}


def test_audit_names_exactly_the_damaged_records(spark):
    records = [(f, o * 10, o, f"r{f}{o}".encode()) for f in range(3) for o in range(200)]
    damaged = [r for r in records if r[:2] != (1, 50)] + [(2, 5, 999, b"new")]
    damaged = [(f, o, i, b"?" if (f, o) == (0, 1990) else d) for f, o, i, d in damaged]
    a, b = (spark.createDataFrame(r, "file long, offset long, record_id long, record binary") for r in (records, damaged))
    found = {tuple(r) for r in fixity.audit_replica(a, b, range_bytes=100, fanout=4).collect()}
    assert found == {(1, 50, 5, "missing"), (2, 5, 999, "added"), (0, 1990, 199, "changed")}
    assert fixity.audit_replica(a, a, range_bytes=100).count() == 0


def test_a_lost_record_is_one_fault_though_later_ones_move(spark):
    # Made-up records: some share an id or have none, and two of those are equal.
    rows = [(f, o, f"r{o}" * (1 + o % 7)) for f in range(2) for o in range(60)] + [(0, None, "x"), (0, None, "x"), (0, None, "yy"), (1, 7, "again")]
    kept = [r for r in rows if r != (0, 9, "r9r9r9")]
    kept.remove((0, None, "x"))
    kept[kept.index((1, 7, "again"))] = (1, 7, "agaim")
    a, b = (fixity.with_offsets(spark.createDataFrame(r, "file long, record_id long, record string").withColumn("record", F.col("record").cast("binary"))) for r in (rows, kept))
    found = fixity.audit_replica(a, b, range_bytes=40, fanout=3).drop("offset").collect()
    assert sorted(map(tuple, found), key=str) == [(0, 9, "missing"), (0, None, "missing"), (1, 7, "changed")]


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_equals_direct_counts(spark, order):
    docs = texts(spark, *(made_up(80, k, 30) for k in range(12)), "", None)
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") < 9, order=order, mass=5.0, chunk_bytes=900).collect()}
    tokens = {r["doc_id"]: [*(r["text"] or "").split(), "."] for r in docs.collect()}
    counts = Counter()
    padded = {k: [".", *t] for k, t in tokens.items()}
    for k in range(9):
        for n in range(1, order + 1):
            counts.update(tuple(padded[k][i - n + 1 : i + 1]) for i in range(1, len(padded[k])) if i - n + 1 >= 0)
    total = sum(len(tokens[k]) for k in range(9))
    floor = total + 0.5 * (sum(len(g) == 1 for g in counts) + 1)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / floor
        return (counts[gram] + 5 * chance(gram[1:])) / (counts[gram[:-1]] + 5)

    for k, own in padded.items():
        want = sum(np.log10(chance(tuple(own[max(0, i - order + 1) : i + 1]))) for i in range(1, len(own)))
        assert got[k]["score"] == pytest.approx(want, abs=1e-3 * len(own))
        assert got[k]["n_tokens"] == len(own) - 1 and got[k]["train_tokens"] == total


def test_language_model_looks_back_two_words(spark):
    docs = texts(spark, *["a b c", "x b d"] * 50, "a b c", "a b d")
    seen, new = language_model.score_texts(docs, F.col("doc_id") < 100).where("doc_id >= 100").orderBy("doc_id").collect()
    assert seen["score"] > new["score"] + 0.1


def operators(spark):
    items = spark.createDataFrame([("a", "same text here twice")], "item_id string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([(1, 0), (2, None), (3, 1)], "doc_id long, toxic int")
    return {
        "exact": exact_dedup.mark_copies,
        "near": simhash.near_duplicates,
        "benchmark": lambda d: decontaminate.find_benchmark_passages(d, items),
        "passages": passage_dedup.remove_repeated_passages,
        "shards": lambda d: sharding.shuffle_into_shards(d, 3),
        "pack": lambda d: packing.pack_documents(d, path, 10**6),
        "toxic": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, labels)),
        "model": lambda d: language_model.score_texts(d, F.lit(True)),
        "urls": lambda d: url_filter.judge_urls(d, url_filter.SITE_RULES, "text"),
        "archive": lambda d: fixity.archive_records(d, "doc_id", "text", "text"),
    }


@pytest.mark.parametrize("name", ["exact", "near", "benchmark", "passages", "shards", "pack", "toxic", "model", "urls", "archive"])
def test_odd_and_empty_tables(spark, odd_docs, no_docs, name):
    run = operators(spark)[name]
    assert len(run(odd_docs).collect()) == odd_docs.count()
    assert run(no_docs).collect() == []
