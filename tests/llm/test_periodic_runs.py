import random

from visitlake.llm.periodic_runs import find_repeating_runs, repeating_runs_digest, runs_of


def by_hand(words, least_words, least_periods):
    """Runs found by trying every period at every place."""
    found = set()
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(least_words, least_periods * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return sorted(found)


def test_runs_equal_trying_every_period():
    draw = random.Random(11)
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 5)):
            words = [b"%d" % draw.randint(0, draw.choice([1, 2, 5, 50])) for _ in range(draw.randint(0, 30))]
            if words:
                part = words[draw.randrange(len(words)) :][: draw.randint(1, 9)]
                words += [part[k % len(part)] for k in range(draw.randint(0, 50))] + words[: draw.randint(0, 5)]
            texts.append(words)
        for size in ((6, 4), (4, 2), (2, 2), (9, 3)):
            assert runs_of(texts, *size) == [by_hand(w, *size) for w in texts]


def test_runs_collapse_to_their_first_period(spark):
    # Made-up texts with planted repeats.
    rows = [(1, "go on  and on and on and on and on\nthen stop", 1), (2, "no no no no no", 2), (3, "no no no no no no", 3), (4, None, 4)]
    got = {r["doc_id"]: r for r in find_repeating_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()}
    assert [tuple(r) for r in got[1]["runs"]] == [(1, 9, 2)] and got[1]["collapsed"] == "go on and then stop"
    assert got[2]["runs"] == [] and got[2]["collapsed"] == "no no no no no"
    assert got[3]["collapsed"] == "no" and got[4]["collapsed"] == ""


def test_long_repeats_far_apart_and_the_strongest_run(spark):
    part = " ".join(f"w{k}" for k in range(3000))
    text = f"{' '.join([part] * 5)} {'a b ' * 6}{'c ' * 12}"
    got = repeating_runs_digest(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (got["n_runs"], got["start"], got["length"], got["period"], got["exponent_milli"]) == (3, 15012, 12, 1, 12000)


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert repeating_runs_digest(odd_docs).count() == odd_docs.count()
    assert repeating_runs_digest(no_docs).count() == 0
    assert set(odd_docs.columns) < set(find_repeating_runs(odd_docs).columns)
