import random

from goldsmith.llm import decontamination as d


def made_up(spark):
    """Invented words; items copied into texts whole, in capitals, reworded, or half."""
    rng = random.Random(12)
    syllables = ["ka", "lo", "mi", "ten", "sur", "ba", "ri", "do"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.choice([1, 1, 2, 3, 4])))
    text = lambda n: [word() for _ in range(n)]
    items = [text(rng.randint(15, 55)) for _ in range(40)]
    docs, want = [], set()
    for i in range(600):
        words, item = text(rng.randint(0, 300)), rng.randrange(40)
        part = list(items[item])
        if i % 6 == 0:
            pass
        elif i % 6 == 1:
            part = [w.upper() + "," for w in part]
        elif i % 6 == 2:  # a paraphrase that keeps the answer: every sixth word is another
            part = [word() if j % 6 == 3 and j < len(part) - 5 else w for j, w in enumerate(part)]
        elif i % 6 == 3:
            part = part[:len(part) // 3]
        else:
            part = []
        at = rng.randint(0, len(words))
        docs.append((i, " ".join(words[:at] + part + words[at:]), "x"))
        if i % 6 < 3:
            want.add((i, item))
    benchmark = [(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, "")]
    return (spark.createDataFrame(docs, "doc_id long, text string, leaks string"),
            spark.createDataFrame(benchmark, "item_id long, text string"), want)


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    docs, benchmark, want = made_up(spark)
    rows = d.find_leaks(docs.repartition(3), benchmark).collect()
    got = {(r.doc_id, x.item_id) for r in rows for x in r._leaks}
    assert len(rows) == 600 and not got - want
    assert len(got) >= 0.97 * len(want)


def test_a_large_benchmark_is_searched_in_blocks(spark):
    docs, benchmark, want = made_up(spark)
    rows = d.find_leaks(docs, benchmark, together=9).collect()
    got = [(r.doc_id, x.item_id) for r in rows for x in r._leaks]
    assert len(rows) == 600 and len(got) == len(set(got)) and not set(got) - want
    assert len(got) >= 0.97 * len(want)


def test_common_subsequence():
    def slow(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            old = list(row)
            for j, y in enumerate(b):
                row[j + 1] = old[j] + 1 if x == y else max(row[j], old[j + 1])
        return row[-1]
    rng = random.Random(3)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 90))] for _ in range(2))
        assert d.common_subsequence(a, b) == slow(a, b)


def test_odd_rows(spark):
    item = "one leaked line of only a few quite plain words here"
    docs = spark.createDataFrame([(None, None), (1, ""), (2, item), (2, item), (None, item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (6, item), (None, "else")], "item_id long, text string")
    got = sorted((r.doc_id or 0, [x.item_id for x in r._leaks]) for r in d.find_leaks(docs, benchmark).collect())
    assert got == [(0, []), (0, [5, 6]), (1, []), (2, [5, 6]), (2, [5, 6])]
    assert d.find_leaks(docs.limit(0), benchmark).collect() == []
    assert all(not r._leaks for r in d.find_leaks(docs, benchmark.limit(0)).collect())


def filler(rng, n):
    return [rng.choice(["the", "of", "and", "in", "to", "is", "was", "for", "on", "with"]) if rng.random() < 0.5 else f"plain{rng.randrange(400)}" for _ in range(n)]


def test_a_leak_whose_rare_words_were_replaced(spark):
    """Invented texts: each item has two names and six other telling words, and a leak has other names, found nowhere else."""
    rng = random.Random(4)
    items, docs = [], [" ".join(filler(rng, 200)) for _ in range(300)]
    for i in range(20):
        telling = [f"topic{i}x{j}" for j in range(6)]
        words = filler(rng, 32)
        for w in telling:
            words.insert(rng.randrange(len(words)), w)
            for _ in range(10):
                docs[rng.randrange(300)] += f" {w} " + " ".join(filler(rng, 60))
        names = sorted(rng.sample(range(len(words)), 2))
        item, leak = ([f"{kind}{i}x{j}" if j in names else w for j, w in enumerate(words)] for kind in ("name", "other"))
        items.append((i, " ".join(item)))
        docs.append(" ".join(filler(rng, 70) + leak + filler(rng, 70)))
        if i % 2:  # the names of every second item stand in a copy of it, too
            docs.append(" ".join(item))
    rows = d.find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                        spark.createDataFrame(items, "item_id long, text string")).where("size(_leaks) > 0").collect()
    assert sorted(x.item_id for r in rows for x in r._leaks) == sorted([*range(20), *range(1, 20, 2)])


def test_a_leak_without_the_eight_rarest_words(spark):
    """Invented texts: eight of an item's sixteen telling words are replaced in the leak, by words from elsewhere."""
    rng = random.Random(8)
    docs = [" ".join(filler(rng, 200)) for _ in range(300)]
    items = []
    for i in range(20):
        rare, known = [f"rare{i}x{j}" for j in range(8)], [f"known{i}x{j}" for j in range(8)]
        words = filler(rng, 32)
        for w in rare + known:
            words.insert(rng.randrange(len(words)), w)
            for _ in range(2 if w in rare else 6):
                docs[rng.randrange(300)] += f" {w} " + " ".join(filler(rng, 60))
        items.append((i, " ".join(words)))
        docs.append(" ".join(filler(rng, 70) + [f"plain{rng.randrange(400)}" if w in rare else w for w in words] + filler(rng, 70)))
    rows = d.find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                        spark.createDataFrame(items, "item_id long, text string")).where("size(_leaks) > 0").collect()
    assert sorted(x.item_id for r in rows for x in r._leaks) == list(range(20))


def test_long_items(spark):
    """Invented items of 600 words whose telling words are spread evenly."""
    rng = random.Random(9)
    items = [[f"topic{i}x{j // 30}" if j % 30 == 0 else w for j, w in enumerate(filler(rng, 600))] for i in range(5)]
    docs = [filler(rng, 300) for _ in range(100)] + [filler(rng, 50) + x + filler(rng, 50) for x in items] + [x[:250] for x in items]
    rows = d.find_leaks(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(docs)], "doc_id long, text string"),
                        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, x.item_id, x.overlap) for r in rows for x in r._leaks) == [(100 + i, i, 1.0) for i in range(5)]


def test_a_paraphrase_that_only_the_latent_space_finds(spark):
    """Invented texts on ten topics of 24 words: a leak has the item's plain words and answer, but other words of its topic."""
    rng = random.Random(5)
    topics = [[f"topic{i}x{j}" for j in range(24)] for i in range(10)]
    docs, items = [], []
    for i in range(600):
        words = filler(rng, 36)
        for w in rng.sample(topics[i % 10], 12):
            words.insert(rng.randrange(len(words)), w)
        docs.append(words)
    for i, topic in enumerate(topics):
        places = sorted(rng.sample(range(35), 12))
        plain = [rng.choice(["the", "of", "and", "in", "to", "is", "was"]) for _ in range(40)]
        item, leak = list(plain), list(plain)
        for at, a, b in zip(places, topic[:12], topic[12:]):
            item[at], leak[at] = a, b if at != places[5] else a
        items += [(i, " ".join(item)), (100 + i, " ".join(topic[12:]))]
        docs.append(leak)
    texts = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def leaks(**options):
        return sorted((r.doc_id, x.item_id) for r in d.find_leaks(texts, benchmark, **options).collect() for x in r._leaks if x.item_id < 100)

    assert leaks() == [(600 + i, i) for i in range(10)]
    assert leaks(latent=2.0) == []
