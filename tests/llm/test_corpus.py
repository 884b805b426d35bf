"""Operators that compare documents with each other, on rows made up for the tests."""

import random
import time

import pyarrow as pa
import pytest

import corpus_pipeline
from millwright.llm import batches, decontamination, jobs, near_duplicates, sharding


def sentence(draw, n=60):
    return " ".join("".join(draw.choices("aeiounrst", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def copies(spark):
    """Originals, edited and exact copies, odd rows; the class of each follows its number."""
    draw, rows = random.Random(2), []
    for group in range(12):
        words = sentence(draw, 120).split()
        for k in range(group % 4 + 1):
            edited = list(words)
            if k:
                edited[draw.randrange(120)] = "changed"
            rows.append((group * 10 + k, " ".join(edited), "x"))
    rows += [(500, None, "x"), (501, None, "y"), (502, "", "x"), (503, "two words", "x"), (504, "Two words!", "x"), (505, "!", "x")]
    rows += [(None, "nobody knows the number of this text", "x"), (500, None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, node string")


def test_copies_share_a_class(copies):
    found = {}
    for r in near_duplicates.classes(copies).collect():
        found.setdefault(r.doc_id, set()).add(r.class_id)
    assert all(found[i] == {i // 10 * 10} for i in found if i is not None and i < 500)
    assert found[500] == found[501] == {500}
    assert found[502] == {502} and found[503] == found[504] == {503} and found[505] == {505} and found[None] == {None}


def test_classes_of_a_large_family_are_those_of_all_pairs(spark):
    draw = random.Random(17)
    family = [sentence(draw, 120).split()]
    for k in range(500):  # each copy changes a word of an earlier copy, so late ones are unlike the first
        edited = list(draw.choice(family[-60:]))
        edited[draw.randrange(120)] = f"new{k}"
        family.append(edited)
    family += [sentence(draw, 60).split() + family[0][:60] for _ in range(60)]
    texts = [" ".join(words) for words in family]
    each = near_duplicates.shingles(pa.array(texts))
    least = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if least[i] != least[j] and near_duplicates.similarity(each[i], each[j]) >= near_duplicates.SIMILAR:
                low, high = sorted((least[i], least[j]))
                least = [low if c == high else c for c in least]
    found = near_duplicates.classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(least))


@pytest.mark.parametrize("part_rows", [4000, 50])
def test_links_among_many_texts_that_are_almost_alike_are_found(spark, monkeypatch, part_rows):
    monkeypatch.setattr(near_duplicates, "PART_ROWS", part_rows)
    draw = random.Random(5)
    shared, texts = sentence(draw, 172), []
    for _ in range(150):  # 0.75 to all others, 0.81 to each other
        own = sentence(draw, 8)
        texts += [f"{shared} {own} {sentence(draw, 20)}" for _ in range(2)]
    a, b, c = near_duplicates.shingles(pa.array(texts[:3]))
    assert near_duplicates.similarity(a, b) > near_duplicates.SIMILAR > near_duplicates.similarity(b, c)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.classes(docs)
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i // 2 * 2 for i in range(300)}
    if part_rows == 4000:
        kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
        assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 300, 2))


def test_one_document_of_each_class_stays(copies):
    kept = near_duplicates.keep_one(copies)
    assert kept.columns == copies.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [g * 10 for g in range(12)] + [500, 502, 503, 505] and ids.count(None) == 1
    assert near_duplicates.keep_one(copies.where("false")).count() == 0


def test_whole_texts_and_their_shingles_reach_tasks_in_small_batches(spark, copies, monkeypatch):
    usual, seen = spark.conf.get(batches.ARROW_ROWS), {}

    def written(df, purpose):
        seen.setdefault(purpose, set()).add(int(spark.conf.get(batches.ARROW_ROWS)))
        return batches.written(df, purpose)

    monkeypatch.setattr(near_duplicates, "written", written)
    near_duplicates.classes(copies)
    for purpose in ("sketches", "runs", "edges"):
        assert seen[f"near-duplicate-{purpose}"] == {near_duplicates.BATCH_ROWS}
    assert spark.conf.get(batches.ARROW_ROWS) == usual


def test_chains_of_links_form_one_class(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102)]
    found = near_duplicates.components(spark.createDataFrame(edges, "node long, hub long"))
    assert {r.node: r.root for r in found.collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_alignment_minds_the_order():
    a = [f"w{i}" for i in range(100)]
    texts = pa.array([" ".join(a), " ".join(a[:50] + ["new"] + a[50:]), " ".join(a[50:] + a[:50])])
    first, edited, turned = near_duplicates.shingles(texts)
    assert near_duplicates.similarity(first, edited) == pytest.approx(92 / (96 + 97 - 92))
    assert near_duplicates.similarity(first, turned) < 0.6


def test_benchmark_passages_are_found(spark):
    draw = random.Random(4)
    items = [(1, sentence(draw, 30)), (2, "only FOUR words here"), (3, None), (4, ""), (None, sentence(draw, 12))]
    words = items[0][1].split()
    docs = [
        (1, "before " + "-".join(words[5:20]).upper() + " after"), (2, " ".join(words[5:14])), (3, None), (4, ""),
        (5, "Only four words here, only four words here"), (6, items[4][1]), (7, "clean"), (7, "clean"), (None, items[1][1]),
    ]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.scan(frame, benchmark).withColumn("n_hit", decontamination.words_hit())
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found.collect()}
    assert got == {
        1: (17, 15, [1]), 2: (9, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (8, 8, [2]), 6: (12, 12, []), 7: (1, 0, []), None: (4, 4, [2]),
    }
    clean = decontamination.remove_contaminated(frame, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 7, 7]


@pytest.mark.parametrize("broadcast", [500_000, 0])
def test_windows_found_are_those_of_a_plain_search(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast)
    draw = random.Random(11)
    texts = [" ".join(draw.choices("abc", k=draw.choice([0, 1, 3, 9, 10, 11, 400]))) for _ in range(60)]
    items = [" ".join(draw.choices("abc", k=draw.choice([2, 5, 9, 10, 12]))) for _ in range(12)] + [texts[-1][:60]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.scan(docs, benchmark).withColumn("n_hit", decontamination.words_hit()).collect()
    assert len(found) == len(texts)
    for row in found:
        words, hit, names = texts[row.doc_id].split(), set(), set()
        for name, item in enumerate(items):
            own = item.split()
            size = min(len(own), 10)
            windows = [own[i : i + size] for i in range(len(own) - size + 1)]
            at = [i for i in range(len(words) - size + 1) if words[i : i + size] in windows]
            hit.update(i + k for i in at for k in range(size))
            names.update([name] if at else [])
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(words), len(hit), names)


def test_both_ways_of_joining_windows_agree(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "c d")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "b c")], "item_id long, text string")
    sent = sorted(decontamination.scan(docs, items).collect())
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    assert sorted(decontamination.scan(docs, items).collect()) == sent


def test_fewest_bytes_move():
    draw = random.Random(6)
    for _ in range(30):
        sizes = {i: draw.randint(0, 6) for i in range(4)}
        capacities = sharding.equal_capacities(sum(sizes.values()), 3)
        moves = sharding.fewest_moves(sizes, capacities)
        assert [sum(b for _, n, b in moves if n == k) for k in range(3)] == capacities
        assert {o: sum(b for a, _, b in moves if a == o) for o in sizes} == sizes
        kept = sum(b for o, n, b in moves if o == n)
        assert kept == sum(min(sizes[k], capacities[k]) for k in range(3))


def test_shards_are_equal_and_slots_have_no_gaps(spark):
    draw = random.Random(8)
    rows = [(i if i % 50 else None, draw.randint(1, 90), int(draw.random() < 0.3) * 3) for i in range(3000)] + [(5, 10, 0)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, size long, old_shard int")
    found = sharding.reshard(docs, 4).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 180
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert sharding.reshard(docs.where("false"), 4).count() == 0


def test_many_shards_are_solved_quickly():
    draw = random.Random(9)
    sizes = {i: draw.randint(0, 10**9) for i in range(10_000)}
    capacities = sharding.equal_capacities(sum(sizes.values()), 12_000)
    began = time.time()
    moves = sharding.fewest_moves(sizes, capacities)
    assert time.time() - began < 5
    assert sum(b for o, n, b in moves if o == n) == sum(min(b, capacities[o]) for o, b in sizes.items())
    assert len(moves) <= 3 * 12_000 and sum(b for _, _, b in moves) == sum(sizes.values())


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(i, 10, i % 2, f"b{i}", i, "r") for i in range(40)], "doc_id long, size long, old_shard int, block string, within int, row string")
    found = sharding.reshard(docs, 2)
    assert found.columns == [*docs.columns, "shard", "slot"]
    assert all(r.block == f"b{r.doc_id}" and r.within == r.doc_id and r.row == "r" for r in found.collect())
    texts = spark.createDataFrame([(1, "a b", "own", "first"), (2, "c", "own", "first")], "doc_id long, text string, text_hash string, _first string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.remove_contaminated(texts, items).collect()] == [(2, "c", "own", "first")]
    assert sorted(map(tuple, near_duplicates.keep_one(texts).collect())) == sorted(map(tuple, texts.collect()))


def test_only_changed_shards_are_written(spark, tmp_path):
    docs = spark.createDataFrame([(i, "t") for i in range(9)], "doc_id long, text string")
    placed = spark.createDataFrame([(i, i // 3, 1 if i == 0 else i // 3) for i in range(9)], "doc_id long, old_shard int, shard int")
    assert sharding.rewrite_shards(docs, placed, str(tmp_path / "new")) == ([0, 1], [])
    assert spark.read.parquet(str(tmp_path / "new")).count() == 6
    fewer = spark.createDataFrame([(i, i // 3, min(i // 3, 1)) for i in range(9)], "doc_id long, old_shard int, shard int")
    assert sharding.rewrite_shards(docs, fewer, str(tmp_path / "fewer")) == ([1], [2])


def test_moved_documents_are_stored_in_their_new_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "run_dir", lambda _, purpose: str(tmp_path / purpose))
    rows = [(i % 90 or None, f"text {i // 2} " + "é" * (i % 7), f"s{i % 3}") for i in range(300)] + [(5, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.balanced_shards(spark, str(tmp_path)).toPandas()
    stored = spark.read.parquet(str(tmp_path / "resharded" / "documents"))
    assert sorted(map(repr, stored.select(docs.columns).collect())) == sorted(map(repr, docs.collect()))
    assert {(r.shard, r.slot) for r in stored.collect()} == set(zip(found["shard"], found["slot"]))
    assert found["size"].sum() == sum(len((t or "").encode()) + 1 for _, t, _ in rows)
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)


def test_the_pipeline_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left = corpus_pipeline.run(spark, sf001)
    assert set(docs.columns) <= set(left.columns)
    assert left.where("not exact").count() == 0
    ids = {r.doc_id for r in left.select("doc_id").collect()}
    good = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").join(docs, "doc_id").dropDuplicates(["text"])
    numbers = [r.doc_id for r in good.select("doc_id").collect()]
    assert sum(i in ids for i in numbers) > 0.85 * len(numbers)
