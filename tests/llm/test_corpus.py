"""Corpus operators on small made-up rows, odd ones included, against plain restatements."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from catalink.llm import decontamination, language_model, licences, near_duplicates, neighbours, packing, quality
from catalink.llm import sharding, token_store, tokens, toxicity, words

SCHEMA = "doc_id long, text string, score double, label string, part int, node long"  # with clashing names
ITEM = "how many grey herons stood by the frozen lake when the first snow fell on monday"


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("lmnprst") * 2 + str(rng.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    # Made-up rows: copies, an edited copy, blanks, a null, a long text, a repeated row.
    base = sentence(1, 60)
    edited = base.rsplit(" ", 1)[0] + " other"
    leak = f"{sentence(2, 30)} {ITEM.replace('grey', 'white')} {sentence(3, 30)}"
    rows = [(1, base), (2, base.upper()), (3, edited), (4, None), (5, ""), (6, " \n\t"), (7, "one two"), (8, "One  two\n"), (9, leak)]
    rows += [(10, sentence(4, 9_000)), (11, "Notes.\nReleased under the MIT License."), (12, "é 한글 ok."), (12, "é 한글 ok."), (None, "no id here")]
    return rows + [(100 + i, sentence(100 + i, 5 + i)) for i in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0.5, "x", 1, 2) for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_match_a_plain_split(texts):
    column = pa.array([t for _, t in texts])
    found = words.split_words(column)
    plain = [(t or "").encode().lower().split() for _, t in texts]
    assert found.counts.tolist() == [len(p) for p in plain]
    names = dict(zip(found.hashes.tolist(), [w for p in plain for w in p]))
    assert [names[h] for h in found.hashes.tolist()] == [w for p in plain for w in p]
    assert len(set(names.values())) == len(names)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_whole_text_ids(name):
    odd = ["a  b", " \n x", "x., y!. ,z", "don't we'll", "ΟΔΟΣ İi", "a b　c\x1cd\x85e", "<|endoftext|> q", "", "  "]
    odd += ["a <|endoftext|> b", "a  \n   <|endoftext|>  b<|endoftext|>c", "<|endoftext |>"]
    definition = tokens.read_tokenizer(None, name)
    whole = Tokenizer.from_str(definition).encode_batch(odd, add_special_tokens=False)
    assert [x.tolist() for x in tokens.encoder(definition).encode(odd)] == [x.ids for x in whole]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_follows_it(name):
    encoder = tokens.PieceEncoder(tokens.read_tokenizer(None, name))
    same = ["so word", "so word.", "so word,\nso word", "so word!\nso word:", "so word\nso word"]
    encoder.encode(same)
    assert sum("word" in piece for piece in encoder.table) == 1


def test_a_text_is_not_cut_by_what_the_next_begins_with():
    encoder = tokens.PieceEncoder(tokens.read_tokenizer(None, "byte_bpe_50k.json"))
    encoder.encode(["x  ", "y", "", "z \n ", "y"])
    assert set(encoder.table) == {"x  ", "y", "z \n "}


def test_packed_numbers_come_back():
    numbers = np.array([0, 255, 256, 65_535, 65_536, 1 << 24, (1 << 32) - 1, 3, 7], dtype=np.uint32)
    for n in range(len(numbers) + 1):
        assert token_store.unpack(*token_store.pack(numbers[:n]), n).tolist() == numbers[:n].tolist()


def test_token_files_hold_all_ids_in_order(docs, none, texts):
    definition = tokens.read_tokenizer(None, "byte_bpe_50k.json")
    whole = Tokenizer.from_str(definition)
    rows = sorted(token_store.stored_tokens(docs, definition).collect(), key=lambda r: r["start"])
    want, start = [], 0
    for doc_id, text in sorted(texts, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in rows] == want
    assert token_store.stored_tokens(none, definition).count() == 0


def test_packing_fills_sequences_without_overlap(docs, none, texts):
    definition = tokens.read_tokenizer(None, "word_bpe_49k.json")
    rows = packing.packed(docs, definition, 512).collect()
    places: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 512
    total = sum(r["length"] for r in rows)
    assert len(places) <= -(-total // 512) + 1
    assert {r["doc_id"] for r in rows} == {i for i, _ in texts}
    assert packing.packed(none, definition).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(spark, none):
    rows = [(i, sentence(i % 900, 20 + i % 30) if i % 3 else "one text in a third of all rows") for i in range(3_000)]
    found = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' lang", "cast(null as string) source"), 24)
    found = found.toPandas()
    size = found.groupby("shard")["size"].sum()
    assert len(size) == 24 and size.max() < 1.1 * size.mean() and size.min() > 0.9 * size.mean()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.sharded(none.selectExpr("*", "'en' lang", "'s' source")).count() == 0


def test_equal_texts_share_a_shard_unless_they_outgrow_it(spark):
    # Made-up groups of two to sixty copies, some near a shard in size, and one of many shards.
    rows = [(200 * g + i, sentence(g, 30 + 5 * (g % 40))) for g in range(400) for i in range(60 if g % 50 == 0 else 2 + g % 3)]
    rows += [(100_000 + i, "one text in many shards") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' lang", "'s' source")
    found = sharding.sharded(docs, 24).toPandas()
    size = found.groupby("shard")["size"].sum()
    assert found["size"].sum() == sum(len(t.encode()) + 8 for _, t in rows) and len(found) == len(rows)
    assert len(size) == 24 and size.max() < 1.1 * size.mean() and size.min() > 0.9 * size.mean()
    groups = found.groupby("text_crc32").agg(shards=("shard", "nunique"), bytes=("size", "sum"))
    assert set(groups[groups["shards"] > 1]["bytes"] > size.mean()) == {True}


def test_near_duplicates_join_copies_and_edits(docs, none):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[i][1] for i in (1, 2, 3, 7, 8, 9)] == [1, 1, 1, 7, 7, 9]
    assert [found[i] for i in (4, 5, 6)] == [(0, 4, True), (0, 5, True), (0, 6, True)]
    assert found[7][0] == 1 and found[1][0] == 56 and not found[3][2]
    assert near_duplicates.near_duplicates(none).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made-up rows: a repeated row, copies without id, and an id that two texts share.
    one, two, three = (sentence(i, 40) for i in (91, 92, 93))
    rows = [(7, one), (2, one), (2, one), (None, one), (None, two), (None, two), (7, three), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, one), (None, two), (7, three), (8, None), (8, None)], key=str)


def test_a_crowd_of_edits_is_one_group(spark):
    base = sentence(5, 200).split()
    rows = []
    for i in range(80):  # each differs from the first by its own word: alike in pairs too
        copy = list(base)
        copy[i * 2] = f"w{i}"
        rows.append((i, " ".join(copy)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_edited_benchmark_passages_are_found(spark, docs, none):
    items = spark.createDataFrame([(1, ITEM), (2, sentence(77, 40)), (3, None), (None, "x y z"), (4, " ")], "item_id long, text string")
    found = decontamination.leaked_items(docs, items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(9, 1)] and 0.5 < found[0]["score"] < 1
    kept = decontamination.without_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert decontamination.leaked_items(none, items).count() == 0


def test_benchmark_items_are_found_in_part_and_with_many_edits(spark):
    # Made-up copies of an item: three in ten words replaced, a quarter of it, and a shared phrase.
    item = sentence(78, 40).split()
    edited = [f"new{i}" if i % 10 in (0, 4, 7) else word for i, word in enumerate(item)]
    around = sentence(79, 60)
    copies = [(i, f"{around} {' '.join(copy)} {around}") for i, copy in enumerate([edited, item[12:22], item[12:18]])]
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r["doc_id"]: r["score"] for r in decontamination.leaked_items(docs, items).collect()}
    assert found == {0: pytest.approx(0.4, abs=0.06), 1: 0.25}
    assert [r["doc_id"] for r in decontamination.without_leaks(docs, items).collect()] == [2]


def test_short_and_unspaced_benchmark_items_are_found(spark):
    # Made-up items of one and two words, and in scripts without blanks.
    chinese, thai = "湖面结冰的时候有多少只灰鹭站在岸边", "มีนกกี่ตัวยืนอยู่ริมทะเลสาบ"
    items = spark.createDataFrame([(1, "quokka telemetry"), (2, "zyzzyva"), (3, chinese), (4, thai), (5, "a pen")], "item_id long, text string")
    common = [(100 + i, f"{sentence(i, 20)} a pen {sentence(i + 500, 9)}") for i in range(150)]
    texts = [f"see quokka telemetry now {sentence(1, 9)}", "The Zyzzyva.", "a zyzzyva", f"他问道{chinese}然后走了", f"{thai}ครับ", "quokka and telemetry", "他问道湖面上有多少只船"]
    docs = spark.createDataFrame([*enumerate(texts), *common], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_items(docs, items).collect()}
    assert found == {(0, 1), (2, 2), (3, 3), (4, 4)}


def test_nearest_vectors_are_exact_on_small_tables(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, rng.normal(size=8).round(1).tolist()) for i in range(250)]
    vectors += [(i, [1.0] * 8) for i in range(250, 300)]  # one common vector
    odd = [(300, None), (400, [0.0] * 8), (500, [float("nan")] * 8), (600, [None] * 8), (700, [1.0]), (None, [1.0] * 8)]
    found = neighbours.nearest(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")).collect()
    table = np.array([v for _, v in vectors], dtype=np.float32).astype(float)
    for query in (0, 100, 200):
        apart = np.sqrt(((table - table[query]) ** 2).sum(1))
        apart[query] = np.inf
        want = np.lexsort((np.arange(300), apart))[:10].tolist()
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == want
    assert len(found) == 30


def test_nearest_vectors_are_found_in_tables_beyond_the_least_view(spark):
    rng = np.random.default_rng(0)
    table = (rng.normal(size=(8, 64))[rng.integers(0, 8, 16_000)] + rng.normal(size=(16_000, 64))).astype(np.float32)
    rows = pa.table({"vec_id": np.arange(len(table)), "embedding": pa.array(list(table))})
    found = neighbours.nearest(spark.createDataFrame(rows), every=400, in_view=500).toPandas().groupby("query_id")["vec_id"].agg(set)
    hits = 0
    for query, ids in found.items():
        apart = ((table - table[query]) ** 2).sum(1)
        apart[query] = np.inf
        hits += len(ids & set(np.argsort(apart)[:10].tolist()))
    assert len(found) == 40 and hits >= 0.9 * 400


def test_segments_are_the_maximal_ones():
    found = toxicity.segments(np.array([2, 3, 10, 11, 30]), np.array([2.0, 2.0, 3.0, 1.0, 1.0]), -0.5)
    assert [(s.start, s.end, s.score) for s in found] == [(2, 12, 5.0), (30, 31, 1.0)]


def test_classifiers_learn_from_labels(spark, docs, none):
    # Made-up insults and shouted junk stand for toxic and bad text.
    rows = [(i, sentence(i, 50) + (" you vile grub, vile grub" if i % 4 == 0 else "")) for i in range(400)]
    rows = [(i, t.upper().replace(" ", "!! ") if i % 5 == 0 else t) for i, t in rows]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 5 != 0)) for i in range(400)], "doc_id long, toxic int, quality int")
    made = spark.createDataFrame(rows, "doc_id long, text string")
    for query, want in ((toxicity.held_out_toxicity, lambda i: i % 4 == 0), (quality.held_out_quality, lambda i: i % 5 != 0)):
        found = query(made, labels).where("held_out").collect()
        assert sum(r["predicted"] == want(r["doc_id"]) for r in found) > 0.95 * len(found)
        odd = query(docs, labels.where("doc_id < 0")).collect()
        assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
        assert query(none, labels).count() == 0
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(made, labels))
    assert set(docs.columns) < set(scored.columns) and scored.count() == docs.count()


def test_the_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(0)
    k = language_model.STATES
    moves, emits = rng.dirichlet(np.ones(k), k), rng.random((4, k))
    model = language_model.Model(np.full(k, 1 / k), moves, emits)
    state = model.start * emits[2]
    for symbol in (0, 3):
        state = (state @ moves) * emits[symbol]
    found = language_model.log_likelihoods(model, np.array([1, 2, 0, 3]), np.array([0, 1, 4]))
    assert np.allclose(found, np.log10([(model.start * emits[1]).sum(), state.sum()]))


def test_training_takes_eight_rounds(docs):
    vocabulary = language_model.Vocabulary.of(language_model.count_words(docs))
    coded = language_model._coded(docs, vocabulary, F.lit(False)).cache()
    found, want = language_model.train(coded, vocabulary), language_model.train(coded, vocabulary, 8)
    assert np.allclose(found.moves, want.moves, rtol=0, atol=1e-9)
    assert not np.allclose(language_model.train(coded, vocabulary, 5).moves, want.moves, rtol=0, atol=1e-9)


def test_likelihoods_count_every_word(docs, none, texts):
    found = language_model.held_out_likelihoods(docs).collect()
    assert len(found) == len(texts)
    assert sorted(r["n_tokens"] for r in found) == sorted(len((t or "").split()) + 1 for _, t in texts)
    assert all(r["score"] < 0 and r["n_known"] <= r["n_tokens"] for r in found)
    assert language_model.held_out_likelihoods(none).count() == 0


def test_licence_notices_are_named(docs, none):
    assert [tuple(r)[:3] for r in licences.licence_notices(docs).collect()] == [(11, 1, "mit")]
    assert licences.licence_notices(none).count() == 0


def test_licence_models_do_not_depend_on_the_order_of_rows(spark):
    # Made-up documents: more distinct lines than the training takes, and one line in most of them.
    rows = [(i, "\n".join(["the same first line", *(sentence(10 * i + k, 6) for k in range(8)), "under the MIT License"[: 21 * (i % 9 == 0)]])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, other = (sorted(licences.licence_notices(docs.orderBy(order).coalesce(3)).collect()) for order in (F.asc("doc_id"), F.desc("doc_id")))
    assert one == other and {r["doc_id"] for r in one} == set(range(0, 900, 9))


def test_stages_leave_columns_of_any_name_alone(spark, tmp_path):
    # Made-up rows whose columns are named like what the stages add.
    labels = [(i, int(i % 2), int(i % 3 == 0)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, sentence(i, 30), *"abcdef") for i in range(40)] + [(None, None, *"abcdef")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, passages string, quality string, _quality string, toxicity string, row string, _row string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema == docs.schema and {r[2:] for r in kept.collect()} <= {tuple("abcdef")}, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_very_long_words_are_hashed_like_others():
    word = "x" * 600_000
    found = words.split_words(pa.array([f"a {word} b", f"{word}y {word}"]), ending=3)
    assert found.counts.tolist() == [3, 2] and found.hashes[1] == found.hashes[4] != found.hashes[3]
    assert found.stems[0][1] == found.stems[0][4] == words.split_words(pa.array(["xxx"])).hashes[0]


def test_near_copies_that_share_few_changes_stay_apart(spark):
    # Made-up copies of one text, two words replaced in each: a few pairs are links, most are not.
    rng = random.Random(7)
    base, rows = sentence(6, 60).split(), []
    for i in range(150):
        copy = list(base)
        for place in rng.sample(range(60), 2):
            copy[place] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(56)} for i, t in rows}
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == root
    assert 1 < len(set(root.values())) < 150
