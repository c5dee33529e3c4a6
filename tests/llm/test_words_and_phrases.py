"""Spelling variants, repeated phrases and SentencePiece ids against plain restatements."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from catalink.llm import periodic_runs, piece_codec, spelling
from catalink.llm.periodic_runs import Run

SCHEMA = "doc_id long, text string, n long, word string, form string"  # with clashing names


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "w", "f") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def plain_runs(words: list[bytes]) -> list[Run]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length, own = i - start + period, words[start : i + period]
                if i > start and length >= max(6, 4 * period) and all(own[q:] != own[:-q] for q in range(1, period)):
                    found.append(Run(start, length, period))
                start = i + 1
    return sorted(found, key=lambda r: (r.start, r.period))


def test_runs_are_all_found():
    rng = random.Random(3)
    for _ in range(1_000):
        words: list[int] = []
        while len(words) < rng.randrange(70):
            words += [rng.choice(b"abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 7))] * rng.randrange(1, 7)
            del words[len(words) - rng.randrange(3) :]
        parts = [bytes([w]) for w in words]
        assert periodic_runs.word_runs(parts) == plain_runs(parts)


def test_repeated_phrases_of_odd_texts(spark):
    texts = [None, "", " \n", "a a a a a", "x  one two one two\none two one two y", "b b b b b b " + "one two three " * 4, "word " * 5_000]
    found = {r["doc_id"]: r for r in periodic_runs.repeated_phrases(table(spark, texts)).collect()}
    assert [found[i]["n_runs"] for i in range(7)] == [0, 0, 0, 0, 1, 2, 1]
    assert [tuple(found[i])[2:6] for i in (3, 4, 5, 6)] == [(None,) * 4, (1, 8, 2, 4000), (0, 6, 1, 6000), (0, 5000, 1, 5_000_000)]
    assert found[4]["collapsed_sha256"] == hashlib.sha256(b"x one two y").hexdigest()
    assert found[0]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.repeated_phrases(table(spark, [])).count() == 0


@pytest.fixture(scope="module")
def model():
    return piece_codec.read_model(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(model):
    library, coder, rng = SentencePieceProcessor(model_proto=model), piece_codec.codec(model), random.Random(1)
    odd = ["", " ", "\n", "▁a ▁", "</s> <0x0A>", "a\x00b", "　ﬁ ½", *(" " * k + w for k in range(1, 40) for w in ("", "the", "한"))]
    signs = [*" ▁aeinorst.,'TH12\n\té한の的©🙂́ß-_/", "  ", "the ", "    ", "ing"]
    for text in odd + ["".join(rng.choices(signs, k=rng.randrange(50))) for _ in range(3_000)] + ["straße" * 3_000]:
        ids = library.encode(text, add_eos=True)
        assert coder.encode(text) == ids and coder.decode(ids) == library.decode(ids)


def test_digests_of_odd_texts(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    texts = [None, "", "  two  words ", "two", "two", "x" * 5_000]
    found = {r["doc_id"]: tuple(r)[1:] for r in piece_codec.piece_digests(table(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))]
        assert found[i] == (len(ids), *digests)
    assert piece_codec.piece_digests(table(spark, []), model).count() == 0


def test_spelling_variants_of_one_edit(spark):
    # Made-up slips: each of the words below is one edit away from the one before it.
    texts = [None, "", "Ñandúes " * 120, "Ñandúos " * 12, "Ñandúo ñandúes " * 2, "lettering " * 20, "leterring letterings letering " * 2]
    texts += ["lettering, Lettering; short short once_only", "harbours harbour " * 3]
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(table(spark, texts)).collect()}
    assert found == {
        "Ñandúes": (None, "Ñandúes", 120, 2, None),
        "Ñandúos": ("Ñandúes", "Ñandúes", 12, 1, 120),
        "ñandúes": ("Ñandúes", "Ñandúes", 2, 1, 120),
        "lettering": (None, "lettering", 22, 2, None),
        "leterring": (None, "leterring", 2, 1, None),
        "letterings": ("lettering", "lettering", 2, 1, 22),
        "letering": ("lettering", "lettering", 2, 2, 22),
        "harbours": (None, "harbours", 3, 1, None),
        "harbour": (None, "harbour", 3, 1, None),
    }
    assert spelling.spelling_variants(table(spark, [])).count() == 0


def test_every_place_of_an_edit_is_found(spark):
    word = "abcdefghijklm"
    edited = [word[:i] + "é" + word[i + k :] for i in range(len(word)) for k in (0, 1)] + [word[:i] + word[i + 1 :] for i in range(len(word))]
    pairs = spelling.near_words(spark.createDataFrame([(w,) for w in [word, word + "é", *edited]], "word string"))
    assert {r["near"] for r in pairs.where(f"word = '{word}'").collect()} == {word + "é", *edited}
