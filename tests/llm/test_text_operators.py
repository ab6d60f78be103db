"""Each text operator against a plain version of its result, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (
    chat, components, decontamination, fingerprints, language_id, language_model, near_duplicates, quality, sentencepiece, sharding, url_rules,
)

SCHEMA = "doc_id long, text string, score string, id string, rows int"
WORDS = ["the", "of", "und", "Haus", "été", "x.", "a", "river", "stone", "Licht", "sur", "9"]


def made_up_texts(number: int, seed: int = 1) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(pick.randrange(8, 90))) for _ in range(number)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with near and exact copies, repeated rows, nulls and columns whose names the operators use themselves."""
    texts = made_up_texts(60)
    texts += [texts[3], texts[3] + " end", "new " + texts[4], texts[5].upper(), "one", "one", " ", "", None, None, "long " * 30_000]
    rows = [(i, text, "s", "i", 7) for i, text in enumerate(texts)] + [(3, texts[3], "s", "i", 7), (None, texts[3], "s", "i", 7), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def shingles(text):
    words = [x for x in re.split(r"[\x20\x09-\x0D]+", lower(text)) if x]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1 if words else 0))}


@pytest.mark.parametrize("operator", [near_duplicates, fingerprints])
def test_links_are_those_of_all_pairs(docs, operator):
    rows = docs.select("doc_id", "text").collect()
    sets = [shingles(r.text) for r in rows]
    same = lambda a, b: a == b or (a and b and len(a & b) >= 0.8 * len(a | b) - 1e-9)
    want = Counter((r.doc_id, sum(bool(same(a, b)) for b in sets) - 1) for r, a in zip(rows, sets))
    assert Counter((r.id, r.n_links) for r in operator.near_duplicates(docs).collect()) == want


def test_one_row_of_each_group_stays_whole(docs, empty):
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 3 in ids and not {60, 61} & set(ids)
    assert near_duplicates.keep_one_of_each(empty).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60), (None, 1)], "a long, b long")
    found = {r.node: r.root for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 51: 50}


def test_shards_fit_and_keep_every_row(docs, empty):
    size = F.octet_length("text")
    found = sharding.shard(docs, ["doc_id"], size, 2000)
    assert found.drop("shard").exceptAll(docs).isEmpty() and docs.exceptAll(found.drop("shard")).isEmpty()
    sizes = found.groupBy("shard").agg(F.sum(size).alias("n"), F.count("*").alias("k")).collect()
    assert all(r.n is None or r.n <= 2000 or r.k == 1 for r in sizes) and len(sizes) > 3
    hot = sharding.shard(docs.where("length(text) < 900"), ["rows"], size, 2000).groupBy("shard").agg(F.sum(size).alias("n")).collect()
    assert len(hot) > 3 and all((r.n or 0) <= 2000 for r in hot)
    assert sharding.shard(empty, ["doc_id"], size, 2000).count() == 0


def test_quality_votes_find_held_out_labels(spark, empty):
    good = made_up_texts(120, 2)
    rows = [(i, t if i % 2 else " ".join(x.upper() + "!!" for x in t.split()), i % 2) for i, t in enumerate(good)] + [(200, None, None), (201, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit(docs, docs.where("doc_id < 80").select("doc_id", "label"))
    found = {r.doc_id: r for r in quality.score(docs, model).collect()}
    assert all((found[i].quality_score >= 0.5) == i % 2 for i in range(80, 120))
    assert 0 <= found[200].quality_score == found[201].quality_score <= 1
    nothing = quality.fit(docs, docs.where("false").select("doc_id", "label"))
    assert {r.quality_score for r in quality.score(docs, nothing).collect()} == {0.5}
    assert quality.score(empty, model).count() == 0


def test_languages_of_held_out_texts(spark, empty):
    parts = {"x": "the and ing tion wh th er".split(), "y": "ein sch ung keit der ü".split(), "z": "eau ous ment qu é les".split()}
    pick = random.Random(4)
    rows = [(i, " ".join("".join(pick.choice(parts[k]) for _ in range(3)) for _ in range(40)), k) for i, k in enumerate("xyz" * 30)]
    docs = spark.createDataFrame(rows + [(900, None, "x"), (901, "12 .", "y"), (902, "the", None)], "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.fit(docs.where("doc_id < 45 OR doc_id >= 900"))).collect()
    assert all(r.predicted_lang == r.lang and 0 < r.lang_score <= 1 for r in found if r.doc_id < 900)
    assert {(r.predicted_lang, r.lang_score) for r in found if r.doc_id in (900, 901)} == {("und", 0.0)}
    assert language_id.identify(empty, language_id.fit(docs.where("false"))).count() == 0


def test_short_texts_of_known_languages_stay(spark):
    prose = {"en": "the river ran through the stone town and other things", "fr": "les maisons sont dans la ville et le vent vient du nord"}
    rows = [(i, prose[k], k) for i, k in enumerate(["en", "fr"] * 20)]
    short = [(100 + i, word, "fr") for i, word in enumerate(["Avec.", "Quai.", "Hyp.", "A.", "Jojo", "Zig zag"])]
    # Made up for the test: symbols without a letter, and a long text in no language.
    junk = [(200, "12 .", "en"), (201, "qxzj kvwq jzxk " * 20, None), (202, None, None)]
    docs = spark.createDataFrame(rows + short + junk, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows + short}


def test_word_probabilities_and_gradient(spark, docs, empty):
    training = docs.where("doc_id % 3 > 0")
    counts = language_model.word_counts(training).checkpoint()
    model = language_model.fit(training, counts)
    tokens = lambda text: [x for x in re.split(r"[\x20\x09-\x0D]+", lower(text)) if x] + [None]
    known = Counter(x for r in training.collect() for x in tokens(r.text))
    total = sum(known.values())
    base = lambda text: sum(math.log10((known[x] + 0.5) / (total + 0.5 * (len(known) + 1))) for x in tokens(text))
    rows = docs.select("doc_id", "text", F.col("text").alias("copy"))
    for r in language_model.score(rows, model, counts).collect():
        assert (r.n_tokens, r.n_known) == (len(tokens(r.copy)), sum(known[x] > 0 for x in tokens(r.copy)))
        assert r.base_score == pytest.approx(base(r.copy), abs=1e-3) and r.score < 0
    assert language_model.score(empty, model, counts).count() == 0


def test_network_learns_from_every_row(spark, monkeypatch):
    def count(known, rate):
        def rows(batches):
            number = float(sum(len(batch) for batch in batches))
            yield pa.record_batch({"rows": pa.array([1.0]), "weights": pa.array([np.array([number]).tobytes()], pa.binary())})

        return rows

    training = spark.range(2500).select(F.concat(F.lit("word "), F.col("id") % 7).alias("text")).coalesce(1)
    monkeypatch.setattr(language_model, "_train", count)
    assert language_model.fit(training, language_model.word_counts(training).checkpoint()).weights.tolist() == [2500]


def test_training_carries_the_state_through_long_texts(monkeypatch):
    starts, step = [], language_model.Network.step
    monkeypatch.setattr(language_model.Network, "step", lambda self, given, state: (starts.append((~state.any(1)).sum()), step(self, given, state))[1])
    network = language_model.Network.start(np.arange(language_model.UNITS))
    network.train(np.arange(600), np.array([0, 600]), language_model.Descent(network, 0.01))
    assert sum(starts) == 1


def test_probabilities_of_all_units_sum_to_one():
    network = language_model.Network.start(np.arange(language_model.UNITS))
    state = np.repeat(np.random.default_rng(1).normal(size=(1, language_model.HIDDEN)).astype(np.float32), language_model.UNITS, 0)
    assert np.exp(network.losses(state, np.arange(language_model.UNITS))[0]).sum() == pytest.approx(1, abs=1e-3)


def test_contaminated_words_are_those_of_a_plain_search(spark, docs, empty):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    texts = [r.text for r in docs.where("doc_id < 8").orderBy("doc_id").collect()]
    items = [(1, " ".join(texts[0].split()[2:30])), (2, "one"), (10, texts[3]), (4, None), (5, "?!"), (6, "not there at all"), (7, "long " * 14), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = Counter()
    for r in docs.collect():
        own, hits, found = words(r.text), set(), set()
        for item, text in items:
            n = min(13, len(words(text)))
            windows = {tuple(words(text)[i : i + n]) for i in range(len(words(text)) - n + 1)} if n else set()
            at = [i for i in range(len(own) - n + 1) if tuple(own[i : i + n]) in windows] if n else []
            hits.update(k for i in at for k in range(i, i + n))
            found |= {str(item)} if at else set()
        want[r.doc_id, len(own), len(hits), tuple(sorted(found))] += 1
    got = decontamination.contamination(docs, benchmark).collect()
    assert Counter((r.id, r.n_words, len(r.hits), tuple(r["items"])) for r in got) == want
    assert decontamination.contamination(docs, benchmark.where("false")).where("size(hits) > 0").count() == 0
    assert decontamination.contamination(empty, benchmark).count() == 0


def test_pieces_are_those_of_the_library():
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pick, model = random.Random(3), sentencepiece.compile_model()
    texts = ["", " ", "  a  b ", "x" * 300, "\n\n漢字 🙂\x00 </s>", "▁a ▁", *made_up_texts(30)]
    texts += ["".join(pick.choice("abcdet inos  ▁\n.,<>é漢12-_=ABC") for _ in range(pick.randrange(1, 60))) for _ in range(500)]
    ids = [model.encode(text) for text in texts]
    assert ids == library.encode(texts, num_threads=1)
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))) == [text.replace("▁", " ") for text in texts]


def test_unigram_model_takes_the_likeliest_path():
    pieces = {"a": (1, -2.0), "b": (2, -2.0), "ab": (3, -3.0), "aba": (4, -6.5), "ba": (5, -3.5)}
    model = sentencepiece.Transducer(sentencepiece.UNIGRAM, pieces, [], None, unknown=0, add_space=False)

    def best(text):
        if not text:
            return 0.0, ()
        return min((best(text[len(p) :])[0] - s, (i, *best(text[len(p) :])[1])) for p, (i, s) in pieces.items() if text.startswith(p))

    for number in range(2, 64):
        text = format(number, "b").replace("0", "a").replace("1", "b")
        assert sum(-next(s for i, s in pieces.values() if i == k) for k in model.shortest(text)) == pytest.approx(best(text)[0])
    assert model.shortest("a?") == (1, 0)


def test_token_columns_round_trip(docs, empty):
    model = sentencepiece.compile_model()
    found = sentencepiece.decode(sentencepiece.encode(docs, model), model)
    assert found.where(F.coalesce("text", F.lit("")) != F.col("decoded")).count() == 0 and found.count() == docs.count()
    assert sentencepiece.encode(empty, model).count() == 0


def test_edit_takes_over_half_of_the_next_text(docs, empty):
    rows = [r for r in docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()]
    texts = [r.text or "" for r in rows]
    want = {r.doc_id: hashlib.sha256((a[: len(a) - len(a) // 2] + b[: len(a) // 2]).encode()).hexdigest() for r, a, b in zip(rows, texts, texts[1:] + texts[:1])}
    found = fingerprints.compare_with_next(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()
    assert {r.doc_id: r.edited_sha256 for r in found} == want
    assert len({r.fingerprint for r in found if r.doc_id in (3, 60)}) == 1
    assert fingerprints.compare_with_next(docs).count() == docs.count() and fingerprints.compare_with_next(empty).count() == 0


def test_url_rules(spark):
    urls = [None, "", "a.net", "http://A.example.NET/en/x?q", "http://example.net/de", "http://net", "http://xnet/", "x://b.example.com/de/#a", "http://q.org/fr/", "http://q.org/fr"] * 2
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("org", "/fr/", "block"), (None, "/", "block")], "host string, path string, action string")
    want = [(None, "allow")] * 3 + [("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), (None, "allow"), ("example.com/de/", "block"), ("org/fr/", "block"), (None, "allow")]
    assert [(r.rule, r.verdict) for r in url_rules.judge(pages, rules).orderBy("page_id").collect()] == want * 2
    assert {r.verdict for r in url_rules.judge(pages, rules.where("false"), otherwise="block").collect()} == {"block"}


def test_best_branch_becomes_a_conversation(spark):
    rows = [
        (1, 1, None, "user", "hi <|im_end|>\n&lt;[INST]", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good &", 0.2), (1, 4, 3, "user", None, None), (1, 5, 4, "assistant", "é", 0.0),
        (2, 1, 9, None, "orphan", 0.0), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0),
    ]
    rows += [(4, i, i - 1 or None, "assistant", str(i), 0.0) for i in range(1, 71)]
    messages = spark.createDataFrame(rows, "conv_id long, message int, reply_to int, role string, text string, score double")
    found = {r.conv_id: r for r in chat.format_conversations(messages).select("conv_id", chat.turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(x) for x in found[1].turns] == [("user", "hi <|im_end|>\n&lt;[INST]"), ("assistant", "good &"), ("user", ""), ("assistant", "é")]
    assert found[1].loss == "good &é" and [tuple(x) for x in found[2].turns] == [("", "orphan")] and 3 not in found
    assert found[4].loss == "".join(map(str, range(1, 71)))
