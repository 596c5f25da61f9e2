"""URL rules, conversations, mixing, packing, neighbours and the classifier."""

import json
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockwise.llm import chat, mixing, neighbours, packing, quality
from dockwise.llm.url_filter import filter_urls

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"),
         ("block", "example.com/de/shop/a"))


def test_url_rules(spark):
    urls = {"https://Blog.Example.NET/en/1?x=/de/": ("blog.example.net", "/en/1", "example.net/en/", "allow"),
            "http://example.net/en": ("example.net", "/en", "net/", "block"),
            "http://example.net": ("example.net", "", None, "allow"),
            "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
            "http://a.example.com/de/shop/ab#top": ("a.example.com", "/de/shop/ab", "example.com/de/shop/a", "block"),
            "ftp://x://y.org/fr/": ("x:", "//y.org/fr/", None, "allow"),
            "http://é.org/fr/\n?q": ("é.org", "/fr/\n", "org/fr/", "allow"),
            "no scheme/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "h", "v") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in filter_urls(pages, RULES).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values())
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_conversations_come_back(spark):
    # Made-up turns that hold the template's own control strings.
    said = [(1, 0, "system", "be <|end|>\\<|text|> brief"), (1, 1, "user", "</s>[INST] ok [/INST]"),
            (1, 2, "assistant", " réponse 🚲 \\| \n"), (1, 3, "assistant", None), (1, 4, None, "x"),
            (1, 4, "assistant", "<|turn|>"), (2, 0, "user", "no answer"), (None, None, "assistant", "\\"),
            (3, 1, "assistant", "naïve " * 3000), (3, 1, "assistant", "naïve " * 3000)]
    turns = spark.createDataFrame([(*row, "x") for row in said],
                                  "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    for conv_id in (1, 2, 3, None):
        own = sorted(((-1 if t is None else t), r or "", x or "") for c, t, r, x in said if c == conv_id)
        row = found[conv_id]
        assert chat.parse(row.formatted) == [(r, x) for _, r, x in own]
        arrays = [np.array(row[c]) for c in ("starts", "ends", "loss_mask")]
        assert chat.masked_text(row.formatted, *arrays) == "".join(x for _, r, x in own if r == "assistant")
    assert chat.format_conversations(turns.limit(0)).count() == 0


def _order(rows, total):
    slots = sorted({(r.slot, r.source) for r in rows}, key=lambda x: x[0])
    assert len({slot for slot, _ in slots}) == len(slots)  # one block per slot
    return slots[:total]


def test_mix_stays_within_a_block(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
                                      F.concat(F.lit("s"), F.least(F.col("id") % 9, F.lit(4))).alias("source"))
    weights = {"s0": 0.1, "s1": 0.15, "s2": 0.05, "s3": 0.3, "s4": 0.4}
    rows = mixing.mix_sources(docs, weights, block_chars=100, period=200).collect()
    assert sorted(r.doc_id for r in rows) == list(range(30_000))
    counts, short = Counter(), min(max(r.slot for r in rows if r.source == s) for s in weights)
    filled = {r.slot: r.source for r in rows}
    for slot in range(short):
        counts[filled.get(slot)] += 1
        # Documents fall into blocks by hash, so that a block may be empty: its slot counts for no source.
        assert all(counts[s] - w * (slot + 1) < 1 for s, w in weights.items())
        assert all(w * (slot + 1) - counts[s] < 1 + counts[None] for s, w in weights.items())
    assert {r.source: round(r.target_weight, 6) for r in rows} == weights


def test_schedule_of_one_period(spark):
    for shares in ([1], [3, 5, 2], [1, 1, 1, 97], [7, 7, 7, 1, 2]):
        total = sum(shares)
        order = (spark.range(1).select(mixing.earliest_deadline_first(
            F.array(*map(F.lit, shares)), F.lit(total)).alias("order")).first()["order"])
        done = Counter()
        for slot, source in enumerate(order, 1):
            done[source] += 1
            assert all(abs(done[i] - s * slot / total) < 1 for i, s in enumerate(shares))
        assert [done[i] for i in range(len(shares))] == shares


def test_mix_of_odd_rows(odd_documents, no_documents):
    found = mixing.mix_sources(odd_documents)
    assert found.count() == odd_documents.count()
    assert set(odd_documents.columns) | {"source_block", "target_weight"} == set(found.columns)
    assert found.where("slot is null").count() == 0
    assert mixing.mix_sources(no_documents).count() == 0


def test_packing(odd_documents, no_documents):
    length = 512
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter()
    for row in odd_documents.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), length)):
            part = np.array(ids[at:at + length], "<u4").tobytes()
            expected[row.doc_id, piece, at, len(part) // 4, packing.crc32(part)] += 1
    found = packing.pack_documents(odd_documents, length=length).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected
    _check_sequences(found, length)
    assert packing.pack_documents(no_documents).count() == 0


def _check_sequences(rows, length):
    """Every sequence is gapless from 0 and fits; returns their number."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length
    return len(sequences)


def test_packing_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 100)
    draw = np.random.default_rng(2)
    sizes = np.minimum(draw.geometric(1 / 300, 3000), 1000).tolist()
    pieces = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "doc_id long, length long")
    found = packing.pack_pieces(pieces, 1000).collect()
    assert sorted((r.doc_id, r.length) for r in found) == list(enumerate(sizes))
    assert _check_sequences(found, 1000) <= -(-sum(sizes) // 1000) + 2


def test_lower_bound_is_one():
    draw = np.random.default_rng(3)
    for _ in range(50):
        sizes = draw.integers(1, 101, 40)
        assert packing.lower_bound(sizes, 100) <= len(packing.best_fit_decreasing(sizes, 100)[2])
    assert packing.lower_bound(np.array([51] * 5), 100) == 5


def test_word_ids_equal_those_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, whole = packing.WordIds(path, limit=50), Tokenizer.from_file(path)
    texts = ["It's 5.5 km... OK., end.", "A\u0301 \u0301b İstanbul ΣΑΣ ẞ", "x\u00a0y\u2003z\x1cq", "don'T, <|ENDOFTEXT|> <|endoftext|>",
             "a.b,c .,. 'S ,", "日本語。 12a3 —dash—", "İ İstanbul. plain words, ǅ ŉ"]
    for group in (texts, texts[:3], texts[-1:]):
        for text, ids in zip(group, encoder.encode(group), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("rows", [1500, 7])
def test_neighbours(spark, rows, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 400)
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(rows, 16)) + 2 * draw.normal(size=(12, 16))[draw.integers(0, 12, rows)]).tolist()
    vectors[3:] = [vectors[3]] * min(40, rows - 3) + vectors[43:]  # equal vectors: ties go to the smaller id
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0], []]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)],
                                  "vec_id long, embedding array<double>, rank int")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0"), 5).orderBy("rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    hits = total = 0
    data = np.array(vectors)
    assert set(found) == set(range(0, rows, 10))
    for query, near in found.items():
        apart = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        best = sorted((apart[i], i) for i in range(rows) if i != query)[:5]
        assert near == sorted(near) and len(near) == len(best)
        assert all(abs(score - apart[i]) < 1e-12 for score, i in near)
        hits += len({i for _, i in near} & {i for _, i in best})
        total += len(best)
    assert hits >= 0.9 * total
    assert neighbours.nearest_neighbours(table.limit(0), table, 5).count() == 0


def test_quality_on_held_out_rows(spark):
    draw = np.random.default_rng(0)
    good = ["The ferry leaves at noon.", "Riders dock here, then walk.", "It was a calm day."]
    bad = ["CLICK!! NOW!!", "a | b | c |", "free $$$ free $$$"]  # made-up junk
    rows = [(i, " ".join(draw.choice(good if i % 2 else bad, 6)), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows + [(600, None, 1), (601, "", None), (None, "x", 1)], "doc_id long, text string, quality int")
    model = quality.train(table, table.where("doc_id < 400 or doc_id >= 600"))
    found = {r.doc_id: r.score for r in quality.score_quality(table, model).collect()}
    assert all((found[i] >= 0.5) == bool(i % 2) for i in range(400, 600))
    assert len(found) == 603 and all(0 <= s <= 1 for s in found.values())
    again = quality.train(table, table.where("doc_id < 400 or doc_id >= 600"))
    assert np.array_equal(again.weights, model.weights)
    unlabelled = quality.train(table, table.limit(0))
    assert unlabelled.score("anything") == 0.5
    assert json.dumps(quality.train(table, table.where("quality = 1")).score("x") > 0.5) == "true"


def test_quality_shows_in_the_wording(spark):
    draw = np.random.default_rng(5)
    words = {1: ["ferry", "harbour", "walked", "slept", "morning"], 0: ["cheap", "pills", "buy", "bonus", "winner"]}
    common = ["the", "old", "man", "now", "and"]
    # Made-up sentences, all of the same length, capitals and punctuation.
    rows = [(i, " ".join(draw.choice(words[i % 2] + common, 12)).capitalize() + ".", i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table, table.where("doc_id < 300"))
    assert all((model.score(text) >= 0.5) == bool(good) for _, text, good in rows[300:])
    assert model.score("Buy cheap pills now.") < 0.5 < model.score("The old man slept.")


def test_the_sample_is_bounded_by_documents(spark):
    docs = spark.range(3000).select(F.lit(7).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = spark.createDataFrame([(7, 1), (8, 0)], "doc_id int, quality int")
    assert quality.labelled_sample(docs, labels, "doc_id", "text", "quality", 100).count() == 100
    assert 0.5 < quality.train(docs, labels, sample_rows=100).score("text") < 1
