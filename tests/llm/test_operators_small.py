"""The corpus operators on small made-up rows, odd ones included, against plain-Python versions."""

from __future__ import annotations

import hashlib
import json
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sudsflow.llm import decontamination, repeats, shards
from sudsflow.llm.decontamination import benchmark_hits, cut_benchmark_text
from sudsflow.llm.fuzzy_hash import edit_distance, fingerprint, likeness
from sudsflow.llm.language_id import TrigramVectors, language_profiles, predicted_language, trigram_counts
from sudsflow.llm.language_model import score_texts
from sudsflow.llm.mixing import mix, token_count
from sudsflow.llm.neighbours import compare_with_next
from sudsflow.llm.simhash import golay_decoder, near_duplicate_groups
from sudsflow.llm.suffix_groups import suffix_array
from sudsflow.llm.token_counts import PieceCounter, count_tokens
from sudsflow.llm.tool_calls import canonical_json, link_tool_calls, schema_fault
from sudsflow.llm.toxicity import fit_toxicity, toxicity_score

RANDOM = random.Random(7)
WORDS = ["river", "stone", "Été", "of", "the", "lamp", "ocean", "wind", "paper", "glass", "tree", "cloud"]
ODD = "doc_id long, text string, lang string, source string, n_words string, bucket int"


def prose(n: int, words: list[str] = WORDS) -> str:
    return " ".join(RANDOM.choices(words, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with copies, NULLs, an empty and a long one, and columns whose names clash with results."""
    shared = prose(60)
    texts = [None, "", "  \n", "one", "ÀÉ é", shared, shared, f"{prose(20)}\n{shared}", f"{shared} {prose(5)}", prose(30_000)]
    texts += [prose(RANDOM.randint(1, 90)) for _ in range(30)]
    rows = [(i, t, RANDOM.choice(["a", "b", None]), f"src{i % 3}", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, shared, None, None, None, None), rows[5]], ODD).repartition(3)


def rows_by_id(frame, *columns):
    return sorted((tuple(r[c] for c in columns) for r in frame.collect()), key=str)


def texts_of(documents):
    return [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]


def test_benchmark_hits_match_a_scan_of_all_windows(spark, documents):
    texts = dict(texts_of(documents))
    items = [(1, " ".join(texts[7].split()[15:40])), (2, "river STONE"), (3, None), (4, "!!"), (None, texts[9][-100:]), (1, texts[8][:70])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    phrases = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            phrases.setdefault(tuple(w[i : i + 10]), set()).add(item)
    expected = []
    for doc, text in texts_of(documents):
        w, found = words(text), set()
        hit = [0] * len(w)
        for length in {len(p) for p in phrases}:
            for i in range(len(w) - length + 1):
                if (p := tuple(w[i : i + length])) in phrases:
                    found |= phrases[p]
                    hit[i : i + length] = [1] * length
        expected.append((doc, len(w), sum(hit), sorted(str(i) for i in found if i is not None)))
    got = [(r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in benchmark_hits(documents, benchmark).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    long_items = benchmark.where("item_id = 1 and length(text) > 20")
    cut = cut_benchmark_text(documents, long_items)
    assert cut.schema == documents.schema and cut.count() == documents.count()
    assert benchmark_hits(cut, long_items).where("n_hit > 0").count() == 0


def test_benchmark_blocks_find_what_one_block_finds(spark, documents, monkeypatch):
    """Items of different blocks overlap in the texts; ids repeat or are NULL."""
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(words), "a", "b", "c", 1) for i in (500, 500, None, None)]
    frame = documents.unionByName(spark.createDataFrame(rows, ODD))
    items = [(i, " ".join(words[5 * i : 5 * i + 10])) for i in range(4)] + [(9, " ".join([*words[:5], *words[25:30]]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)

    def results():
        hits = [(r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in benchmark_hits(frame, benchmark).collect()]
        return sorted(hits, key=str), rows_by_id(cut_benchmark_text(frame, benchmark), *frame.columns)

    whole = results()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 10)
    assert results() == whole
    assert sum(text == " " + " ".join(words[25:]) for _, text, *_ in whole[1]) == 4


def test_token_counts_match_greedy_splitting(spark, documents):
    pieces = ["▁", "▁ri", "▁river", "v", "ver", "er", "s", "st", "sto", "tone", "▁st", "o", "n", "e", "r", "i", "t", "▁of", "é", "la", "lamp", "▁l"]

    def greedy(word):
        word, count = "▁" + word, 0
        while word:
            piece = max((p for p in pieces if word.startswith(p)), key=len, default=None)
            known = piece or word[0]
            count += 1 if piece else len(word[0].encode())
            word = word[len(known) :]
        return count

    counter = PieceCounter(pieces)
    for _ in range(2000):
        word = "".join(RANDOM.choices("riverstonlampé!", k=RANDOM.randint(1, 12)))
        assert counter[word] == greedy(word), word
    counted = count_tokens(documents, pieces=pieces)
    expected = [(i, len((t or "").split()), sum(map(greedy, (t or "").split()))) for i, t in texts_of(documents)]
    assert rows_by_id(counted, "doc_id", "n_words", "n_tokens") == sorted(expected, key=str)


def test_language_of_held_out_texts(spark):
    north, south = ["skog", "fjell", "og", "det", "ikke", "hus"], ["casa", "monte", "que", "della", "non", "bosco"]
    rows = [(i, prose(15, (north, south)[i % 2]), ("no", "it")[i % 2]) for i in range(60)]
    frame = spark.createDataFrame([*rows, (90, None, "no"), (91, "123 ?", "it"), (92, "fjell", None)], "doc_id long, text string, lang string")
    profiles = language_profiles(frame.where("doc_id < 30 or doc_id > 89"))
    found = {r.doc_id: r.p for r in frame.select("doc_id", predicted_language(F.col("text"), profiles).alias("p")).collect()}
    assert all(found[i].lang == lang for i, _, lang in rows) and found[92].lang == "no"
    assert found[90].lang == found[91].lang == "und" and all(0 <= p.score <= 1 for p in found.values())
    nothing = frame.select(predicted_language(F.col("text"), language_profiles(frame.limit(0))).alias("p"))
    assert {r.p.lang for r in nothing.collect()} == {"und"}


def test_golay_code_is_perfect():
    table = golay_decoder()
    assert np.bincount(table).tolist() == [2048] * 4096


def test_near_duplicate_groups_match_all_pairs(spark, documents):
    base = prose(400)
    near = [(100 + i, " ".join(w if RANDOM.random() > 0.004 else "changed" for w in base.split())) for i in range(40)]
    frame = documents.select("doc_id", "text").unionByName(spark.createDataFrame(near, "doc_id long, text string"))
    rows = texts_of(frame)

    def print_of(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), seed=42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    prints = [print_of(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = [(r[0], p - (p >> 63 << 64), smallest[g]) for r, p, g in zip(rows, prints, group)]
    got = near_duplicate_groups(frame)
    assert rows_by_id(got, "doc_id", "fingerprint", "component_id") == sorted(expected, key=str)


def test_suffix_arrays():
    for _ in range(400):
        text = RANDOM.choices(range(1, RANDOM.choice([2, 3, 5])), k=RANDOM.randint(0, 40))
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("shard_bytes", [3000, 1 << 24])
def test_repeats_match_a_table_of_all_strings(documents, monkeypatch, shard_bytes):
    monkeypatch.setattr(shards, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeats, "ARRAY_SYMBOLS", 2000)
    rows = sorted(((float("inf") if i is None else i, (t or "").encode()) for i, t in texts_of(documents)))
    first = {}
    for doc, text in rows:
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], doc)
    expected = []
    for doc, text in rows:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < doc:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((None if doc == float("inf") else doc, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    assert sum(e[2] for e in expected) > 500
    got = repeats.repeat_report(documents)
    assert rows_by_id(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected, key=str)
    cut = repeats.cut_repeats(documents)
    assert cut.columns == documents.columns and cut.count() == documents.count()


def test_fingerprints_and_their_likeness(documents):
    text = prose(500).encode()
    edited = text[:1000] + b"something else" + text[1000:]
    assert likeness(fingerprint(text), fingerprint(edited)) > 0.8
    assert likeness(fingerprint(text), fingerprint(prose(500, ["other", "things", "entirely", "new"]).encode())) < 0.3
    assert edit_distance("kitten", "sitting") == 3 and edit_distance("", "ab") == 2
    order = sorted(((-1 if i is None else i, t or "") for i, t in texts_of(documents)), key=lambda r: (-r[0], r[1]))
    expected = []
    for (doc, own), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(own) // 2
        expected.append((None if doc < 0 else doc, len(own), hashlib.sha256((own[: len(own) - half] + following[:half]).encode()).hexdigest(), fingerprint(own.encode())))
    got = compare_with_next(documents)
    assert rows_by_id(got, "doc_id", "n_chars", "edited_sha256", "fingerprint") == sorted(expected, key=str)


def test_toxic_words_are_learned(spark):
    """The insults are made up for the test."""
    rows = [(i, prose(40) + (f" {RANDOM.choice(WORDS)} grumblehead {prose(3)} nitwick" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    frame = spark.createDataFrame([*rows, (900, None, 1), (901, "", 0)], "doc_id long, text string, toxic int")
    model = fit_toxicity(frame, frame.where("doc_id < 450"))
    scores = {r.doc_id: r.s for r in frame.select("doc_id", toxicity_score(F.col("text"), model).alias("s")).collect()}
    assert sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[450:]) >= 147
    assert 0 <= scores[900] <= 1 and scores[900] == scores[901]
    assert fit_toxicity(frame, frame.where("toxic = 0")) == 0.0


def test_language_model_beats_token_counts(spark, documents):
    chains = [prose(50, WORDS[:6] if i % 2 else WORDS[6:]) for i in range(200)]
    frame = documents.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(chains, 1000)), "doc_id long, text string"))
    held = (F.col("doc_id") % 7 == 2).eqNullSafe(True)
    rows = score_texts(frame, held, passes=2).collect()
    texts = texts_of(frame)
    tokens = [[*(w for w in (t or "").encode().lower().split()), None] for _, t in texts]
    counts = {}
    for (doc, _), words in zip(texts, tokens):
        for word in words if doc is None or doc % 7 != 2 else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    base = [(doc, len(w), sum(x in counts for x in w), round(sum(np.log10((counts.get(x, 0) + 1) / (total + len(counts) + 1)) for x in w), 6)) for (doc, _), w in zip(texts, tokens)]
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows), key=str) == sorted(base, key=str)
    assert {r.train_tokens for r in rows} == {total}
    unseen = [r for r in rows if r.held_out and r.doc_id > 999]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) and all(r.score <= 0 for r in rows)


def test_budgets_reach_siblings_first(spark):
    """Language a has too little for its share even in two epochs; b and c divide the rest."""
    rows = [(i, "a", "s1", 10) for i in range(10)] + [(100 + i, "b", f"s{i % 2}", 10) for i in range(400)] + [(600 + i, None, "s1", 10) for i in range(400)]
    frame = spark.createDataFrame([*rows, (None, "b", "s1", 0)], "doc_id long, lang string, source string, n int")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    chosen = mix(frame, levels, F.col("n"), share=0.5, max_epochs=2, seed=1)
    used = {r.lang: r.t for r in chosen.groupBy("lang").agg(F.sum(F.col("n") * F.col("epochs")).alias("t")).collect()}
    assert used["a"] == 200 and abs(used["b"] - 1925) <= 20 and abs(used[None] - 1925) <= 20
    again = mix(frame.repartition(5), levels, F.col("n"), share=0.5, max_epochs=2, seed=1)
    assert rows_by_id(again, "doc_id", "epochs") == rows_by_id(chosen, "doc_id", "epochs")
    assert mix(frame.limit(0), levels, F.col("n")).count() == 0


def test_tool_calls_are_linked_and_ordered(spark):
    """The chat is made up for the test."""
    schema = "conv_id long, turn long, role string, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"

    def call(turn, name, use=None, size=1):
        return (1, turn, "assistant", None, [(f"c{turn}", name, json.dumps({"size": size, "from": use and f"$call:{use}"}))], None)

    rows = [call(1, "get", "c2"), call(2, "get", "c3"), call(3, "get"), call(4, "get", "c5"), call(5, "get", "c4"), call(6, "get", size="x"), call(7, "hack")]
    rows += [(1, 9, "tool", f"r{i}", None, f"c{i}") for i in (1, 2, 3, 4, 5, 8)] + [(None, 1, "tool", None, None, None), rows[0]]
    found = {r.call_id: r for r in link_tool_calls(spark.createDataFrame(rows, schema), {"get": {"properties": {"size": {"type": "integer"}}}}).collect()}
    assert [found[f"c{i}"].step for i in range(1, 8)] == [2, 1, 0, None, None, 0, 0]
    faults = [found[f"c{i}"].fault for i in range(1, 9)]
    assert faults == [None, None, None, "circle of calls", "circle of calls", "arguments.size is not of type integer", "unknown tool", "result without a call"]
    assert found["c3"].message == '{"arguments":{"from":null,"size":1},"id":"c3","name":"get","result":"r3"}'
    assert schema_fault({"a": [1, True]}, {"properties": {"a": {"items": {"type": "number"}}}}) == "arguments.a[1] is not of type number"


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert near_duplicate_groups(none).count() == repeats.repeat_report(none).count() == compare_with_next(none).count() == 0
    assert benchmark_hits(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert score_texts(none, F.lit(False)).count() == 0


def test_few_kept_vectors_change_no_prediction():
    """The texts mix letters of several made-up scripts."""
    texts = ["".join(chr(RANDOM.choice([97, 1072, 0x4E00, 945]) + RANDOM.randrange(24)) for _ in range(300)) for _ in range(20)]
    many, few = TrigramVectors(), TrigramVectors(kept=10)
    for text in texts:
        counted = trigram_counts(text)
        assert (many.bundle(*counted) == few.bundle(*counted)).all()


def test_signatures_of_repetitive_texts_are_bounded():
    """Made-up markup that is cut at every tag."""
    cells = b"<td></td>" * 20_000
    assert max(map(len, fingerprint(cells).split(":"))) <= 64
    assert likeness(fingerprint(cells), fingerprint(cells + b"<td>")) > 0.5


def test_halves_of_surrogate_pairs_stay_escaped():
    """The argument is made up: valid JSON that names half a character."""
    text = canonical_json(json.loads('{"b":"\\ud800 \\u00e9","a":"\\ud83d\\ude00"}'))
    assert text == '{"a":"\U0001f600","b":"\\ud800 é"}' and json.loads(text)["b"] == "\ud800 é"
    text.encode()


def test_texts_without_tokens_are_not_selected(spark):
    rows = [(1, ""), (2, "\n"), (3, None), (4, "a b\n"), (5, " c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", token_count("text"))
    assert sorted((r.doc_id, r.n) for r in frame.collect()) == [(1, 0), (2, 0), (3, 0), (4, 2), (5, 1)]
    assert {r.doc_id for r in mix(frame, {"all": F.lit(1)}, token_count("text")).collect()} == {4, 5}
