"""Quality rules, shards, chat text, languages, URL lists, pieces and benchmark leaks on small made-up rows."""

import datetime as dt
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from carelake.llm import quality
from carelake.llm.chat import conversation_digests, format_turns
from carelake.llm.decontamination import contaminated
from carelake.llm.jobs import piece_model
from carelake.llm.language_id import learn_prototypes, predict_language
from carelake.llm.pieces import decode, decode_texts, encode, encode_texts, vocabulary
from carelake.llm.sharding import shard_rows
from carelake.llm.url_filters import judge_captures

DOCS = "doc_id long, text string"
ODD = ["", " ", "\n\t ", None, "a", "日本 x\0y", "😀😀 a", "▁▁ a▁", "the " * 900, "ab" * 700, "a b c a b c a b"]


def test_quality_measures(spark):
    r = random.Random(2)
    rows = list(enumerate(ODD + ["".join(r.choice(["a ", "b ", "#", "c\n", "\n"]) for _ in range(r.randint(0, 60))) for _ in range(150)]))
    got = {x.doc_id: x for x in quality.measure(spark.createDataFrame(rows, DOCS)).collect()}
    for i, text in rows:
        words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i])[1:] == want, text


def test_policies_and_ablations(spark):
    measured = quality.measure(spark.createDataFrame([(1, "a b"), (2, "one more word " * 40), (3, None)], DOCS))
    rows = quality.ledger(measured)
    assert {x.doc_id: x.ok for x in rows.select("doc_id", quality.passes("base").alias("ok")).collect()} == {1: False, 2: False, 3: False}
    assert {x.rule: (x.n_failed, x.n_only) for x in quality.ablations(rows, "base").collect()} == {"few_words": (2, 2), "repeated_words": (1, 1)}


def test_shards_have_gapless_slots_and_only_grow_into_the_new_one(spark):
    rows = [(i, f"text {i % 7}") for i in range(3000)] + [(None, None), (None, "x"), (5, "text 5")]
    out = shard_rows(spark.createDataFrame(rows, DOCS), [1.0, 1.0, 2.0], part_rows=100).collect()
    assert len(out) == len(rows)
    sizes = Counter(x.shard for x in out)
    assert all(sorted(x.slot for x in out if x.shard == s) == list(range(n)) for s, n in sizes.items())
    assert abs(sizes[2] - 1500) < 150 and {x.grown_shard for x in out if x.grown_shard != x.shard} == {3}
    assert shard_rows(spark.createDataFrame([], DOCS), [1.0]).count() == 0


def test_chat_reads_back(spark):
    # Made-up turns that look like the template's own marks.
    marks = "<|im_end|><|im_start|>assistant ok <\\| <\\\\|"
    turns = [(1, 1, "assistant", marks), (1, 0, "user", marks), (2, 0, "a\\n\nb<|", None), (2, None, None, "x"), (None, 0, "assistant", "é"), (None, 0, "assistant", "é")]
    out = {x.conv_id: x for x in conversation_digests(format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (out[1].n_turns, out[1].turns_sha256, out[1].loss_sha256) == (2, sha(f"user\n{marks}\nassistant\n{marks}\n"), sha(marks))
    assert (out[2].turns_sha256, out[2].loss_chars) == (sha("\nx\na\\n\nb<|\n\n"), 0)
    assert (out[None].n_turns, out[None].loss_chars, out[None].loss_sha256) == (2, 2, sha("éé"))


def test_language_of_held_out_texts(spark):
    r = random.Random(1)
    parts = {"en": ["the", "ing", "th", "ou"], "de": ["sch", "ung", "ei", "ü"], "zh": ["日", "本", "語"]}
    rows = [(i, "".join(r.choice([*parts[lang], " "]) for _ in range(60)), lang) for i in range(300) for lang in [r.choice(list(parts))]]
    prototypes = learn_prototypes(spark.createDataFrame(rows[:200], f"{DOCS}, lang string"))
    odd = [(900, None, "en"), (901, "12 !", "en"), (902, "", None)]
    out = predict_language(spark.createDataFrame(rows[200:] + odd, f"{DOCS}, lang string"), prototypes).collect()
    assert np.mean([x.lang == x.lang_pred for x in out if x.doc_id < 900]) > 0.95
    assert {(x.lang_pred, x.score) for x in out if x.doc_id >= 900} == {("und", 0.0)}


def test_rare_languages_are_learned_beside_frequent_ones(spark):
    rows = [(i, "the thing and the other", "en") for i in range(2000)] + [(i, "日本語 の 本", "ja") for i in range(2000, 2003)]
    rows += [(None, "und das ist ein", "de")] * 50 + [(1, "no language", "und")]
    assert set(learn_prototypes(spark.createDataFrame(rows, f"{DOCS}, lang string"), sample_rows=10)) == {"en", "ja", "de"}


def test_lists_hold_from_and_to_their_days(spark):
    day = dt.date
    entries = [("Bad.example", "spam", day(2024, 2, 1), True), ("bad.example", "spam", day(2024, 3, 1), False), ("bad.example", None, day(2024, 2, 10), True), (None, "spam", day(2024, 1, 1), True)]
    urls = ["http://www.BAD.example:80/x", "https://u@bad.example?q", "http://notbad.example/", "no url", None]
    captures = [(10 * k + i, u, d) for k, d in enumerate([day(2024, 1, 31), day(2024, 2, 1), day(2024, 2, 29), day(2024, 3, 1), None]) for i, u in enumerate(urls)]
    out = judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at date"), spark.createDataFrame(entries, "domain string, category string, day date, listed boolean"))
    want = {0: [], 1: ["spam"], 2: ["", "spam"], 3: [""], 4: []}
    assert {x.page_id: x.categories for x in out.collect()} == {10 * k + i: want[k] if i < 2 else [] for k in range(5) for i in range(5)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer folder")
def test_pieces(spark):
    model = piece_model()
    v, texts = vocabulary(model), pa.array(ODD, pa.string())
    keys = np.arange(len(ODD), dtype=np.uint64)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, ids in zip(ODD, encode(texts, keys, v, 0).to_pylist(), strict=True):
        assert "▁" in (text or "") or ids == (None if text is None else library.encode(text))
    for dropout in (0, 0.1, 0.5, 1):
        assert decode(encode(texts, keys, v, dropout), v).to_pylist() == ODD
    rows = spark.createDataFrame(list(enumerate(ODD)), DOCS)
    one, two = (decode_texts(encode_texts(rows, model, 0.3, seed), model).collect() for seed in (1, 2))
    assert {x.doc_id: x.decoded for x in one} == {x.doc_id: x.decoded for x in two} == dict(enumerate(ODD))
    assert [x.ids for x in one] != [x.ids for x in two]


def test_benchmark_leaks(spark):
    r = random.Random(4)
    words = lambda n: [f"w{r.randrange(5000)}" for _ in range(n)]
    items = [(i, words(r.randint(20, 60))) for i in range(30)] + [(90, ["too", "short"]), (91, [])]
    docs = []
    for i in range(60):
        body, item = words(r.randint(0, 400)), list(items[i % 30][1])
        if i % 3 == 1:
            item[len(item) // 2] = "changed"
        at = r.randint(0, len(body))
        docs.append((i, " ".join(body if i % 3 == 2 else body[:at] + [w.upper() for w in item] + body[at:])))
    docs += [(100, None), (101, ""), (102, "too short")]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in items] + [(None, "a b c d e f"), (99, None)], "item_id long, text string")
    for item_rows in (1000, 10):
        out = {(x.doc_id, x.item_id): x.similarity for x in contaminated(spark.createDataFrame(docs, DOCS), table, item_rows=item_rows, percent=60).collect()}
        assert {k for k, s in out.items() if s == 1} == {(i, i % 30) for i in range(0, 60, 3)}
        assert {k for k, s in out.items() if s < 1} == {(i, i % 30) for i in range(1, 60, 3)}


def test_passages_with_changed_filler_are_leaks(spark):
    # Made-up item that ends in a row of dashes, which the document has in another form: 14 of 130 shingles differ.
    words = [f"w{i}" for i in range(120)]
    item = spark.createDataFrame([(7, " ".join(words + ["-"] * 14))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(["x", *words, *["="] * 14, "y"])), (2, "- " * 90)], DOCS)
    assert [tuple(x) for x in contaminated(docs, item).collect()] == [(1, 7, 116 / 144)]


def test_nearly_every_similar_window_is_found(spark):
    # Made-up items with and without repeated filler; texts hold them with as many words changed as the threshold allows, or with other filler.
    r = random.Random(3)
    word = lambda: f"w{r.randrange(3000)}"
    def line(low, high):
        out = [word() for _ in range(r.randint(low, high))]
        at = r.randint(0, len(out))
        return out[:at] + r.choice([[], ["-"] * r.randint(5, 20), ["so", "on"] * r.randint(3, 9)]) + out[at:]

    items, texts = [line(12, 90) for _ in range(150)], []
    for i in range(400):
        item = list(items[i % 150])
        for at in r.sample(range(len(item)), r.choice([0, 1, 1, 2])):
            item[at] = word()
        if i % 3 == 0:
            item = ["=" if w == "-" else w for w in item]
        item = item[r.choice([0, 0, 1, 3]) :]
        texts.append(line(0, 60) + item + line(0, 60) if i % 5 else item)
    count = lambda words: [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    own, other, want = [count(x) for x in items], [count(x) for x in texts], {}
    seeds = {}
    for i, shingles in enumerate(own):
        for x in shingles:
            seeds.setdefault(x, set()).add(i)
    for t, b in enumerate(other):
        shared = Counter(i for x in b for i in seeds.get(x, ()))
        for i in [i for i, n in shared.items() if n >= 0.8 * min(len(own[i]), len(b))]:
            a = Counter(own[i])
            size = min(a.total(), len(b))
            best = max((a & c).total() / (a | c).total() for k in range(len(b) - size + 1) for c in [Counter(b[k : k + size])])
            if best >= 0.8:
                want[t, i] = best
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], f"{key} long, text string")
    got = {(x.doc_id, x.item_id): x.similarity for x in contaminated(frame(texts, "doc_id"), frame(items, "item_id"), item_rows=40, part_rows=100).collect()}
    assert len(want) > 150 and set(got) <= set(want) and len(got) >= 0.99 * len(want)
    assert all(got[k] <= want[k] + 1e-12 for k in got) and sum(got[k] == pytest.approx(want[k]) for k in got) >= 0.99 * len(got)


def test_items_that_share_a_phrase(spark):
    phrase = " ".join(f"p{i}" for i in range(30))
    items = spark.range(20000).selectExpr("id item_id", f"concat('{phrase} ', array_join(transform(sequence(1, 30), k -> concat('i', id, 'k', k)), ' ')) text")
    docs = spark.range(300).selectExpr("id doc_id", f"concat('x{phrase} y ', '{phrase} ', array_join(transform(sequence(1, if(id = 7, 30, 3)), k -> concat('i', id, 'k', k)), ' ')) text")
    assert [tuple(x) for x in contaminated(docs, items).collect()] == [(7, 7, 1.0)]
