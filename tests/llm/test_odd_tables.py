"""Every operator on empty tables, and on tables whose other columns are named like its own."""

import os

import pytest

import corpus_pipeline
from carelake.llm import quality
from carelake.llm.byte_dedup import remove_repeated_bytes
from carelake.llm.chat import conversation_digests, format_turns
from carelake.llm.decontamination import contaminated
from carelake.llm.jobs import piece_model
from carelake.llm.language_id import learn_prototypes, predict_language
from carelake.llm.near_dedup import near_duplicates
from carelake.llm.pieces import decode_texts, encode_texts
from carelake.llm.sharding import shard_rows
from carelake.llm.url_filters import judge_captures
from carelake.llm.word_dedup import remove_repeated_passages

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operators use for results or on the way to them.
NAMES = ["id", "rest", "key", "kept", "component", "component_id", "words", "size", "shard", "slot", "part", "ids", "score", "value",
         "chunk", "bucket", "block", "host", "categories", "signature", "n_words", "failed", "decoded", "similarity", "lang_pred"]
TEXTS = [None, "", "the same words " * 40, "the same words " * 40, "some other text of a few words", "x" * 5000]
needs_model = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer folder")


def pieces(docs):
    return decode_texts(encode_texts(docs, piece_model(), 0.1), piece_model())


OPERATORS = {
    "bytes": remove_repeated_bytes,
    "passages": remove_repeated_passages,
    "near": near_duplicates,
    "quality": lambda d: quality.ledger(quality.measure(d)),
    "shards": lambda d: shard_rows(d, [1.0, 2.0]),
    "language": lambda d: predict_language(d, learn_prototypes(d)),
    "pieces": pieces,
}


@pytest.mark.parametrize("name", [pytest.param(n, marks=needs_model) if n == "pieces" else n for n in OPERATORS])
def test_one_row_each_whatever_the_other_columns_are(spark, name):
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(TEXTS)], DOCS)
    clashing = docs.selectExpr("*", *[f"'x' {n}" for n in NAMES], "array(1) `list`", "map('a', struct(1 b)) `map`")
    plain, odd = OPERATORS[name](docs), OPERATORS[name](clashing)
    own = [c for c in plain.columns if c not in ("lang", "source", "n_chars", "rest")]
    rows = [sorted(map(str, x.select(*own).collect())) for x in (plain, odd)]
    assert len(rows[0]) == len(TEXTS) and rows[0] == rows[1]
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_benchmarks_captures_and_conversations(spark):
    docs = spark.createDataFrame([(1, "one two three four five six", "x", "x")], "doc_id long, text string, item string, id string")
    items = spark.createDataFrame([(7, "one two three four five six", "x", "x")], "item_id long, text string, block string, doc_id string")
    assert [tuple(x) for x in contaminated(docs, items).collect()] == [(1, 7, 1.0)]
    assert contaminated(docs, items.limit(0)).count() == contaminated(docs.limit(0), items).count() == 0

    pages = spark.createDataFrame([(1, "http://a.b/", None, "x", "x")], "page_id long, url string, fetched_at date, host string, domain string")
    entries = spark.createDataFrame([], "domain string, category string, day date, listed boolean")
    assert [x.blocked for x in judge_captures(pages, entries).collect()] == [False]

    turns = spark.createDataFrame([(1, 0, "assistant", "ok", "x")], "conv_id long, turn long, role string, text string, formatted string")
    assert [x.loss_chars for x in conversation_digests(format_turns(turns)).collect()] == [2]
    assert conversation_digests(format_turns(turns.limit(0))).count() == 0


def test_language_stage_with_and_without_labels(spark):
    # Made-up texts: the last English one is labelled as Japanese, some have no letters.
    texts = ["the thing and the other"] * 5 + ["日本語 の 本"] * 5 + ["the other thing", "12 34", None]
    labels = ["en"] * 5 + ["ja"] * 5 + ["ja", "en", "en"]
    stage = lambda langs: {x.doc_id: x.lang for x in corpus_pipeline.identify_language(
        spark, spark.createDataFrame([(i, t, x, "web", 0) for i, (t, x) in enumerate(zip(texts, langs, strict=True))], DOCS), "").collect()}
    assert stage(labels) == dict(enumerate(["en"] * 5 + ["ja"] * 5 + ["en"]))
    assert stage([None] * 13) == dict.fromkeys(range(11))


@needs_model
def test_stages_keep_clean_documents(spark, tmp_path):
    # Made-up texts: two copies, one with a benchmark item, one without letters, and clean ones.
    item = " ".join(f"item{i}" for i in range(30))
    texts = [" ".join(f"w{k}x{i}" for i in range(80)) for k in range(4)]
    texts += [texts[0], f"{item} and more of it", "12 34", None]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(x.doc_id for x in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [0, 1, 2, 3]
