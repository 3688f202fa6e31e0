"""Token counts of all prefixes against encoding each prefix anew."""

import os
import random
import unicodedata

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm.jobs import word_tokenizer
from carelake.llm.token_counts import WordTokens, count_tokens, longest_within, n_tokens, tokens_until

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer folder")
PARTS = ["'re", "'s", "'ll", "don't", "the", "aaaaaaa", "ΑΣ", "İ", "é", "́", "̸", "日本", "😂😂😂😂", " ", "\n\t", " ", "\x1c", "--", "!!!", "12", "<|endoftext|>", "<|endo", "ing", "Tion"]


@pytest.fixture(scope="module")
def encode():
    library = Tokenizer.from_str(word_tokenizer().decode())
    return lambda text: len(library.encode(text, add_special_tokens=False).ids)


def test_every_prefix_is_counted_as_if_encoded_alone(encode):
    r, tokens = random.Random(1), WordTokens(word_tokenizer())
    texts = ["".join(r.choice(PARTS) for _ in range(r.randint(0, 9))) for _ in range(700)] + ["x" * 400, ""]
    for text, counts in zip(texts, tokens.counts(texts), strict=True):
        assert (counts[-1] if len(counts) else 0) == encode(text), text
        if unicodedata.is_normalized("NFC", text):
            assert counts.tolist() == [encode(text[: i + 1]) for i in range(len(text))], text


def test_limits_are_answered_from_the_counts(spark, encode):
    r = random.Random(2)
    texts = {i: "".join(r.choice(PARTS[:12]) for _ in range(30)) for i in range(20)} | {20: "", 21: None, None: "a b"}
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], "doc_id long, text string, counts string, id string")
    out = count_tokens(rows, word_tokenizer()).select(
        "doc_id", "n_bytes", n_tokens(F.col("counts")).alias("n"), tokens_until(F.col("counts"), F.lit(9)).alias("first"), longest_within(F.col("counts"), 7).alias("fit")).collect()
    assert len(out) == len(texts)
    for x in out:
        text = unicodedata.normalize("NFC", texts[x.doc_id] or "")
        fits = [i for i in range(len(text) + 1) if encode(text[:i]) <= 7]
        assert tuple(x)[1:] == (len((texts[x.doc_id] or "").encode()), encode(text), encode(text[:9]), max(fits))
    assert count_tokens(rows.limit(0), word_tokenizer()).count() == 0
