"""Token counts and packing: every token accounted for, ids equal to the
tokenizer library's."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirelake.llm import packing, token_counts
from hirelake.llm.encoding import encoder, read_vocabulary, vocabulary_path

TEXTS = ["one two  three\n\n four", None, "", "Ñandú çà 🙂 <|endoftext|> don't", "word " * 3000, "x" * 5000, "a", "a",
         " tab\t end ", "12,345.67 %%% ||| --"] * 3


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_gives_the_tokenizers_ids(ids):
    encode = encoder(read_vocabulary(vocabulary_path()))
    for text in TEXTS:
        assert encode(text or "").tolist() == ids(text)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([
    "a", "b'", "'s", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "\u2028", "\u3000", "\u200b",
    "\u180e", "\ufeff", "\0", "1", "!", "é", "e\u0301", "漢", "🙂", "<|endoftext|>", "<|"])).map("".join))
def test_words_give_the_ids_of_the_whole_text(ids, text):
    assert encoder(read_vocabulary(vocabulary_path()))(text).tolist() == ids(text)


def test_context_limits_equal_plain_sums(spark, ids):
    docs = spark.createDataFrame([(t, 1) for t in TEXTS], "text string, length int")
    lengths = [len(ids(t)) for t in TEXTS]
    limits = token_counts.context_limits(token_counts.length_histogram(docs, vocabulary_path()))
    rows = {r.limit: r for r in limits.collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r.documents == lengths.count(limit)
        assert r.longer_documents == sum(n > limit for n in lengths)
        assert r.longer_tokens == sum(n for n in lengths if n > limit)
        assert r.kept_tokens == sum(min(n, limit) for n in lengths)
        assert r.total_tokens == sum(lengths)
        assert r.quantile == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    asked = token_counts.at_limits(limits, [0, 2, 1000, 10**6]).collect()
    assert {r.limit: r.kept_tokens for r in asked} == {c: sum(min(n, c) for n in lengths) for c in (0, 2, 1000, 10**6)}
    assert token_counts.context_limits(token_counts.length_histogram(docs.limit(0), vocabulary_path())).count() == 0


def test_packing_holds_every_token_once(spark, ids):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, offset int")
    pieces = packing.pack(docs, vocabulary_path(), capacity=256).toPandas()
    for doc, rows in pieces.sort_values("start").groupby("doc_id"):
        tokens = np.array([*ids(TEXTS[doc]), packing.END_ID], "<u4")
        assert rows["start"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() == len(tokens) == rows["doc_tokens"].iloc[0]
        for r in rows.itertuples():
            assert r.ids_crc32 == zlib.crc32(tokens[r.start:r.start + r.length].tobytes())
    assert set(pieces["doc_id"]) == set(range(len(TEXTS)))
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        size = rows["length"].sum()
        assert size <= 256 and size & (size - 1) == 0  # full, or a power of two: no padding
    assert packing.pack(docs.limit(0), vocabulary_path()).count() == 0


def test_differencing_gives_nearly_equal_windows():
    sizes = np.random.default_rng(2).integers(1, 2048, 900).tolist()
    windows = packing.difference(sizes, 450)
    assert sorted(i for w in windows for i in w) == list(range(900))
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert max(sums) - min(sums) < 0.35 * np.mean(sums)
    many = packing.difference(sizes, 60)
    sums = [sum(sizes[i] for i in w) for w in many]
    assert max(sums) - min(sums) < 0.02 * np.mean(sums)
