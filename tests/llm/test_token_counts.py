"""Token counts against the tokenizer itself. All texts are made up for the tests."""

import os
import random

import pyarrow as pa
import pytest

from petaline.llm import common, token_counts


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizer(model_file):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


def test_whole_tokens_are_those_that_encode_alone(model_file, tokenizer):
    whole = set(token_counts.whole_tokens(model_file))
    assert all(len(tokenizer.encode(word)) == 1 for word in whole)
    others = {p[1:] for p in map(tokenizer.id_to_piece, range(tokenizer.get_piece_size())) if p.startswith("▁")} - whole
    assert {"the", "of"} <= whole and all(len(tokenizer.encode(word)) != 1 for word in others if word.strip("▁"))


def test_counts_equal_the_tokenizers_own(model_file, tokenizer):
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "   ", "\n", " the", " of", "▁", "é", "\t", "<s>", "</s>", " ", "　", "日本", "\0", "."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20000)]
    counter = token_counts.TokenCounter(model_file, token_counts.whole_tokens(model_file))
    # A slice of a longer array has offsets that don't start at 0.
    counts = counter.count(pa.array(["x  y", *texts])[1:])
    assert counts.tolist() == [len(ids) for ids in tokenizer.encode(texts)]


def test_documents_with_odd_rows(spark, model_file, tokenizer):
    long = "word  and more words\n" * 20000
    rows = [(1, "A few words.", 7), (1, "A few words.", 7), (2, None, 7), (3, "", 7), (None, "  ", 7), (4, long, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens int")
    found = token_counts.count_tokens(docs, model_file, limit=3)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    counts = [len(tokenizer.encode(text or "")) for _, text, _ in rows]
    expected = [(i, len(text or ""), n, n > 3) for (i, text, _), n in zip(rows, counts)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(docs.limit(0), model_file).isEmpty()


def test_texts_are_cut_into_slices_of_bounded_size():
    texts = pa.array(["a" * n for n in (4, 4, 4, 30, 0, 1)])
    assert list(common.byte_slices(texts, 10)) == [(0, 2), (2, 3), (3, 4), (4, 6)]
    assert list(common.byte_slices(texts[:0])) == [(0, 0)]
