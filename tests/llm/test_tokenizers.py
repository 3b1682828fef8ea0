"""Test chunked token counting and per-word encoding against the tokenizer libraries run on full texts."""

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cytospark.llm import sentence_pieces
from cytospark.llm.queries import load_sentencepiece_model, get_tokenizer_path
from cytospark.llm.token_counts import count_tokens
from tests.llm.corpora import make_documents_df

FRAGMENTS = [
    *(" ", "  ", " " * 20, "\n", "\n\n", "\t", "\r\n", "\xa0", "▁", "\x00"),
    *("\x1c", "\x85", "\u180e", "\u200b", "\u2028", "\u3000", "\ufeff"),
    *("the", "Words", "'ll", "'s", "'", "12345", "!?", "é", "é", "İ", "漢字", "😀"),
    *("<|endoftext|>", "<|end", "<s>", "</s>", "<unk>"),
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(250))) for _ in range(150)
    ]
    long_run_texts = [
        "a" * 3000,
        " " * 1500,
        "Some words. " * 30 + "x" * 700 + " and more" * 30,
    ]
    return dict(enumerate(["", *FRAGMENTS, *random_texts, *long_run_texts]))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_even_when_overlap_must_grow(spark, texts, name):
    path = get_tokenizer_path(name)
    tokenizer = (
        Tokenizer.from_file(path)
        if "json" in name
        else SentencePieceProcessor(model_file=path)
    )
    counts_df = count_tokens(
        make_documents_df(spark, texts), path, chunk_chars=120, overlap_chars=100
    )
    expected = {doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()}
    assert dict(counts_df.drop("n_bytes").collect()) == expected


def test_per_word_encoding_matches_full_text_encoding(spark, texts, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "TABLE_CHUNKS", 50)
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    model = load_sentencepiece_model(spark)
    encoded_df = model.encode(
        make_documents_df(spark, texts), add_begin=True, add_end=True, block_bytes=3000
    )
    expected = {
        doc_id: processor.encode(text, add_bos=True, add_eos=True)
        for doc_id, text in texts.items()
    }
    assert dict(encoded_df.collect()) == expected


def test_decode_round_trips_text_except_whitespace_marker(spark, texts):
    model = load_sentencepiece_model(spark)
    decoded_df = model.encode(make_documents_df(spark, texts)).select(
        "doc_id", model.decode("ids")
    )
    assert dict(decoded_df.collect()) == {
        doc_id: text.replace("▁", " ") for doc_id, text in texts.items()
    }
    assert spark.range(1).select(
        model.decode(F.lit(None).cast("array<int>"))
    ).first() == (None,)
