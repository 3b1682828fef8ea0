"""Compute exact token counts, distributing large documents across tasks.

A large document is split into overlapping chunks that are encoded independently. Pre-tokenization
splits text into words from left to right without lookbehind, and no token crosses a word boundary.
Once two adjacent chunks start a word at the same offset they therefore agree from there on, and their
encodings can be spliced at that offset. If an overlap has no such offset, the document is retried
with a larger overlap.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cytospark.execution.checkpoints import materialise_with_metrics
from cytospark.execution.partitions import get_shuffle_partitions
from cytospark.llm.documents import join_by_id, deduplicate_by_id, select_texts
from cytospark.llm.ragged import rebatch_by_bytes
from cytospark.llm.sentence_pieces import WHITESPACE_MARKER, has_cross_word_pieces

OVERLAP_GROWTH_FACTOR = 8
MAX_CACHED_WORDS = 750_000
_ENCODE_BATCH_BYTES = 256 << 10
_LOOKAHEAD_CHARS = 4
_MAX_CACHED_WORD_CHARS = 64
# Matches a word with its leading whitespace. Unlike Unicode, Python treats U+001C to U+001F as space.
_WORD_PATTERN = re.compile(r"\s*+[\S\x1c-\x1f]++|\s+")

_CHUNKS_SCHEMA = (
    "doc_id bigint, n_bytes bigint, start bigint, is_last boolean, text string"
)
_ENCODED_SCHEMA = (
    "doc_id bigint, n_bytes bigint, start bigint, is_last boolean, "
    "tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>"
)


class _WordOffsets(NamedTuple):
    """Start offset and preceding token count of each word but the first, and the total token count."""

    offsets: np.ndarray
    tokens_before: np.ndarray
    tokens: int


class _TokenCountCache(dict):
    """A bounded cache of per-word token counts that calls the tokenizer on a miss."""

    def __init__(self, count: Callable[[str], int]):
        self._count = count

    def __missing__(self, word: str) -> int:
        num_tokens = self._count(word)
        if len(self) < MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = num_tokens
        return num_tokens


class _JsonTokenizer:
    """Wraps a Hugging Face ``tokenizers`` JSON file.

    ``margin`` is the number of trailing characters in which chunking may truncate an added token.
    """

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = _LOOKAHEAD_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )
        self._word_counts = _TokenCountCache(self._encoded_length)
        self._is_additive = _splits_on_whitespace(self._tokenizer)

    def count(self, text: str) -> int:
        if self._is_additive:
            return sum(map(self._word_counts.__getitem__, _WORD_PATTERN.findall(text)))
        return self._encoded_length(text)

    def words(self, text: str) -> _WordOffsets:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts, ends = (
            np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
            .reshape(-1, 2)
            .T
        )
        first_token_indices = 1 + np.flatnonzero(
            (np.diff(encoding.word_ids) != 0) & (starts[1:] >= ends[:-1])
        )
        return _WordOffsets(
            starts[first_token_indices], first_token_indices, len(encoding)
        )

    def _encoded_length(self, text: str) -> int:
        return len(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether it is safe to encode each word separately, with its leading whitespace."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or re.search(r"\s", token.content) for token in added_tokens
        )
    )


class _SentencePieceTokenizer:
    """Wraps a SentencePiece model. Models with cross-word pieces have no splice points."""

    margin = _LOOKAHEAD_CHARS

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        self._has_words = not has_cross_word_pieces(self._processor)

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def words(self, text: str) -> _WordOffsets:
        encoding = self._processor.encode(text, out_type="offset_mapping")
        pieces = np.array(encoding["pieces"], dtype=np.str_)
        is_word_start = np.char.startswith(
            pieces[1:], WHITESPACE_MARKER
        ) & ~np.char.endswith(pieces[:-1], WHITESPACE_MARKER)
        first_token_indices = 1 + np.flatnonzero(is_word_start & self._has_words)
        starts = np.array(encoding["offsets"], dtype=np.int64).reshape(-1, 2)[:, 0]
        return _WordOffsets(
            starts[first_token_indices], first_token_indices, len(pieces)
        )


class _DistributedTokenizer(NamedTuple):
    """A tokenizer file broadcast to the executors."""

    kind: type
    content: Broadcast

    def alongside(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[_JsonTokenizer | _SentencePieceTokenizer, pa.RecordBatch]]:
        """Yield ``(tokenizer, batch)`` in small batches. Empty partitions never load the tokenizer."""
        tokenizer = None
        for batch in rebatch_by_bytes(batches, _ENCODE_BATCH_BYTES):
            tokenizer = tokenizer or self.kind(self.content.value)
            yield tokenizer, batch


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)``, matching the tokenizer's count for each full text.

    ``tokenizer_path`` points to a ``tokenizers`` ``.json`` file or a SentencePiece model. No special
    tokens, truncation or padding are applied. Texts longer than ``chunk_chars`` are split into chunks
    with an initial overlap of ``overlap_chars``. A null or empty text has 0 bytes and 0 tokens. Rows
    with a null id are dropped, and duplicate ids are resolved by keeping the lexicographically
    greatest text.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    spark = docs.sparkSession
    tokenizer = _DistributedTokenizer(
        _JsonTokenizer if tokenizer_path.endswith(".json") else _SentencePieceTokenizer,
        spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes()),
    )
    texts = select_texts(deduplicate_by_id(docs))
    is_large = F.length("text") > chunk_chars
    counts = [_count_unchunked_tokens(texts.filter(~is_large), tokenizer)]
    pending = texts.filter(is_large)
    has_failed = F.isnull("n_tokens")
    while True:
        chunks = _cut(pending, max(chunk_chars, overlap_chars), overlap_chars)
        repartitioned = chunks.repartition(
            get_shuffle_partitions(spark), "doc_id", "start"
        )
        merged_counts, metrics = materialise_with_metrics(
            _merge_chunk_counts(
                _encode_chunks(repartitioned, tokenizer, overlap_chars)
            ),
            failed=F.count_if(has_failed),
        )
        counts.append(merged_counts.filter(~has_failed))
        if not metrics["failed"]:
            return reduce(DataFrame.unionByName, counts)
        pending = join_by_id(
            texts.filter(is_large), merged_counts.filter(has_failed), "left_semi"
        )
        overlap_chars *= OVERLAP_GROWTH_FACTOR


def _count_unchunked_tokens(
    texts: DataFrame, broadcast_tokenizer: _DistributedTokenizer
) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokenizer, batch in broadcast_tokenizer.alongside(batches):
            counts = pa.array(
                map(tokenizer.count, batch["text"].to_pylist()), pa.int64()
            )
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    return _with_byte_length(texts).mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def _with_byte_length(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "text"
    )


def _cut(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks that start every ``stride`` characters and overlap by ``overlap``."""

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for document in (
            row for batch in rebatch_by_bytes(batches) for row in batch.to_pylist()
        ):
            text = document.pop("text")
            starts = range(0, max(1, len(text) - overlap), stride)
            for start in starts:
                position = {"start": start, "is_last": start == starts[-1]}
                chunk = {
                    **document,
                    **position,
                    "text": text[start : start + stride + overlap],
                }
                yield pa.RecordBatch.from_pylist([chunk])

    return _with_byte_length(texts).mapInArrow(split_into_chunks, _CHUNKS_SCHEMA)


def _encode_chunks(
    chunks: DataFrame, broadcast_tokenizer: _DistributedTokenizer, overlap: int
) -> DataFrame:
    """Count each chunk's tokens, and the tokens before each word in its head and tail overlaps."""
    boundary_map_type = pa.map_(pa.int64(), pa.int64())

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokenizer, batch in broadcast_tokenizer.alongside(batches):
            token_counts, heads, tails = [], [], []
            for text, start in zip(
                batch["text"].to_pylist(), batch["start"].to_pylist()
            ):
                words = tokenizer.words(text)
                boundaries = np.column_stack(
                    [words.offsets + start, words.tokens_before]
                )
                head_end, tail_start, margin_start = np.searchsorted(
                    words.offsets,
                    [overlap, len(text) - overlap, len(text) - tokenizer.margin],
                )
                token_counts.append(words.tokens)
                heads.append(dict(boundaries[:head_end].tolist()))
                # Truncation can change the words in the margin, and hence the two words before them.
                tails.append(
                    dict(boundaries[tail_start : max(0, margin_start - 2)].tolist())
                )
            yield (
                batch.drop_columns("text")
                .append_column("tokens", pa.array(token_counts, pa.int64()))
                .append_column("head", pa.array(heads, boundary_map_type))
                .append_column("tail", pa.array(tails, boundary_map_type))
            )

    return chunks.mapInArrow(encode_partition, _ENCODED_SCHEMA)


def _merge_chunk_counts(encoded_chunks: DataFrame) -> DataFrame:
    """Sum each document's tokens between splice points, or null if adjacent chunks do not align."""
    with_next_head = encoded_chunks.withColumn(
        "next_head", F.lead("head").over(Window.partitionBy("doc_id").orderBy("start"))
    )
    splice_offset = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    tokens_before_next = F.try_element_at("tail", splice_offset) - F.try_element_at(
        "next_head", splice_offset
    )
    chunk_tokens = F.when(F.col("is_last"), F.col("tokens")).otherwise(
        tokens_before_next
    )
    return with_next_head.groupBy("doc_id", "n_bytes").agg(
        F.when(F.count(chunk_tokens) == F.count("*"), F.sum(chunk_tokens)).alias(
            "n_tokens"
        )
    )
