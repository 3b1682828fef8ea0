"""Encode texts with a SentencePiece model, segmenting each distinct word only once.

If no piece crosses a word boundary, a text's token ids are the concatenated ids of its *chunks*,
where a chunk is a word with its leading whitespace markers. Documents are batched into blocks, and
each block looks up its distinct chunks in a sharded table. The responses are joined back to the
block's layout, which records the position of each chunk. A frequent word is therefore shuffled once
per block, and full texts are never shuffled.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cytospark.execution.partitions import get_shuffle_partitions
from cytospark.llm import ragged
from cytospark.llm.documents import select_texts

WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
BLOCK_BYTES = 4 << 20
MAX_SHARDS = 4096
TABLE_CHUNKS = 1_000_000

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
# Appending this protobuf field to a serialised model disables normalisation: no character map, no
# dummy prefix and no whitespace removal.
_NO_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_MESSAGES_SCHEMA = "block bigint, shard int, payload binary"
_LAYOUTS_SCHEMA = "block bigint, doc_ids array<bigint>, sizes array<bigint>, shards binary, codes binary"


def has_cross_word_pieces(processor: SentencePieceProcessor) -> bool:
    """Return whether any piece has a whitespace marker after a non-marker character."""
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    return any(WHITESPACE_MARKER in piece.lstrip(WHITESPACE_MARKER) for piece in pieces)


class SentencePieceModel:
    """A SentencePiece model, read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, model_file: str):
        model_proto = Path(model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_proto)
        if has_cross_word_pieces(processor) or processor.is_unknown(
            processor.piece_to_id(WHITESPACE_MARKER)
        ):
            raise ValueError(
                f"The pieces of {model_file} are not confined to single words"
            )
        self._begin = processor.bos_id()
        self._end = processor.eos_id()
        self._pieces = processor.get_piece_size()
        self._content = spark.sparkContext.broadcast(model_proto)

    def encode(
        self,
        docs: DataFrame,
        add_begin: bool = False,
        add_end: bool = False,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``(doc_id, ids)`` for every row, including those with a null or duplicate id.

        Subword sampling is not used. A null or empty text yields only the BOS and EOS ids, if
        requested. ``docs`` is read twice and must produce the same partitions both times, as files
        and checkpoints do; otherwise the job fails rather than return incorrect results.
        """
        num_shards = min(get_shuffle_partitions(docs.sparkSession), MAX_SHARDS)
        block_builder = _BlockBuilder(self._content, block_bytes, num_shards)
        chunk_table = _ChunkTable(self._content, self._pieces)
        bos_ids = [self._begin] * add_begin
        eos_ids = [self._end] * add_end

        def assemble_block(layout: pa.Table, responses: pa.Table) -> pa.Table:
            return _assemble_token_ids(
                layout, *chunk_table.read(responses), bos_ids, eos_ids
            )

        # Sort so that a retried task builds the same blocks.
        texts = select_texts(docs).sortWithinPartitions("doc_id", "text")
        requests = texts.mapInArrow(
            block_builder.requests, _MESSAGES_SCHEMA
        ).repartitionById(num_shards, "shard")
        responses = requests.mapInArrow(chunk_table.answer, _MESSAGES_SCHEMA).groupBy(
            "block"
        )
        layouts = texts.mapInArrow(block_builder.layouts, _LAYOUTS_SCHEMA).groupBy(
            "block"
        )
        return layouts.cogroup(responses).applyInArrow(
            assemble_block, "doc_id bigint, ids array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id arrays to text, preserving nulls."""
        model_broadcast = self._content

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = None
            for batch in batches:
                processor = processor or SentencePieceProcessor(
                    model_proto=model_broadcast.value
                )
                rows = (row.values for row in batch)
                texts = (
                    None if row is None else _decode(processor, row) for row in rows
                )
                yield pa.array(texts, pa.string())

        return F.arrow_udf(decode, "string")(ids)


def _decode(processor: SentencePieceProcessor, ids: pa.Array) -> str:
    return processor.decode(ids.to_numpy()) if len(ids) else ""


class _Block(NamedTuple):
    """A batch of dictionary-encoded documents.

    ``codes`` index into ``chunks``, which are ordered by first occurrence. ``sizes`` holds the
    number of codes per document.
    """

    name: int
    doc_ids: pa.Array
    sizes: np.ndarray
    codes: np.ndarray
    chunks: pa.Array
    shards: np.ndarray


class _BlockBuilder(NamedTuple):
    """Splits a partition into blocks and builds their lookup requests and layouts."""

    model: Broadcast
    block_bytes: int
    shards: int

    def requests(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one request per block and shard, listing the distinct chunks to look up there."""
        compressor = zstandard.ZstdCompressor(level=1)
        for block in self._cut(batches):
            order = np.argsort(block.shards, kind="stable")
            shard_ids, counts = np.unique(block.shards, return_counts=True)
            chunks_by_shard = ragged.to_list_array(
                ragged.counts_to_offsets(counts), block.chunks.take(order)
            )
            payloads = pc.binary_join(chunks_by_shard, _SEPARATOR).to_pylist()
            yield pa.record_batch(
                {
                    "block": np.full(len(shard_ids), block.name),
                    "shard": shard_ids.astype(np.int32),
                    "payload": [compressor.compress(payload) for payload in payloads],
                }
            )

    def layouts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's layout: the chunk at each position and the shard of each chunk."""
        for block in self._cut(batches):
            # First occurrences have consecutive codes, so they can be stored as zero and recovered.
            is_first = ragged.change_mask(np.maximum.accumulate(block.codes))
            yield pa.record_batch(
                {
                    "block": [block.name],
                    "doc_ids": ragged.to_list_array(
                        [0, len(block.sizes)], block.doc_ids
                    ),
                    "sizes": ragged.to_list_array([0, len(block.sizes)], block.sizes),
                    "shards": [_compress_integers(block.shards)],
                    "codes": [
                        _compress_integers(np.where(is_first, 0, block.codes + 1))
                    ],
                }
            )

    def _cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
        processor = None
        hasher = xxhash.xxh3_64(seed=TaskContext.get().partitionId())
        for batch in ragged.rebatch_by_bytes(batches, self.block_bytes):
            processor = processor or SentencePieceProcessor(
                model_proto=self.model.value
            )
            delimited = pa.array(
                (_mark_chunk_boundaries(processor, text) for text in batch["text"]),
                pa.binary(),
            )
            # The join key hashes everything the task has read so far, so blocks that differ
            # between the two reads are never joined.
            for buffer in (
                *ragged.to_utf8_buffers(delimited),
                batch["doc_id"].fill_null(0).to_numpy(),
            ):
                hasher.update(buffer)
            doc_chunks = pc.split_pattern(delimited, _SEPARATOR)
            dict_encoded = doc_chunks.flatten().dictionary_encode()
            data, offsets = ragged.to_utf8_buffers(dict_encoded.dictionary)
            hashes = ragged.hash_spans(data, offsets[:-1], offsets[1:])
            yield _Block(
                name=hasher.intdigest() >> 1,
                doc_ids=batch["doc_id"],
                sizes=pc.list_value_length(doc_chunks).to_numpy().astype(np.int64),
                codes=dict_encoded.indices.to_numpy(),
                chunks=dict_encoded.dictionary,
                shards=(hashes % np.uint64(self.shards)).astype(np.uint16),
            )


def _mark_chunk_boundaries(
    processor: SentencePieceProcessor, text: pa.StringScalar
) -> bytes:
    """Normalise text, replace markers with spaces and insert a separator before each run of them."""
    delimited = (
        processor.normalize(text.as_py())
        .encode()
        .replace(WHITESPACE_MARKER.encode(), _SEPARATOR + b" ")
    )
    return delimited.replace(b" " + _SEPARATOR, b" ")


class _ChunkTable(NamedTuple):
    """A sharded lookup table from chunks to token ids.

    In responses, the vocabulary size ``pieces`` is the sentinel that terminates each chunk's ids.
    """

    model: Broadcast
    pieces: int

    def answer(self, requests: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serve one shard's requests, clearing the cache above ``TABLE_CHUNKS`` to bound memory."""
        processor = None
        cache = {}
        compressor = zstandard.ZstdCompressor(level=1)
        id_dtype = np.min_scalar_type(self.pieces)
        for batch in requests:
            processor = processor or SentencePieceProcessor(
                model_proto=self.model.value + _NO_NORMALISER
            )
            responses = []
            for payload in batch["payload"]:
                chunks = zstandard.decompress(payload.as_py()).split(_SEPARATOR)
                if len(cache) > TABLE_CHUNKS:
                    cache.clear()
                cache_misses = [chunk for chunk in chunks if chunk not in cache]
                encoded = processor.encode(
                    [chunk.decode() for chunk in cache_misses], num_threads=1
                )
                for chunk, ids in zip(cache_misses, encoded):
                    cache[chunk] = np.array([*ids, self.pieces], id_dtype).tobytes()
                responses.append(
                    compressor.compress(b"".join(map(cache.__getitem__, chunks)))
                )
            yield batch.set_column(2, "payload", pa.array(responses, pa.binary()))

    def read(self, responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Parse one block's responses into token ids, in shard order, and per-chunk offsets."""
        payloads = responses.sort_by("shard")["payload"].to_pylist()
        decompressed = b"".join(map(zstandard.decompress, payloads))
        values = np.frombuffer(decompressed, np.min_scalar_type(self.pieces))
        sentinel_indices = np.flatnonzero(values == self.pieces)
        offsets = np.concatenate(
            [[0], sentinel_indices - np.arange(len(sentinel_indices))]
        )
        return values[values != self.pieces].astype(np.int32), offsets


def _assemble_token_ids(
    layout: pa.Table,
    ids: np.ndarray,
    offsets: np.ndarray,
    before: list[int],
    after: list[int],
) -> pa.Table:
    """Build each document's token ids from its chunks, wrapped in ``before`` and ``after``."""
    if len(layout) != 1 or len(offsets) == 1:
        raise RuntimeError(
            "The documents changed between two reads; checkpoint them first"
        )
    codes = _decompress_integers(layout["codes"][0])
    sizes = layout["sizes"][0].values.to_numpy()
    is_first = codes == 0
    codes -= 1
    codes[is_first] = np.arange(len(offsets) - 1)
    response_indices = np.argsort(
        np.argsort(_decompress_integers(layout["shards"][0]), kind="stable")
    )
    chunk_tokens = ragged.to_list_array(offsets, ids).take(response_indices).take(codes)

    doc_offsets = chunk_tokens.offsets.to_numpy()[ragged.counts_to_offsets(sizes)]
    special_ids = before + after
    doc_bounds = np.column_stack([doc_offsets[:-1], doc_offsets[1:]])
    insert_positions = np.repeat(doc_bounds, [len(before), len(after)], axis=1).ravel()
    flat_ids = np.insert(
        chunk_tokens.flatten().to_numpy(), insert_positions, special_ids * len(sizes)
    )
    rows = ragged.to_list_array(
        doc_offsets + len(special_ids) * np.arange(len(doc_offsets)), flat_ids
    )
    return pa.table({"doc_id": layout["doc_ids"][0].values, "ids": rows})


def _compress_integers(numbers: np.ndarray) -> bytes:
    """Compress integers after splitting them into byte planes, as high bytes are mostly zero."""
    planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_integers(compressed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed.as_py()), np.uint8).reshape(
        4, -1
    )
    return planes.T.copy().view("<i4").ravel()
