"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies (Kudo and Richardson, 2018).

Each text starts as one symbol per character. A priority queue holds every adjacent symbol pair that forms a piece,
ordered by piece score and then by position. The best pair is merged and the new adjacent pairs are enqueued, until
the queue is empty. The token IDs of every text are then validated against the sentencepiece library.

Texts are split into segments at boundaries that no piece can span. Short segments are merged in a vectorized batch,
with each queue stored as a matrix row. All other segments are merged individually using a heap.
"""

import sys
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from catchment.llm.batches import SLICE_BYTES, TextFunction, map_texts, chunk_by_size
from catchment.llm.vocabulary import SegmentCache

# Range of UTF-8 continuation bytes.
_CONTINUATION_BYTES = slice(0x80, 0xC0)

_MAX_SHORT_SEGMENT_LENGTH = 24


def encode_documents(
    docs: DataFrame, model_path: str, *, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, without BOS or EOS tokens. Requires no shuffle.

    With ``decode``, the IDs are also decoded into a ``decoded`` column in the same pass. Null or empty texts have
    no IDs. When pairs tie on score, the leftmost is merged first. Each input row produces one output row, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored. The job fails if any text's IDs differ
    from the sentencepiece library's, which can happen with unigram models or user-defined symbols.
    """
    model_proto = Path(model_path).read_bytes()

    def make_encode_fn() -> TextFunction:
        encoder = PieceEncoder(model_proto)

        def encode(texts: pa.StringArray) -> list[pa.Array]:
            ids = encoder.encode(texts.to_pylist())
            return [ids, _decode(encoder.library, ids)] if decode else [ids]

        return encode

    return map_texts(
        docs,
        make_encode_fn,
        "ids array<int>, decoded string" if decode else "ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text of each row's ``ids``. Null arrays and null IDs produce no text."""
    model_proto = Path(model_path).read_bytes()

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        for batch in batches:
            for row_slice in chunk_by_size(
                batch["ids"].value_lengths().to_numpy(), SLICE_BYTES
            ):
                chunk = batch[row_slice]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": _decode(processor, chunk["ids"]),
                    }
                )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id)", "array_compact(coalesce(ids, array())) AS ids"
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded string")


class PieceEncoder:
    """BPE encoder for a serialized model. Uses the sentencepiece library to normalize input and validate output."""

    def __init__(self, model_proto: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        piece_ids = range(processor.get_piece_size())
        self._ids = {
            processor.id_to_piece(i): i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        self._byte_ids = {
            int(processor.id_to_piece(i)[1:-1], 16): i
            for i in piece_ids
            if processor.is_byte(i)
        }
        self._unknown_id = processor.unk_id()
        self._priorities = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }

        # Lookup table of the byte pairs that can be adjacent within a symbol.
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, _CONTINUATION_BYTES] = True
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._joinable[pair] = True
        self._short = _ShortSegmentMerger(self._ids, self._priorities)
        self._cache = SegmentCache(self._merge_all)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return each text's token IDs. Raises :class:`ValueError` on any mismatch with the sentencepiece library."""
        serialized = self._cache.texts(self._segments(self.library.normalize(texts)))
        ids = [
            self._fuse_unknown(np.frombuffer(buffer, np.int32))
            for buffer in serialized.to_pylist()
        ]
        expected = self.library.encode(texts, num_threads=1, return_type="numpy")
        if not all(map(np.array_equal, ids, expected)):
            raise ValueError(
                "the ids differ from the sentencepiece library's; the model is not a plain BPE model"
            )
        return pa.array(ids, pa.list_(pa.int32()))

    def _segments(self, texts: list[str]) -> pa.ListArray:
        """Split the texts at boundaries that no piece can span, so each segment can be merged independently."""
        encoded = [text.encode() for text in texts]
        bounds = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        segments = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(offsets, bounds).astype(np.int32), segments
        )

    def _merge_all(self, segments: pa.StringArray) -> pa.BinaryArray:
        """Return the token IDs of each segment, packed as 32-bit integers."""
        texts = segments.to_numpy(zero_copy_only=False)
        lengths = pc.utf8_length(segments).to_numpy()
        symbols = self._short.character_ids[
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        ]
        starts = np.cumsum(lengths) - lengths
        use_heap = (lengths > _MAX_SHORT_SEGMENT_LENGTH) | (
            np.minimum.reduceat(symbols, starts) < 0
        )
        indices = [np.flatnonzero(use_heap)]
        chunks = [pa.array(list(map(self._merge, texts[use_heap])), pa.binary())]
        for finished_indices, ids in self._short.work_off(
            symbols, starts, np.where(use_heap, 0, lengths)
        ):
            indices.append(finished_indices)
            chunks.append(
                pa.array(
                    ids.view(f"V{ids.shape[1] * ids.itemsize}").ravel().tolist(),
                    pa.binary(),
                )
            )
        return pa.concat_arrays(chunks).take(np.argsort(np.concatenate(indices)))

    def _merge(self, segment: str) -> bytes:
        """Apply BPE merges to one segment using a heap, and return its token IDs packed as 32-bit integers."""
        get_priority = self._priorities.get
        length = len(segment)
        # ends[i] is the end of the symbol starting at i (-1 inside a symbol); starts[i] is the start of the one ending at i.
        ends = list(range(1, length + 2))
        starts = list(range(-1, length))
        heap = [
            (priority, left, left + 2)
            for left in range(length - 1)
            if (priority := get_priority(segment[left : left + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, left, right = heappop(heap)
            middle = ends[left]
            if middle < 0 or ends[middle] != right:
                continue
            ends[left], ends[middle], starts[right] = right, -1, left
            if (
                left
                and (priority := get_priority(segment[starts[left] : right]))
                is not None
            ):
                heappush(heap, (priority, starts[left], right))
            if (
                right < length
                and (priority := get_priority(segment[left : ends[right]])) is not None
            ):
                heappush(heap, (priority, left, ends[right]))

        ids, left = [], 0
        while left < length:
            symbol, left = segment[left : ends[left]], ends[left]
            if (piece_id := self._ids.get(symbol)) is not None:
                ids.append(piece_id)
            else:
                ids += [
                    self._byte_ids.get(byte, self._unknown_id)
                    for byte in symbol.encode()
                ]
        return array("i", ids).tobytes()

    def _fuse_unknown(self, ids: np.ndarray) -> np.ndarray:
        """Collapse consecutive unknown tokens into one, unless the model has byte fallback."""
        if self._byte_ids:
            return ids
        return ids[(ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)]


class _ShortSegmentMerger:
    """Vectorized BPE for short segments, using a matrix of each adjacent pair's merged ID (-1 if it cannot merge)."""

    def __init__(self, ids: dict[str, int], priorities: dict[str, float]):
        self._base = max(ids.values()) + 1
        self._priorities = np.full(self._base + 1, np.inf)
        self.character_ids = np.full(sys.maxunicode + 1, -1, np.int32)
        merges = {self._base**2: -1}
        for piece, piece_id in ids.items():
            self._priorities[piece_id] = priorities[piece]
            if len(piece) == 1:
                self.character_ids[ord(piece)] = piece_id
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]] * self._base + ids[piece[split:]]] = (
                        piece_id
                    )
        self._pairs, self._merged = map(np.array, zip(*sorted(merges.items())))

    def work_off(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Apply BPE merges and yield segment indices with the matrix of their final IDs, grouped by token count.

        Each iteration merges the best pair in every row, shrinking the matrix by one column. Segments of the new
        width are then added, and rows with no remaining merges are yielded and removed.
        """
        indices = np.empty(0, np.intp)
        ids = np.empty((0, _MAX_SHORT_SEGMENT_LENGTH), np.int32)
        candidates = np.empty((0, _MAX_SHORT_SEGMENT_LENGTH - 1), np.intp)
        for width in range(_MAX_SHORT_SEGMENT_LENGTH, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_ids = symbols[starts[new_indices, None] + np.arange(width)]
            indices = np.concatenate([indices, new_indices])
            ids = np.vstack([ids, new_ids])
            candidates = np.vstack(
                [candidates, self._merger(new_ids[:, :-1], new_ids[:, 1:])]
            )
            can_merge = (candidates >= 0).any(axis=1)
            yield indices[~can_merge], ids[~can_merge]
            if width == 1:
                return

            indices = indices[can_merge]
            ids = ids[can_merge]
            candidates = candidates[can_merge]
            rows = np.arange(len(ids))
            best = self._priorities[candidates].argmin(axis=1)
            ids[rows, best] = candidates[rows, best]
            ids = ids[np.arange(width) != best[:, None] + 1].reshape(
                len(rows), width - 1
            )
            candidates = candidates[np.arange(width - 1) != best[:, None]].reshape(
                len(rows), width - 2
            )
            for neighbor in (best - 1, best):
                row = np.flatnonzero((neighbor >= 0) & (neighbor < width - 2))
                candidates[row, neighbor[row]] = self._merger(
                    ids[row, neighbor[row]], ids[row, neighbor[row] + 1]
                )

    def _merger(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self._base + right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._merged[indices], -1)


def _decode(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.StringArray:
    sequences = ids.to_numpy(zero_copy_only=False)
    return pa.array(
        [processor.decode(sequence) if len(sequence) else "" for sequence in sequences],
        pa.string(),
    )
