"""Batch many small records into compressed arrays for shuffling, with one row per destination block."""

import pickle
from itertools import pairwise

import numpy as np
import pyarrow as pa

MESSAGE_SCHEMA = "block int, cells binary"


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays to bytes. Each byte plane is compressed separately, since high-order bytes rarely vary."""
    codec, encoded = pa.Codec("zstd"), []
    for array in arrays:
        byte_planes = array.ravel().view(np.uint8).reshape(-1, array.itemsize).T
        encoded.append(
            (
                array.dtype.str,
                array.shape,
                [codec.compress(plane.copy(), asbytes=True) for plane in byte_planes],
            )
        )
    return pickle.dumps(encoded)


def unpack(cells: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the arrays encoded by :func:`serialize_arrays`."""
    codec, arrays = pa.Codec("zstd"), []
    for dtype, shape, compressed_planes in pickle.loads(cells.as_buffer()):
        array = np.empty(shape, dtype)
        for plane, compressed in zip(
            array.ravel().view(np.uint8).reshape(-1, array.itemsize).T,
            compressed_planes,
        ):
            plane[:] = np.frombuffer(codec.decompress(compressed, array.size), np.uint8)
        arrays.append(array)
    return arrays


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal records."""
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(np.append(len(columns[0]) > 0, is_boundary))


def encode_messages(block_ids: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Encode one message for each run of consecutive records with the same destination block."""
    starts = find_run_starts(block_ids)
    payloads = [
        serialize_arrays(*(column[start:end] for column in columns))
        for start, end in pairwise([*starts, len(block_ids)])
    ]
    return pa.table(
        {
            "block": pa.array(block_ids[starts], pa.int32()),
            "cells": pa.array(payloads, pa.binary()),
        }
    )


def decode_messages(messages: pa.Table) -> list[np.ndarray]:
    """Decode ``messages`` and concatenate their records into one array per column."""
    return [np.concatenate(chunks) for chunks in zip(*map(unpack, messages["cells"]))]
