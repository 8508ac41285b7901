"""Serialize integer columns into one compact binary message, to avoid shuffling one row per word."""

import numpy as np
import pyarrow as pa

_HEADER_DTYPE = np.dtype([("length", "<u4"), ("width", "u1")])


def pack(*columns: np.ndarray) -> bytes:
    """Trim non-negative 64-bit columns to their minimum byte width, split them into byte planes and compress them."""
    shapes = [
        (len(column), (int(column.max(initial=0)).bit_length() + 7) // 8)
        for column in columns
    ]
    byte_planes = [
        column.view(np.uint8).reshape(-1, 8).T[:width].tobytes()
        for column, (_, width) in zip(columns, shapes)
    ]
    payload = pa.compress(b"".join(byte_planes), "zstd", asbytes=True)
    return bytes([len(columns)]) + np.array(shapes, _HEADER_DTYPE).tobytes() + payload


def unpack(message: bytes) -> list[np.ndarray]:
    """Deserialize the columns of a message produced by ``pack``."""
    header = np.frombuffer(message, _HEADER_DTYPE, message[0], offset=1)
    decompressed_size = sum(length * width for length, width in header.tolist())
    byte_planes = np.frombuffer(
        pa.decompress(message[1 + header.nbytes :], decompressed_size, "zstd"), np.uint8
    )
    columns = []
    for length, width in header.tolist():
        column = np.zeros((length, 8), np.uint8)
        for byte_index in range(width):
            column[:, byte_index], byte_planes = (
                byte_planes[:length],
                byte_planes[length:],
            )
        columns.append(column.view(np.int64).ravel())
    return columns
