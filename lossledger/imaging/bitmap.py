"""Decode uncompressed 24-bit BMP files, the archive's image format."""

from __future__ import annotations

import struct

import numpy as np

# Signature, pixel data offset and info header size.
_FILE_HEADER_FORMAT = "<2s8xII"
_INFO_HEADER_OFFSET = 14
# Width, height, bits per pixel and compression. The legacy core header has no compression field.
_INFO_HEADER_FORMAT = "<4xii2xHI"
_CORE_HEADER_FORMAT = "<4xHH2xH"


def decode_bitmap(content: bytes | None) -> np.ndarray | None:
    """Decode a BMP file, or return ``None`` if it is missing, truncated, invalid or unsupported."""
    try:
        magic, offset, info_size = struct.unpack_from(
            _FILE_HEADER_FORMAT, content or b""
        )
        header_format = (
            _CORE_HEADER_FORMAT
            if info_size == struct.calcsize(_CORE_HEADER_FORMAT)
            else _INFO_HEADER_FORMAT
        )
        width, signed_height, bit_depth, *compression = struct.unpack_from(
            header_format, content, _INFO_HEADER_OFFSET
        )
    except struct.error:
        return None

    height = abs(signed_height)
    row_stride = (3 * width + 3) // 4 * 4
    is_supported = (
        magic == b"BM"
        and bit_depth == 24
        and not any(compression)
        and width > 0
        and height > 0
    )
    if not (
        is_supported
        and _INFO_HEADER_OFFSET + info_size
        <= offset
        <= len(content) - row_stride * height
    ):
        return None

    rows = np.frombuffer(content, np.uint8, row_stride * height, offset).reshape(
        height, row_stride
    )
    picture = rows[:, : 3 * width].reshape(height, width, 3)
    return picture if signed_height < 0 else picture[::-1]
