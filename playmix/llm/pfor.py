"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit values (Zukowski, Héman, Nes and Boncz, 2006).

A block stores 256 values as offsets from their minimum, in four sections:

    header     the minimum, the bit width, the number of exceptions, and the bytes per exception
    planes     one bit plane per bit of the width, holding that bit of all 256 offsets
    positions  a one-byte index for each exception (an offset that exceeds the bit width)
    high bits  the bits of each exception above the bit width, little-endian
"""

import math

import numpy as np

BLOCK_SIZE = 256
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode full blocks of ``values``, returning the encoded bytes and each block's byte length.

    Each block's bit width is chosen to fit at least ``percentile`` percent of its offsets.
    """
    blocks = values.astype("<u4", copy=False).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    offsets = blocks - headers["base"][:, None]
    headers["width"] = _bit_length(
        np.sort(offsets, axis=1)[
            :, max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
        ]
    )
    overflow = offsets >> headers["width"].astype("<u4")[:, None]
    rows, columns = np.divmod(np.flatnonzero(overflow != 0), BLOCK_SIZE)
    headers["exceptions"] = np.bincount(rows, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(overflow.max(axis=1)) + 7) // 8

    planes = np.zeros((len(blocks), headers["width"].max(), PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            offset_bytes = (offsets >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(
            offset_bytes & (1 << bit % 8), bitorder="little"
        ).reshape(-1, PLANE_BYTES)
    exception_mask = _exception_mask(headers)
    positions = np.zeros(exception_mask.shape, np.uint8)
    high_bits = np.zeros(exception_mask.shape, "<u4")
    positions[exception_mask], high_bits[exception_mask] = (
        columns,
        overflow[rows, columns],
    )

    padded = np.hstack(
        [
            section.view(np.uint8).reshape(len(blocks), -1)
            for section in (headers, planes, positions, high_bits)
        ]
    )
    data_mask = np.hstack(_section_masks(headers))
    return padded[data_mask], np.count_nonzero(data_mask, axis=1)


def decode_blocks(data: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks at byte offsets ``block_starts``. The blocks must cover all of ``data``."""
    headers = (
        data[block_starts[:, None] + np.arange(HEADER_DTYPE.itemsize)]
        .view(HEADER_DTYPE)
        .ravel()
    )
    section_masks = _section_masks(headers)
    data_mask = np.hstack(section_masks)
    padded = np.zeros(data_mask.shape, np.uint8)
    padded[data_mask] = data
    _, planes, positions, high_bits = np.hsplit(
        padded, np.cumsum([mask.shape[1] for mask in section_masks[:-1]])
    )

    offset_bytes = np.zeros((4, len(headers) * BLOCK_SIZE), np.uint8)
    for bit in range(headers["width"].max()):
        plane = planes[:, bit * PLANE_BYTES : (bit + 1) * PLANE_BYTES]
        offset_bytes[bit // 8] |= np.unpackbits(plane, bitorder="little") * np.uint8(
            1 << bit % 8
        )
    offsets = np.stack(offset_bytes, axis=1).view("<u4").reshape(-1, BLOCK_SIZE)
    rows, slots = np.nonzero(_exception_mask(headers))
    overflow = high_bits.reshape(len(headers), -1, 4)[rows, slots].view("<u4").ravel()
    offsets[rows, positions[rows, slots]] |= overflow << headers["width"][rows]
    return (offsets + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1]


def _exception_mask(headers: np.ndarray) -> np.ndarray:
    return np.arange(headers["exceptions"].max()) < headers["exceptions"][:, None]


def _section_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return one mask per section that excludes padding bytes.

    Each section is padded to its maximum length across blocks so that processing can be vectorized.
    """
    plane_mask = np.arange(headers["width"].max()) < headers["width"][:, None]
    high_mask = _exception_mask(headers)[:, :, None] & (
        np.arange(4) < headers["high_bytes"][:, None, None]
    )
    header_mask = np.ones((len(headers), HEADER_DTYPE.itemsize), bool)
    return [
        header_mask,
        np.repeat(plane_mask, PLANE_BYTES, axis=1),
        _exception_mask(headers),
        high_mask.reshape(len(headers), -1),
    ]
