"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit ids (Zukowski et al., 2006).

Each block stores 128 ids as deltas from the block minimum:

    base        u32   block minimum
    width       u8    bit width of the delta at the chosen percentile
    exceptions  u8    number of deltas that need more than ``width`` bits
    high_bytes  u8    bytes needed for the high bits of the largest exception
    planes            ``width`` bit planes of 16 bytes: bit 0 of all 128 deltas, then bit 1, etc.
    patches           for each exception, its position as u8 followed by its high bits

Integers are little-endian. Encoding and decoding are vectorized across blocks: each block occupies
one row of a matrix wide enough for any of them, and a mask selects the bytes that are stored.
"""

import numpy as np

from tillmark.llm.ragged import RaggedArray, lengths_to_offsets

IDS_PER_BLOCK = 128
_PLANE_BYTES = IDS_PER_BLOCK // 8
_PATCH_BYTES = 5
HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


class _BlockLayout:
    """A byte matrix with one padded block per row, and a ``stored`` mask that excludes padding."""

    def __init__(self, headers: np.ndarray):
        num_blocks = len(headers)
        widths = headers["width"]
        exceptions = headers["exceptions"]
        has_plane = np.arange(widths.max()) < widths[:, None]
        self.has_patch = np.arange(exceptions.max()) < exceptions[:, None]
        is_patch_byte = np.arange(_PATCH_BYTES) <= headers["high_bytes"][:, None, None]
        sections = [
            np.ones((num_blocks, HEADER_DTYPE.itemsize), bool),
            has_plane.repeat(_PLANE_BYTES, axis=1),
            (self.has_patch[:, :, None] & is_patch_byte).reshape(num_blocks, -1),
        ]
        self.stored = np.hstack(sections)
        self.matrix = np.zeros(self.stored.shape, np.uint8)
        split_points = np.cumsum([section.shape[1] for section in sections[:-1]])
        self.headers, planes, patches = np.split(self.matrix, split_points, axis=1)
        self.planes = planes.reshape(num_blocks, -1, _PLANE_BYTES)
        self.patches = patches.reshape(num_blocks, -1, _PATCH_BYTES)


def encode_blocks(ids: np.ndarray, percentile: float = 95) -> RaggedArray:
    """Encode ``ids`` as one row of bytes per block, padding the final block with the last id."""
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, not {percentile}"
        )
    if len(ids) == 0:
        return RaggedArray(np.empty(0, np.uint8), lengths_to_offsets([]))
    blocks = np.pad(ids.astype("<u4"), (0, -len(ids) % IDS_PER_BLOCK), "edge").reshape(
        -1, IDS_PER_BLOCK
    )
    sorted_ids = np.sort(blocks, axis=1)
    deltas = blocks - sorted_ids[:, :1]
    cutoff_rank = int(np.ceil(IDS_PER_BLOCK * percentile / 100))
    widths = _bit_lengths(sorted_ids[:, cutoff_rank - 1] - sorted_ids[:, 0])
    high_bits = deltas >> widths.astype(np.uint32)[:, None]
    patch_block_idx, positions = np.divmod(
        np.flatnonzero(high_bits != 0), IDS_PER_BLOCK
    )

    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["base"], headers["width"] = sorted_ids[:, 0], widths
    headers["exceptions"] = np.bincount(patch_block_idx, minlength=len(blocks))
    headers["high_bytes"] = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8

    layout = _BlockLayout(headers)
    layout.headers[:] = headers.view(np.uint8).reshape(len(blocks), -1)
    for shift in range(0, widths.max(), 8):
        octets = (deltas >> shift).astype(np.uint8)
        for bit in range(shift, min(shift + 8, widths.max())):
            plane = np.packbits(octets & (1 << bit % 8), bitorder="little")
            layout.planes[:, bit] = plane.reshape(-1, _PLANE_BYTES)
    high_octets = high_bits[patch_block_idx, positions].view(np.uint8).reshape(-1, 4)
    layout.patches[layout.has_patch] = np.column_stack((positions, high_octets))

    patch_bytes = headers["exceptions"].astype(int) * (1 + headers["high_bytes"])
    sizes = HEADER_DTYPE.itemsize + _PLANE_BYTES * widths + patch_bytes
    return RaggedArray(layout.matrix[layout.stored], lengths_to_offsets(sizes))


def decode_blocks(blocks: RaggedArray) -> np.ndarray:
    """Decode consecutive blocks into ids, including the final block's padding."""
    if blocks.row_count == 0:
        return np.empty(0, "<u4")
    headers = blocks.values[
        blocks.offsets[:-1, None] + np.arange(HEADER_DTYPE.itemsize)
    ]
    headers = headers.view(HEADER_DTYPE)[:, 0]
    layout = _BlockLayout(headers)
    max_width = int(headers["width"].max())
    layout.matrix[layout.stored] = blocks.values

    deltas = np.zeros(len(headers) * IDS_PER_BLOCK, "<u4")
    for shift in range(0, max_width, 8):
        octets = np.zeros(len(deltas), np.uint8)
        for bit in reversed(range(shift, min(shift + 8, max_width))):
            octets += octets
            octets |= np.unpackbits(layout.planes[:, bit], bitorder="little")
        deltas |= octets.astype("<u4") << shift

    patches = layout.patches[layout.has_patch]
    patch_block_idx = layout.has_patch.nonzero()[0]
    high_bits = np.ascontiguousarray(patches[:, 1:]).view("<u4")[:, 0]
    deltas = deltas.reshape(-1, IDS_PER_BLOCK)
    deltas[patch_block_idx, patches[:, 0]] |= (
        high_bits << headers["width"][patch_block_idx]
    )
    return (deltas + headers["base"][:, None]).ravel()
