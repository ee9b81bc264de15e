"""Stream VByte (Lemire, Kurz and Rupp, 2018): 32-bit values in one to four bytes, with lengths stored separately.

A control byte holds the lengths of four values, two bits each, least significant bits first. The data bytes
hold the values in little-endian order. Encoding and decoding both use lookup tables indexed by control byte.
"""

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_TOTALS = _LENGTHS.sum(axis=1)
_OFFSETS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = (256**_LENGTHS - 1).astype(np.uint32)
_IS_USED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def count_control_bytes(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Zero-pad ``values`` to a multiple of four and encode them as control bytes and data bytes."""
    quads = np.pad(values.astype("<u4"), (0, -len(values) % 4)).reshape(-1, 4)
    length_codes = (quads > 0xFF).view(np.uint8) + (quads > 0xFFFF) + (quads > 0xFFFFFF)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return (
        control.tobytes(),
        quads.view(np.uint8).compress(_IS_USED.take(control, axis=0).ravel()).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first ``count`` values by reading four bytes at each offset and masking off the extra bytes."""
    keys = np.frombuffer(control, np.uint8)
    quad_sizes = _TOTALS.take(keys)
    if quad_sizes.sum() != len(data) or len(keys) != count_control_bytes(count):
        raise ValueError("the control bytes do not fit the data")
    uint32_windows = np.ndarray(len(data), "<u4", data + bytes(3), strides=1)
    offsets = (np.cumsum(quad_sizes) - quad_sizes)[:, None] + _OFFSETS.take(
        keys, axis=0
    )
    return (uint32_windows.take(offsets) & _MASKS.take(keys, axis=0)).ravel()[:count]
