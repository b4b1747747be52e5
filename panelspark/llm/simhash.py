"""SimHash fingerprints from 64-bit feature hashes."""

from __future__ import annotations

import numpy as np

#: For each byte an integer whose eight octets are its bits, so that sums count eight bits at once.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprint(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half of the hashes, as a signed integer; 0 if there are none."""
    if not len(hashes):
        return 0
    lanes = LANES[np.ascontiguousarray(hashes, "<u8").view(np.uint8)].reshape(-1, 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)  # an octet counts up to 255
    counts = sums.view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])
