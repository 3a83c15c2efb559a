"""Normalise texts to lowercase letters for classifier feature extraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldmill.llm.batches import unflatten_bytes, flatten_bytes

_NON_LETTER_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


def letters_only(texts: pa.Array) -> pa.Array:
    """Lowercase each text, replace non-letters with spaces and pad both ends with a space. Treat null as empty."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = pc.binary_join_element_wise("", lowercased, "", " ")
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(padded, r"[^\x00-\x7f\pL\pM]", " ")
    )
    return unflatten_bytes(_NON_LETTER_TO_SPACE[data], offsets).view(pa.large_string())
