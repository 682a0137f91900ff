"""Classify characters in UTF-8 data, decoding only the non-ASCII bytes."""

from collections.abc import Callable

import numpy as np


def classify_bytes(data: np.ndarray, classify_char: Callable[[str], int]) -> np.ndarray:
    """Map each byte of valid UTF-8 to its character class, classifying distinct characters once."""
    ascii_classes = np.array(
        [classify_char(chr(code)) for code in range(0x80)], np.uint8
    )
    classes = ascii_classes[data & 0x7F]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    distinct_classes = np.array(
        [classify_char(chr(code)) for code in distinct.tolist()], np.uint8
    )
    classes[non_ascii] = distinct_classes[inverse][
        np.cumsum(is_leading_byte(data[non_ascii])) - 1
    ]
    return classes


def is_leading_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask marking the first byte of each UTF-8 character."""
    return data & 0xC0 != 0x80
