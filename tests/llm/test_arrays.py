"""Tests for the flat text array helpers."""

import weakref

import numpy as np

from haunts.llm.arrays import extract_byte_ranges


def test_extract_byte_ranges_does_not_retain_source_buffer():
    data = np.arange(10, dtype=np.uint8)
    data_ref = weakref.ref(data)
    result = extract_byte_ranges(data, np.array([2, 1, 9]), np.array([4, 3, 9]))
    del data
    assert result.to_pylist() == [b"\2\3", b"\1\2", b""]
    assert data_ref() is None
