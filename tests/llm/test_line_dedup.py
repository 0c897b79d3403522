"""Signatures of lines, worked out in pieces, against whole sets."""

import numpy as np
import pyarrow as pa

from gatewatch.llm import line_dedup


def test_signatures_in_pieces_equal_those_of_whole_sets(monkeypatch):
    rng = np.random.default_rng(5)
    sizes = np.array([1, 2, 7, 8, 9, 300, 1, 50_000, 3, 16_384, 16_385, 640, 1])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    hashes = rng.integers(0, 2**63, begins[-1], dtype=np.uint64)
    lanes, seen = line_dedup.mix_lanes, []
    monkeypatch.setattr(line_dedup, "mix_lanes", lambda h: seen.append(len(h)) or lanes(h))
    got = line_dedup.signature(hashes, begins)
    assert max(seen) * line_dedup._LANES * 2 <= 1 << 19  # bytes of hash values at a time
    for i, (a, b) in enumerate(zip(begins[:-1], begins[1:], strict=True)):
        least = lanes(hashes[a:b]).min(0)[:line_dedup.BANDS * line_dedup.BAND_ROWS].reshape(line_dedup.BANDS, -1).astype(np.uint64)
        key = np.arange(1, line_dedup.BANDS + 1, dtype=np.uint64)
        for r in range(line_dedup.BAND_ROWS):
            key = line_dedup.mix(key * np.uint64(0x9E3779B97F4A7C15) + least[:, r])
        assert np.array_equal(got[i], key)


def test_sets_of_short_lines_are_hashed_many_at_once(monkeypatch):
    rng = np.random.default_rng(6)
    sizes = [8, 9, 40, 50_000, 8, 16_384, 7, 0, *rng.integers(8, 60, 2_000).tolist()]
    lines = [bytes(rng.integers(97, 100, n, dtype=np.uint8)) for n in sizes]
    shingles, seen = line_dedup._shingles, []
    monkeypatch.setattr(line_dedup, "_shingles", lambda data: seen.append(len(data)) or shingles(data))
    got = list(line_dedup.line_sets(pa.array([b"before", *lines], pa.binary()).slice(1)))
    assert len(seen) < 20
    assert len(got) == len(lines)
    for line, own in zip(lines, got, strict=True):
        assert np.array_equal(own, np.unique(shingles(np.frombuffer(line, np.uint8))))


def test_a_shingle_has_one_hash_wherever_it_stands():
    text = np.random.default_rng(7).integers(65, 123, 40_000, dtype=np.uint8)
    whole = line_dedup._shingles(text)
    assert len(whole) == len(text) - line_dedup.SHINGLE + 1
    for at in (0, 1, 7, 8, 16_383, 16_384, 16_385, len(whole) - 1):
        assert line_dedup._shingles(text[at:at + line_dedup.SHINGLE]) == whole[at]
