"""Texture kernels against their definitions written out pixel by pixel."""

import numpy as np
import pytest

from scanlake.operators import texture


def named(names, values):
    return dict(zip(names, values))


def test_co_occurrence_of_neighbours():
    image = np.random.default_rng(7).integers(0, 5, (6, 7)).astype(float)
    levels = np.floor(255 * (image - image.min()) / (image.max() - image.min()))
    got = named(texture.GLCM_FEATURES, texture.glcm_values(image))
    for angle, (dx, dy) in zip((0, 45, 90, 135), ((0, 1), (-1, 1), (-1, 0), (-1, -1))):
        pairs = [(levels[x, y], levels[x + dx, y + dy]) for x in range(6) for y in range(7) if 0 <= x + dx < 6 and 0 <= y + dy < 7]
        a, b = np.array(pairs + [p[::-1] for p in pairs]).T
        share = np.unique(np.column_stack([a, b]), axis=0, return_counts=True)[1] / len(a)
        want = [((a - b) ** 2).mean(), abs(a - b).mean(), (1 / (1 + (a - b) ** 2)).mean(), np.sqrt((share ** 2).sum()), np.corrcoef(a, b)[0, 1]]
        assert [got[f"glcm_{p}_d1_a{angle}"] for p in texture.GLCM_PROPS] == pytest.approx(want)


def test_binary_patterns_of_a_spike_and_an_edge():
    spike = np.zeros((15, 15))
    spike[7, 7] = 100
    codes = texture.lbp_codes(spike)
    assert codes[7, 7] == 0 and codes[0, 0] == texture.LBP_POINTS  # nothing as bright around it; nothing darker
    step = np.repeat([[0.0] * 10 + [9.0] * 10], 20, axis=0)
    codes = texture.lbp_codes(step)[10]
    assert codes[10] == texture.LBP_POINTS / 2 + 1  # first bright column: half the circle is as bright, both ends included
    assert set(codes[[3, 6, 14, 16]]) == {texture.LBP_POINTS}  # flat areas
    values = named(texture.LBP_FEATURES, texture.lbp_values(spike))
    assert sum(values[f"lbp_bin_{k}"] for k in range(texture.LBP_POINTS + 2)) == pytest.approx(1)


def test_gabor_answers_to_its_own_wave():
    wave = np.tile(np.cos(2 * np.pi * 0.2 * np.arange(40)), (40, 1))
    got = named(texture.GABOR_FEATURES, texture.gabor_values(wave))
    size = {(f, a): got[f"gabor_f{f}_a{a}_mag_mean"] for f in texture.GABOR_FREQUENCIES[1:] for a in texture.GABOR_ANGLES}
    assert max(size, key=size.get) == (0.2, 0)
    image, kernel = np.random.default_rng(8).random((7, 6)), texture.gabor_kernel(0.4, 0.7)
    half = len(kernel) // 2
    padded = np.pad(image, half, mode="symmetric")
    want = [[(padded[x:x + len(kernel), y:y + len(kernel)] * kernel[::-1, ::-1]).sum() for y in range(6)] for x in range(7)]
    assert np.allclose(texture._convolve_mirror(image, kernel), want)


def test_edges_of_a_volume():
    volume = np.random.default_rng(9).random((5, 4, 6))
    padded, smooth, step = np.pad(volume, 1, mode="symmetric"), np.array([1, 2, 1]), np.array([-1, 0, 1])
    gradient = np.zeros((3, *volume.shape))
    for at in np.ndindex(volume.shape):
        near = padded[tuple(slice(i, i + 3) for i in at)]
        for axis in range(3):
            gradient[(axis, *at)] = np.einsum("ijk,i,j,k", near, *[step if a == axis else smooth for a in range(3)])
    length = np.sqrt((gradient ** 2).sum(axis=0))
    got = named(texture.EDGE_FEATURES, texture.sobel_values(volume))
    assert [got[k] for k in ("edge_mean", "edge_std", "edge_max")] == pytest.approx([length.mean(), length.std(), length.max()])
    steepest = np.bincount(abs(gradient).argmax(axis=0).ravel(), minlength=3) / volume.size
    assert [got[k] for k in ("dom_x", "dom_y", "dom_z")] == pytest.approx(steepest.tolist())
