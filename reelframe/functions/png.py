"""Reduce a PNG file to what the colour jobs need.

Poster files arrive as bytes in a table, so they are decoded inside Spark
tasks.  The decoder keeps to the PNG specification with zlib and NumPy and
returns only the image's status, channel count, size and either per-channel
sums, from which Spark expressions compute means and HSV, or pixels per hue.

Channel counts follow the decoded image: greyscale 1, greyscale with alpha 2,
RGB 3, RGBA 4, and a palette 3 unless its transparency table makes some
entry translucent (then 4).  RGB or grey images with a transparency key have
an alpha channel too.  Sixteen-bit samples are scaled to eight bits.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

#: Samples per pixel for each PNG colour type.
SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

#: Adam7 passes as (x start, y start, x step, y step).
ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4),
         (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]

EMPTY = ("empty", None, None, None)
UNDECODABLE = ("undecodable", None, None, None)


class _Bad(Exception):
    pass


def _chunks(data: bytes):
    pos = 8
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length:
            yield kind, body, False
            return
        yield kind, body, True
        pos += 12 + length
        if kind == b"IEND":
            return


def _predict(kind: np.ndarray, left: np.ndarray, up: np.ndarray, corner: np.ndarray) -> np.ndarray:
    """What each filter adds to a byte, from its neighbours already restored."""
    to_left, to_up = up - corner, left - corner
    to_corner = abs(to_left + to_up)
    to_left, to_up = abs(to_left), abs(to_up)
    paeth = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
    return np.choose(kind, [np.zeros_like(left), left, up, (left + up) >> 1, paeth])


def _unfilter(raw: np.ndarray, height: int, row_bytes: int, bpp: int) -> np.ndarray:
    """Undo the row filters of images of one size at once: images x height x row bytes.

    A byte needs those to its left and above, so all bytes of a diagonal, in every image, are restored
    in one step.
    """
    lines = raw.reshape(-1, height, row_bytes + 1)
    kinds = lines[:, :, 0].astype(np.int64)
    if kinds.max() > 4:
        raise _Bad("unknown filter")
    if not kinds.any():
        return lines[:, :, 1:]
    # Pixel by pixel, with the bytes of all images side by side.
    count, width = len(lines), -(-row_bytes // bpp)
    data = np.zeros((count, height, width * bpp), dtype=np.int16)
    data[:, :, :row_bytes] = lines[:, :, 1:]
    data = np.ascontiguousarray(data.reshape(count, height, width, bpp).transpose(1, 2, 0, 3)).reshape(height, width, -1)
    kinds = np.repeat(kinds.T, bpp, axis=1)
    done = np.zeros((height + 1, width + 1, count * bpp), dtype=np.int16)
    for step in range(height + width - 1):
        y = np.arange(max(0, step - width + 1), min(height, step + 1))
        x = step - y
        added = _predict(kinds[y], done[y + 1, x], done[y, x + 1], done[y, x])
        done[y + 1, x + 1] = (data[y, x] + added) & 0xFF
    pixels = done[1:, 1:].astype(np.uint8).reshape(height, width, count, bpp).transpose(2, 0, 1, 3)
    return pixels.reshape(count, height, -1)[:, :, :row_bytes]


def _samples(rows: np.ndarray, width: int, depth: int, per_pixel: int) -> np.ndarray:
    """Unpack filtered-out rows into a (pixels, samples) integer array."""
    if depth == 8:
        return rows[:, :width * per_pixel].reshape(-1, per_pixel).astype(np.int64)
    if depth == 16:
        wide = rows[:, :width * per_pixel * 2].reshape(rows.shape[0], -1, 2).astype(np.int64)
        values = wide[..., 0] * 256 + wide[..., 1]
        return ((values * 255 + 32767) // 65535).reshape(-1, per_pixel)
    bits = np.unpackbits(rows, axis=1)
    per_row = bits.shape[1] // depth
    groups = bits[:, :per_row * depth].reshape(rows.shape[0], per_row, depth)
    weights = 1 << np.arange(depth - 1, -1, -1)
    values = (groups * weights).sum(axis=2)[:, :width * per_pixel]
    return values.reshape(-1, per_pixel).astype(np.int64)


class Picture(NamedTuple):
    """What a file holds; ``parts`` are its (interlaced) pixel grids, still filtered."""

    channels: int
    width: int
    height: int
    depth: int
    per_pixel: int
    palette: np.ndarray | None
    parts: list[tuple[int, int, int, np.ndarray]]  # width, height, bytes of a row, data


def _inflate(data: bytes) -> Picture:
    """Check a file's headers and unpack its pixel data."""
    if not data.startswith(SIGNATURE):
        raise _Bad("signature")
    header = None
    palette = None
    alpha_table = None
    idat = []
    for kind, body, whole in _chunks(data):
        if kind == b"IHDR":
            if not whole or len(body) < 13:
                raise _Bad("header")
            header = struct.unpack(">IIBBBBB", body[:13])
        elif kind == b"PLTE" and whole:
            palette = np.frombuffer(body[:len(body) // 3 * 3], dtype=np.uint8).reshape(-1, 3)
        elif kind == b"tRNS" and whole:
            alpha_table = body
        elif kind == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise _Bad("no image data")
    width, height, depth, colour, _, _, interlace = header
    if width == 0 or height == 0 or colour not in SAMPLES:
        raise _Bad("header values")
    if depth not in (1, 2, 4, 8, 16) or (colour in (2, 4, 6) and depth < 8) \
            or (colour == 3 and depth == 16):
        raise _Bad("bit depth")
    if colour == 3 and palette is None:
        raise _Bad("palette")

    bits_per_pixel = SAMPLES[colour] * depth
    passes = ADAM7 if interlace == 1 else [(0, 0, 1, 1)]
    sizes = []
    for x0, y0, dx, dy in passes:
        w = (width - x0 + dx - 1) // dx if width > x0 else 0
        h = (height - y0 + dy - 1) // dy if height > y0 else 0
        if w and h:
            sizes.append((w, h, (w * bits_per_pixel + 7) // 8))
    need = sum(h * (row_bytes + 1) for _, h, row_bytes in sizes)
    # Compressed data cannot grow more than about 1,032 times.
    if need > 1040 * sum(map(len, idat)) + 1040:
        raise _Bad("size")
    raw = zlib.decompressobj().decompress(b"".join(idat), need)
    if len(raw) < need:
        raise _Bad("truncated")
    raw = np.frombuffer(raw, dtype=np.uint8)

    if colour == 3:
        alphas = np.frombuffer(alpha_table or b"", dtype=np.uint8)
        channels = 4 if (alphas < 255).any() else 3
    elif colour in (0, 2):
        channels = SAMPLES[colour] + (1 if alpha_table else 0)
    else:
        channels = SAMPLES[colour]
    parts, offset = [], 0
    for w, h, row_bytes in sizes:
        parts.append((w, h, row_bytes, raw[offset:offset + h * (row_bytes + 1)]))
        offset += h * (row_bytes + 1)
        if parts[-1][3][::row_bytes + 1].max() > 4:
            raise _Bad("unknown filter")
    return Picture(channels, width, height, depth, SAMPLES[colour], palette if colour == 3 else None, parts)


def _colours(pixels: np.ndarray, palette: np.ndarray | None) -> np.ndarray:
    if palette is None:
        return pixels
    if pixels.max(initial=0) >= len(palette):
        raise _Bad("palette index")
    return palette[pixels[:, 0]].astype(np.int64)


_ERRORS = (_Bad, zlib.error, struct.error, ValueError, IndexError, OverflowError, MemoryError)


def _restore(pictures: list[Picture]) -> list[np.ndarray | None]:
    """The (pixels, 3) colours of each picture, None where they are broken; grids of one size go together."""
    grids: dict[tuple, list[tuple[int, int, np.ndarray]]] = {}
    for i, picture in enumerate(pictures):
        bpp = max(1, picture.per_pixel * picture.depth // 8)
        for j, (_, h, row_bytes, raw) in enumerate(picture.parts):
            grids.setdefault((h, row_bytes, bpp), []).append((i, j, raw))
    rows = {}
    for (h, row_bytes, bpp), members in grids.items():
        restored = _unfilter(np.concatenate([raw for _, _, raw in members]), h, row_bytes, bpp)
        rows |= {(i, j): grid for (i, j, _), grid in zip(members, restored)}
    out: list[np.ndarray | None] = []
    for i, p in enumerate(pictures):
        try:
            pixels = np.concatenate([_samples(rows[i, j], part[0], p.depth, p.per_pixel)
                                     for j, part in enumerate(p.parts)])
            out.append(_colours(pixels, p.palette))
        except _ERRORS:
            out.append(None)
    return out


#: Unpacked bytes of images that are restored together.
BATCH_BYTES = 4 << 20


def read_pngs(files: Iterable[bytes | None]) -> Iterator[tuple[tuple, np.ndarray | None]]:
    """((status, channels, width, height), colours) of each file, in order.

    status is 'empty', 'undecodable', 'not_rgb' or 'ok'; size and channels are set whenever the
    file decodes.  ``colours`` holds one (r, g, b) row per pixel, only when status is 'ok'.
    """
    known: list[tuple | None] = []
    waiting: list[Picture] = []
    size = 0
    for data in files:
        status = EMPTY
        if data:
            try:
                picture = _inflate(bytes(data))
                if picture.channels == 3:
                    status = None
                    waiting.append(picture)
                    size += sum(len(part[3]) for part in picture.parts)
                else:
                    status = ("not_rgb", picture.channels, picture.width, picture.height)
            except _ERRORS:
                status = UNDECODABLE
        known.append(status)
        if size >= BATCH_BYTES:
            yield from _in_order(known, waiting)
            known, waiting, size = [], [], 0
    yield from _in_order(known, waiting)


def _in_order(known: list[tuple | None], waiting: list[Picture]) -> Iterator[tuple[tuple, np.ndarray | None]]:
    """Results of some files; those without a known status are the ``waiting`` pictures."""
    restored = zip(waiting, _restore(waiting))
    for status in known:
        colours = None
        if status is None:
            picture, colours = next(restored)
            status = UNDECODABLE if colours is None else ("ok", 3, picture.width, picture.height)
        yield status, colours


def summarize_pngs(files: Iterable[bytes | None]) -> list[tuple]:
    """(status, channels, width, height, sum_r, sum_g, sum_b) of each file; sums only when 'ok'."""
    return [(*head, *((None,) * 3 if colours is None else colours.sum(axis=0).tolist()))
            for head, colours in read_pngs(files)]


def summarize_png(data: bytes | None) -> tuple:
    """The summary of a single file."""
    return summarize_pngs([data])[0]


#: Hue bins of a colour circle; colours without a hue count as bin -1.
HUE_BINS = 12


def hue_bins(colours: np.ndarray) -> np.ndarray:
    """How many pixels have no hue, then how many lie in each twelfth of the colour circle.

    Pure red opens bin 0, green bin 4 and blue bin 8.
    """
    r, g, b = colours.astype(np.int64).T
    top = np.maximum(np.maximum(r, g), b)
    spread = top - np.minimum(np.minimum(r, g), b)
    turn = np.where(r == top, 0, np.where(g == top, 4, 8))
    above = np.where(r == top, g - b, np.where(g == top, b - r, r - g))
    place = (turn + 2 * above // np.maximum(spread, 1)) % HUE_BINS
    return np.bincount(np.where(spread == 0, 0, place + 1), minlength=HUE_BINS + 1)
