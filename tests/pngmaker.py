"""Write small PNG files for tests (the pixel values are made up for the tests)."""

import struct
import zlib

ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4),
         (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def chunk(kind: bytes, body: bytes) -> bytes:
    return (struct.pack(">I", len(body)) + kind + body
            + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF))


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def filter_row(kind, row, prior, bpp):
    out = bytearray()
    for i, x in enumerate(row):
        left = row[i - bpp] if i >= bpp else 0
        up = prior[i] if prior else 0
        upleft = prior[i - bpp] if (prior and i >= bpp) else 0
        pred = [0, left, up, (left + up) // 2, _paeth(left, up, upleft)][kind]
        out.append((x - pred) & 0xFF)
    return bytes([kind]) + bytes(out)


def png(pixels, colour=2, depth=8, palette=None, trns=None, interlace=False, filters=(0,)):
    """pixels: rows of tuples of samples (one sample per channel, or an index)."""
    height, width = len(pixels), len(pixels[0])
    per = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour]
    sample_bytes = 2 if depth == 16 else 1
    bpp = max(1, per * depth // 8)

    def pack(row):
        if depth >= 8:
            out = bytearray()
            for px in row:
                for s in (px if isinstance(px, tuple) else (px,)):
                    out += s.to_bytes(sample_bytes, "big")
            return bytes(out)
        bits = "".join(format(px if not isinstance(px, tuple) else px[0], f"0{depth}b")
                       for px in row)
        bits += "0" * (-len(bits) % 8)
        return bytes(int(bits[i:i + 8], 2) for i in range(0, len(bits), 8))

    passes = ADAM7 if interlace else [(0, 0, 1, 1)]
    raw = bytearray()
    n = 0
    for x0, y0, dx, dy in passes:
        sub = [row[x0::dx] for row in pixels[y0::dy]]
        sub = [r for r in sub if r]
        prior = None
        for r in sub:
            packed = pack(r)
            raw += filter_row(filters[n % len(filters)], packed, prior, bpp)
            prior = packed
            n += 1
    body = b"\x89PNG\r\n\x1a\n" + chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, 1 if interlace else 0))
    if palette is not None:
        body += chunk(b"PLTE", b"".join(bytes(c) for c in palette))
    if trns is not None:
        body += chunk(b"tRNS", bytes(trns))
    return body + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")
