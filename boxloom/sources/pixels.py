"""Image bytes to pixel arrays and back, for use inside Spark tasks.

Decoding goes by content, not by file name: PNG (every colour type, bit
depth, filter and Adam7 interlacing) and uncompressed BMP.  Results are
8-bit RGB or RGBA arrays of shape (height, width, channels): grey, grey with
alpha and palette sources become RGB, 16-bit samples keep their high byte.
Anything else, truncated data included, raises ``UndecodableImage``.
Only the first frame counts and no rotation is applied.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


class UndecodableImage(ValueError):
    pass


def _chunks(data: bytes):
    """All chunks up to the end chunk; a missing end or a damaged chunk means the file is cut or broken."""
    pos = len(PNG_SIGNATURE)
    kind = b""
    while kind != b"IEND":
        if pos + 12 > len(data):
            raise UndecodableImage("truncated file")
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        end = pos + 8 + length
        if end + 4 > len(data):
            raise UndecodableImage("truncated file")
        body = data[pos + 8 : end]
        (crc,) = struct.unpack(">I", data[end : end + 4])
        if kind in (b"IHDR", b"PLTE", b"IDAT") and zlib.crc32(kind + body) != crc:
            raise UndecodableImage("bad chunk checksum")
        yield kind, body
        pos = end + 4


def _unfilter(raw: np.ndarray, rows: int, stride: int, bpp: int) -> np.ndarray:
    """Undo PNG scanline filters; raw holds rows of (1 + stride) bytes."""
    scan = raw[: rows * (stride + 1)].reshape(rows, stride + 1)
    kinds = scan[:, 0]
    data = scan[:, 1:].astype(np.uint8)
    if np.all(kinds <= 1) and stride % bpp == 0:
        # Only None and Sub rows: undo Sub for the whole image at once.
        grid = data.reshape(rows, stride // bpp, bpp)
        summed = np.cumsum(grid, axis=1, dtype=np.uint8).reshape(rows, stride)
        return np.where((kinds == 1)[:, None], summed, data)
    out = np.empty((rows, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for r in range(rows):
        line = data[r]
        kind = kinds[r]
        if kind == 0:
            cur = line.copy()
        elif kind == 1:
            pad = (-stride) % bpp
            grid = np.concatenate([line, np.zeros(pad, np.uint8)]).reshape(-1, bpp)
            cur = np.cumsum(grid, axis=0, dtype=np.uint8).reshape(-1)[:stride]
        elif kind == 2:
            cur = (line + prev).astype(np.uint8)
        elif kind == 3:
            cur = line.astype(np.int32)
            up = prev.astype(np.int32)
            for i in range(stride):
                left = cur[i - bpp] if i >= bpp else 0
                cur[i] = (cur[i] + ((left + up[i]) >> 1)) & 0xFF
            cur = cur.astype(np.uint8)
        elif kind == 4:
            cur = line.astype(np.int32)
            up = prev.astype(np.int32)
            for i in range(stride):
                a = cur[i - bpp] if i >= bpp else 0
                b = up[i]
                c = up[i - bpp] if i >= bpp else 0
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
                cur[i] = (cur[i] + pred) & 0xFF
            cur = cur.astype(np.uint8)
        else:
            raise UndecodableImage("unknown filter type")
        out[r] = cur
        prev = cur
    return out


def _samples(lines: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Unpack filtered-free scanlines into an int array (rows, width, channels)."""
    rows = lines.shape[0]
    if depth == 8:
        return lines[:, : width * channels].reshape(rows, width, channels).astype(np.uint16)
    if depth == 16:
        wide = lines[:, : width * channels * 2].reshape(rows, width * channels, 2).astype(np.uint16)
        return ((wide[:, :, 0] << 8) | wide[:, :, 1]).reshape(rows, width, channels)
    bits = np.unpackbits(lines, axis=1)
    per = bits[:, : width * depth].reshape(rows, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
    return (per.astype(np.uint16) * weights).sum(axis=2).astype(np.uint16).reshape(rows, width, 1)


_ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def decode_png(data: bytes) -> tuple[np.ndarray, bool]:
    """(pixels, is_rgba) of a PNG."""
    header = None
    idat = []
    palette = None
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None:
        raise UndecodableImage("no header")
    width, height, depth, color, _comp, _filt, interlace = header
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}.get(color)
    if channels is None or depth not in (1, 2, 4, 8, 16) or width == 0 or height == 0:
        raise UndecodableImage("unsupported header")
    try:
        raw = np.frombuffer(zlib.decompressobj().decompress(b"".join(idat)), dtype=np.uint8)
    except zlib.error as exc:
        raise UndecodableImage("bad image data") from exc
    bits = depth * channels
    bpp = max(1, bits // 8)
    if interlace == 0:
        stride = (width * bits + 7) // 8
        if raw.size < height * (stride + 1):
            raise UndecodableImage("truncated image data")
        samples = _samples(_unfilter(raw, height, stride, bpp), width, channels, depth)
    else:
        samples = np.zeros((height, width, channels), dtype=np.uint16)
        pos = 0
        for x0, y0, dx, dy in _ADAM7:
            pw = (width - x0 + dx - 1) // dx if width > x0 else 0
            ph = (height - y0 + dy - 1) // dy if height > y0 else 0
            if pw == 0 or ph == 0:
                continue
            stride = (pw * bits + 7) // 8
            size = ph * (stride + 1)
            if raw.size < pos + size:
                raise UndecodableImage("truncated image data")
            part = _samples(_unfilter(raw[pos : pos + size], ph, stride, bpp), pw, channels, depth)
            samples[y0::dy, x0::dx] = part
            pos += size
    if color == 3:
        if palette is None:
            raise UndecodableImage("palette missing")
        index = samples[:, :, 0].astype(np.int64)
        full = np.zeros((256, 3), dtype=np.uint8)
        full[: len(palette)] = palette[:256]
        return full[np.clip(index, 0, 255)], False
    if depth == 16:
        eight = (samples >> 8).astype(np.uint8)
    elif depth == 8:
        eight = samples.astype(np.uint8)
    else:
        scale = 255 // ((1 << depth) - 1)
        eight = (samples * scale).astype(np.uint8)
    if color == 0:
        return np.repeat(eight, 3, axis=2), False
    if color == 4:
        return np.repeat(eight[:, :, :1], 3, axis=2), False
    if color == 2:
        return eight, False
    return eight, True


def decode_bmp(data: bytes) -> tuple[np.ndarray, bool]:
    """(pixels, is_rgba) of an uncompressed BMP; the result is RGB."""
    if len(data) < 26:
        raise UndecodableImage("truncated header")
    (offset,) = struct.unpack("<I", data[10:14])
    (header_size,) = struct.unpack("<I", data[14:18])
    if header_size == 12:
        width, height, _planes, bpp = struct.unpack("<hhHH", data[18:26])
        compression = 0
        palette_entry = 3
    else:
        if len(data) < 14 + 40:
            raise UndecodableImage("truncated header")
        width, height, _planes, bpp, compression = struct.unpack("<iiHHI", data[18:34])
        palette_entry = 4
    if compression not in (0, 3) or width <= 0 or height == 0:
        raise UndecodableImage("unsupported bitmap")
    top_down = height < 0
    height = abs(height)
    row_bytes = ((width * bpp + 31) // 32) * 4
    end = offset + row_bytes * height
    if end > len(data):
        raise UndecodableImage("truncated pixel data")
    rows = np.frombuffer(data[offset:end], dtype=np.uint8).reshape(height, row_bytes)
    if not top_down:
        rows = rows[::-1]
    if bpp == 24:
        px = rows[:, : width * 3].reshape(height, width, 3)[:, :, ::-1]
    elif bpp == 32:
        px = rows[:, : width * 4].reshape(height, width, 4)[:, :, 2::-1]
    elif bpp in (1, 4, 8):
        table_start = 14 + header_size
        count = (offset - table_start) // palette_entry
        table = np.frombuffer(data[table_start : table_start + count * palette_entry], dtype=np.uint8)
        table = table.reshape(-1, palette_entry)[:, 2::-1]
        full = np.zeros((256, 3), dtype=np.uint8)
        full[: min(256, len(table))] = table[:256]
        idx = _samples(rows, width, 1, bpp)[:, :, 0] if bpp != 8 else rows[:, :width]
        px = full[idx.astype(np.int64)]
    else:
        raise UndecodableImage("unsupported bit depth")
    return np.ascontiguousarray(px, dtype=np.uint8), False


def decode_image(data: bytes | None) -> tuple[np.ndarray, bool]:
    """Decode by content; (pixels, is_rgba)."""
    if not data:
        raise UndecodableImage("no data")
    if data[:8] == PNG_SIGNATURE:
        return decode_png(data)
    if data[:2] == b"BM":
        return decode_bmp(data)
    raise UndecodableImage("unknown format")


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def encode_png(pixels: np.ndarray, level: int = 6) -> bytes:
    """8-bit RGB or RGBA PNG, non-interlaced, with the Sub filter on every row."""
    height, width, channels = pixels.shape
    if channels not in (3, 4) or width == 0 or height == 0:
        raise ValueError("need a non-empty RGB or RGBA array")
    flat = np.ascontiguousarray(pixels, dtype=np.uint8).reshape(height, width * channels)
    sub = flat.copy()
    sub[:, channels:] = flat[:, channels:] - flat[:, :-channels]
    raw = np.empty((height, width * channels + 1), dtype=np.uint8)
    raw[:, 0] = 1
    raw[:, 1:] = sub
    header = struct.pack(">IIBBBBB", width, height, 8, 6 if channels == 4 else 2, 0, 0, 0)
    return (
        PNG_SIGNATURE
        + _chunk(b"IHDR", header)
        + _chunk(b"IDAT", zlib.compress(raw.tobytes(), level))
        + _chunk(b"IEND", b"")
    )


def to_rgba(pixels: np.ndarray) -> np.ndarray:
    """RGBA copy of an RGB or RGBA array; RGB gets alpha 255."""
    if pixels.shape[2] == 4:
        return pixels.copy()
    alpha = np.full(pixels.shape[:2] + (1,), 255, dtype=np.uint8)
    return np.concatenate([pixels, alpha], axis=2)


def gaussian_reach(sigma: float) -> int:
    """Kernel half-width used for a Gaussian of standard deviation sigma."""
    return int(np.ceil(4 * sigma))


def _blur_rows(data: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian along the first axis, its first and last row extended: blocks of rows, each a product of weights and the rows in reach."""
    reach, count = gaussian_reach(sigma), len(data)
    offsets = np.arange(-reach, reach + 1)
    weights = np.exp(-0.5 * (offsets / sigma) ** 2)
    weights /= weights.sum()
    flat = data.reshape(count, -1)
    blurred, size = np.empty_like(flat), max(reach, 64)
    for start in range(0, count, size):
        rows = np.arange(start, min(start + size, count))
        low, high = max(start - reach, 0), min(start + size + reach, count)
        shares = np.zeros((len(rows), high - low))
        np.add.at(shares, (rows[:, None] - start, np.clip(rows[:, None] + offsets, 0, count - 1) - low), weights)
        blurred[rows] = shares @ flat[low:high]
    return blurred.reshape(data.shape)


def gaussian_blur(region: np.ndarray, sigma: float) -> np.ndarray:
    """Separable Gaussian blur of an (h, w, c) uint8 array, edges extended, in memory that grows with its area."""
    down = _blur_rows(region.astype(np.float64), sigma)
    across = _blur_rows(down.swapaxes(0, 1), sigma).swapaxes(0, 1)
    return np.clip(np.rint(across), 0, 255).astype(np.uint8)
