"""Picture inspection, decoding and labelling, run on executors in Arrow batches.

The per-picture helpers are small pure functions (standard-library ``zlib`` and numpy). Spark
partitions and ships the work: :func:`inspect_column` is a pandas UDF, :func:`label_images` a
``mapInPandas`` stage that creates its detector once per task.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, FloatType, LongType, StringType, StructField,
                               StructType)

# File signatures that identify a picture format.
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
GIF_SIGNATURES = (b"GIF87a", b"GIF89a")

# Channels per pixel for each PNG colour type.
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

# Adam7 interlace passes: (x start, y start, x step, y step).
ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2),
         (0, 1, 1, 2)]

INSPECTION = StructType([StructField("format", StringType()), StructField("width", LongType()),
                         StructField("height", LongType()), StructField("decodes", BooleanType())])


def sniff_format(data: bytes | None) -> str:
    if data is None:
        return "none"
    if len(data) == 0:
        return "empty"
    if data.startswith(PNG_SIGNATURE):
        return "png"
    if data[:6] in GIF_SIGNATURES:
        return "gif"
    if data.lstrip()[:1] == b"<":
        return "html"
    return "other"


def _png_chunks(data: bytes):
    """(chunks, complete): chunk (type, body) pairs up to IEND; complete if IEND was reached and
    every chunk before it was whole."""
    pos, chunks = len(PNG_SIGNATURE), []
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > len(data):
            return chunks, False
        chunks.append((kind, data[pos + 8:pos + 8 + length]))
        if kind == b"IEND":
            return chunks, True
        pos = end
    return chunks, False


def _png_header(data: bytes):
    if len(data) < 33 or data[12:16] != b"IHDR":
        return None
    width, height, depth, colour, _, _, interlace = struct.unpack(">IIBBBBB", data[16:29])
    return width, height, depth, colour, interlace


def _passes(width: int, height: int, interlace: int):
    if interlace == 0:
        return [(width, height)]
    sizes = []
    for x0, y0, dx, dy in ADAM7:
        w = (width - x0 + dx - 1) // dx if width > x0 else 0
        h = (height - y0 + dy - 1) // dy if height > y0 else 0
        sizes.append((w, h))
    return sizes


def _inflate_png(data: bytes):
    """(header, raw scanlines, palette) of a PNG that decodes, else None."""
    if not data.startswith(PNG_SIGNATURE):
        return None
    header = _png_header(data)
    chunks, complete = _png_chunks(data)
    if header is None or not complete:
        return None
    width, height, depth, colour, interlace = header
    if colour not in PNG_CHANNELS or width == 0 or height == 0:
        return None
    stream = b"".join(body for kind, body in chunks if kind == b"IDAT")
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(stream) + inflater.flush()
    except zlib.error:
        return None
    bits = PNG_CHANNELS[colour] * depth
    expected = sum(h * (1 + (w * bits + 7) // 8) for w, h in _passes(width, height, interlace)
                   if w and h)
    if not inflater.eof or len(raw) != expected:
        return None
    palette = next((body for kind, body in chunks if kind == b"PLTE"), None)
    return header, raw, palette


# Rows whose filters are undone together; bounds the steps and the working memory of tall pictures.
_BAND_ROWS = 512


def _unfilter(raw: bytes, width: int, height: int, bits_per_pixel: int) -> np.ndarray:
    """Undoes PNG scanline filters; returns (height, row bytes) uint8."""
    stride = (width * bits_per_pixel + 7) // 8
    bpp = max(1, bits_per_pixel // 8)
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    kinds = rows[:, 0]
    if kinds.max() > 4:
        raise ValueError("unknown PNG filter")
    out = rows[:, 1:].reshape(height, stride // bpp, bpp).copy()
    above = np.zeros_like(out[0])
    for top in range(0, height, _BAND_ROWS):
        band, band_kinds = out[top:top + _BAND_ROWS], kinds[top:top + _BAND_ROWS]
        if band_kinds.max() > 2:
            band[:] = _unfilter_diagonals(band, band_kinds, above)
        else:
            for line, kind in zip(band, band_kinds):
                if kind == 1:
                    line[:] = np.cumsum(line, axis=0, dtype=np.uint8)
                elif kind == 2:
                    line += above
                above = line
        above = band[-1]
    return out.reshape(height, stride)


def _unfilter_diagonals(band: np.ndarray, kinds: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Undoes any mix of filters: pixels on one diagonal depend only on the two diagonals before it."""
    height, width, bpp = band.shape
    # One row above and one column to the left; going down-left is then a fixed step in the flat array.
    padded = np.zeros((height + 1, width + 1, bpp), dtype=np.int16)
    padded[0, 1:], padded[1:, 1:] = above, band
    flat = padded.reshape(-1, bpp)
    kinds = kinds.astype(np.intp)[:, None]
    for diagonal in range(width + height - 1):
        first, last = max(0, diagonal - width + 1), min(height - 1, diagonal)
        start = (first + 1) * (width + 1) + diagonal - first + 1
        end = start + (last - first) * width + 1
        left, up, corner = (flat[start - back:end - back:width] for back in (1, width + 1, width + 2))
        by_left, by_up, by_corner = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        nearest = np.where((by_left <= by_up) & (by_left <= by_corner), left,
                           np.where(by_up <= by_corner, up, corner))
        guess = np.choose(kinds[first:last + 1], [np.int16(0), left, up, (left + up) >> 1, nearest])
        flat[start:end:width] = (flat[start:end:width] + guess) & 0xFF
    return padded[1:, 1:]


def _samples(rows: np.ndarray, width: int, depth: int, channels: int) -> np.ndarray:
    """(pixels, channels) sample values of unfiltered rows."""
    if depth == 8:
        return rows[:, :width * channels].reshape(-1, channels).astype(np.float64)
    if depth == 16:
        wide = rows[:, :width * channels * 2].reshape(-1, 2).astype(np.uint16)
        return ((wide[:, 0] << 8) | wide[:, 1]).reshape(-1, channels).astype(np.float64)
    bits = np.unpackbits(rows, axis=1)[:, :width * depth].reshape(rows.shape[0], width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
    return (bits * weights).sum(axis=2).reshape(-1, 1).astype(np.float64)


def png_rgb(data: bytes | None) -> np.ndarray | None:
    """(pixels, 3) RGB samples on a 0-255 scale of a PNG that decodes, else None."""
    if data is None:
        return None
    inflated = _inflate_png(bytes(data))
    if inflated is None:
        return None
    (width, height, depth, colour, interlace), raw, palette = inflated
    channels = PNG_CHANNELS[colour]
    bits = channels * depth
    try:
        parts, offset = [], 0
        for w, h in _passes(width, height, interlace):
            if not (w and h):
                continue
            size = h * (1 + (w * bits + 7) // 8)
            rows = _unfilter(raw[offset:offset + size], w, h, bits)
            parts.append(_samples(rows, w, depth, channels))
            offset += size
    except ValueError:
        return None
    samples = np.concatenate(parts)
    if colour == 3:
        if palette is None:
            return None
        table = np.frombuffer(palette, dtype=np.uint8)[: len(palette) // 3 * 3].reshape(-1, 3)
        index = samples[:, 0].astype(np.int64)
        if index.max(initial=0) >= len(table):
            return None
        return table[index].astype(np.float64)
    scale = 255.0 / ((1 << depth) - 1)
    if colour in (0, 4):
        gray = samples[:, :1] * scale
        return np.repeat(gray, 3, axis=1)
    return samples[:, :3] * scale


def _gif_complete(data: bytes) -> bool:
    """True when the GIF's block structure is whole and ends with the trailer."""
    if len(data) < 13:
        return False
    flags = data[10]
    pos = 13 + (3 * (2 << (flags & 7)) if flags & 0x80 else 0)

    def skip_sub_blocks(p):
        while p < len(data):
            size = data[p]
            p += 1
            if size == 0:
                return p
            p += size
        return None

    while pos < len(data):
        marker = data[pos]
        if marker == 0x3B:
            return True
        if marker == 0x21:
            pos = skip_sub_blocks(pos + 2)
        elif marker == 0x2C:
            if pos + 10 > len(data):
                return False
            local = data[pos + 9]
            pos += 10 + (3 * (2 << (local & 7)) if local & 0x80 else 0)
            pos = skip_sub_blocks(pos + 1)
        else:
            return False
        if pos is None:
            return False
    return False


def inspect_image(data: bytes | None) -> tuple[str, int | None, int | None, bool]:
    """(format, width, height, decodes) of a stored body."""
    kind = sniff_format(data)
    width = height = None
    decodes = False
    if kind == "png":
        header = _png_header(data) if len(data) >= 24 and data[12:16] == b"IHDR" else None
        if len(data) >= 24 and data[12:16] == b"IHDR":
            width, height = struct.unpack(">II", data[16:24])
        decodes = header is not None and _inflate_png(bytes(data)) is not None
    elif kind == "gif":
        if len(data) >= 10:
            width, height = struct.unpack("<HH", data[6:10])
        decodes = _gif_complete(data)
    return kind, width, height, decodes


@F.pandas_udf(INSPECTION)
def _inspect_udf(bodies: pd.Series) -> pd.DataFrame:
    rows = [inspect_image(None if b is None else bytes(b)) for b in bodies]
    frame = pd.DataFrame(rows, columns=["format", "width", "height", "decodes"])
    frame["width"] = frame["width"].astype("Int64")
    frame["height"] = frame["height"].astype("Int64")
    return frame


def inspect_column(body: str | Column) -> Column:
    """``struct<format, width, height, decodes>`` of a binary column (Arrow-batched)."""
    return _inspect_udf(F.col(body) if isinstance(body, str) else body)


def _byte(body: Column, position: int) -> Column:
    return F.conv(F.hex(F.substring(body, position, 1)), 16, 10).cast("long")


def format_column(body: str | Column) -> Column:
    """Picture format read natively from the first bytes: none, empty, png, gif, html or other."""
    b = F.col(body) if isinstance(body, str) else body
    gif = F.substring(b, 1, 6).isin(F.lit(bytearray(GIF_SIGNATURES[0])),
                                     F.lit(bytearray(GIF_SIGNATURES[1])))
    # Leading white space then "<"; the first 1 KiB decides unless it is all white space.
    head = F.substring(b, 1, 1024).cast("string")
    blank_head = F.regexp_like(head, F.lit(r"^[ \t\n\r\x0B\f]*$"))
    html = F.when(blank_head, F.regexp_like(b.cast("string"), F.lit(r"^[ \t\n\r\x0B\f]*<"))) \
            .otherwise(F.regexp_like(head, F.lit(r"^[ \t\n\r\x0B\f]*<")))
    return (F.when(b.isNull(), F.lit("none"))
            .when(F.length(b) == 0, F.lit("empty"))
            .when(F.substring(b, 1, 8) == F.lit(bytearray(PNG_SIGNATURE)), F.lit("png"))
            .when(gif, F.lit("gif"))
            .when(html, F.lit("html"))
            .otherwise(F.lit("other")))


def size_columns(body: str | Column, fmt: Column) -> tuple[Column, Column]:
    """(width, height) from the PNG IHDR chunk or the GIF screen descriptor, read natively."""
    b = F.col(body) if isinstance(body, str) else body
    png_ok = (fmt == "png") & (F.length(b) >= 24) & \
        (F.substring(b, 13, 4) == F.lit(bytearray(b"IHDR")))
    gif_ok = (fmt == "gif") & (F.length(b) >= 10)
    png_w = F.conv(F.hex(F.substring(b, 17, 4)), 16, 10).cast("long")
    png_h = F.conv(F.hex(F.substring(b, 21, 4)), 16, 10).cast("long")
    gif_w = _byte(b, 7) + _byte(b, 8) * 256
    gif_h = _byte(b, 9) + _byte(b, 10) * 256
    return (F.when(png_ok, png_w).when(gif_ok, gif_w),
            F.when(png_ok, png_h).when(gif_ok, gif_h))


@F.pandas_udf(BooleanType())
def _decodes_udf(bodies: pd.Series) -> pd.Series:
    return pd.Series([inspect_image(None if b is None else bytes(b))[3] for b in bodies])


def with_inspection(df: DataFrame, body_col: str = "body", formats=None) -> DataFrame:
    """Adds ``format``, ``width``, ``height`` and ``decodes`` columns.

    Format and size are native expressions. Only PNG and GIF bodies (or just ``formats`` when
    given) are sent to Python to check that they decode; other rows pass a null in their place,
    so their bytes never leave the JVM, and get ``decodes = false``.
    """
    fmt = format_column(body_col)
    width, height = size_columns(body_col, fmt)
    staged = df.withColumn("format", fmt).withColumn("width", width).withColumn("height", height)
    needs = F.col("format").isin(*list(formats or ("png", "gif")))
    decodes = F.coalesce(_decodes_udf(F.when(needs, F.col(body_col))), F.lit(False))
    return staged.withColumn("decodes", needs & decodes)


# --- detectors ----------------------------------------------------------------------------------

Label = tuple[str, float, float]

LABEL_SCHEMA = StructType([StructField("description", StringType()),
                           StructField("score", DoubleType()),
                           StructField("topicality", DoubleType())])


class MeanColourDetector:
    """Reference colour detector: labels a picture ``red``, ``green`` and/or ``blue``.

    R, G and B are channel means over all pixels (0-255). A channel whose mean is at least
    ``threshold`` gives a label with score mean/255 and topicality mean/(R+G+B). Pictures that do
    not decode as PNG give no labels.
    """

    names = ("red", "green", "blue")

    def __init__(self, threshold: float = 128.0):
        self.threshold = threshold

    def __call__(self, data: bytes | None) -> list[Label]:
        pixels = png_rgb(data)
        if pixels is None or len(pixels) == 0:
            return []
        means = pixels.mean(axis=0)
        total = float(means.sum())
        return [(name, float(m) / 255.0, float(m) / total)
                for name, m in zip(self.names, means) if m >= self.threshold]


def _detect_all(detector: Callable, bodies: list[bytes | None]) -> list[list[Label]]:
    """Labels of each picture; one that fails gets none."""
    def attempt(pictures: list) -> list[list[Label]] | None:
        try:
            found = [list(labels) for labels in detector(pictures)] if size else [detector(pictures[0])]
            return found if len(found) == len(pictures) else None
        except Exception:
            return None

    size = getattr(detector, "pictures_per_call", None)
    labels = []
    for start in range(0, len(bodies), size or 1):
        part = bodies[start:start + (size or 1)]
        found = attempt(part)
        if found is None and len(part) > 1:
            found = [(attempt([body]) or [[]])[0] for body in part]
        labels += found or [[]] * len(part)
    return labels


def detect_labels(df: DataFrame, key_cols: list[str], body_col: str = "body",
                  detector_factory: Callable[[], Callable] = MeanColourDetector) -> DataFrame:
    """``key_cols`` plus ``labels array<struct<description, score, topicality>>`` per picture.

    The factory is called once per task. Its detector takes a picture's bytes and returns labels. A detector
    with an attribute ``pictures_per_call`` takes a list of up to that many pictures and returns a list
    of labels for each, as models on an accelerator and remote services want it; if a call fails, its pictures
    are tried one by one. A picture that fails gets an empty list rather than failing the job.
    """
    key_fields = [df.schema[c] for c in key_cols]
    out_schema = StructType(key_fields + [StructField("labels", ArrayType(LABEL_SCHEMA))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = detector_factory()
        for batch in batches:
            found = _detect_all(detector, [None if body is None else bytes(body) for body in batch[body_col]])
            frame = batch[key_cols].copy()
            frame["labels"] = [[{"description": d, "score": s, "topicality": t} for d, s, t in labels]
                               for labels in found]
            yield frame

    return df.select(*key_cols, body_col).mapInPandas(run, out_schema)


def explode_labels(detected: DataFrame, key_cols: list[str]) -> DataFrame:
    """One row per label (pictures without labels give none); a null description becomes ''."""
    return detected.select(*key_cols, F.inline("labels")).withColumn(
        "description", F.coalesce(F.col("description"), F.lit("")))


def label_images(df: DataFrame, key_cols: list[str], body_col: str = "body",
                 detector_factory: Callable[[], Callable] = MeanColourDetector) -> DataFrame:
    """One row per label: ``key_cols``, description, score, topicality."""
    return explode_labels(detect_labels(df, key_cols, body_col, detector_factory), key_cols)


def colour_features(pictures: list[np.ndarray]) -> np.ndarray:
    """Colour summary of each picture for scene models: mean and spread of RGB and of HSV."""
    sizes = np.array([len(pixels) for pixels in pictures])
    ends = np.cumsum(sizes).tolist()
    places = [slice(end - size, end) for size, end in zip(sizes.tolist(), ends)]

    def means(values: np.ndarray) -> np.ndarray:
        """Each picture is summed up alone, so that rounding doesn't depend on the others."""
        return (np.array([np.add.reduce(values[place], axis=0) for place in places]).T / sizes).T

    rgb = np.concatenate(pictures) / 255.0
    mx, mn = rgb.max(axis=1), rgb.min(axis=1)
    delta = mx - mn
    sat = np.where(mx > 0, delta / np.where(mx > 0, mx, 1), 0.0)
    safe = np.where(delta > 0, delta, 1)
    r, g, b = rgb.T
    hue = np.where(mx == r, ((g - b) / safe) % 6, np.where(mx == g, (b - r) / safe + 2,
                                                            (r - g) / safe + 4)) / 6.0
    hue = np.where(delta > 0, hue, 0.0)
    angle = hue * 2 * np.pi
    centre = means(rgb)
    spread = np.sqrt(means((rgb - np.repeat(centre, sizes, axis=0)) ** 2))
    return np.column_stack([centre, spread, *map(means, (mx, sat, np.cos(angle), np.sin(angle)))])


FEATURE_SIZE = 10


# Pixels whose colours are summed up together; a larger picture is taken alone.
_GROUP_PIXELS = 1 << 18


@F.pandas_udf(ArrayType(DoubleType()))
def _features_udf(bodies: pd.Series) -> pd.Series:
    out, places, group, held = [None] * len(bodies), [], [], 0

    def finish() -> None:
        for place, features in zip(places, colour_features(group) if group else ()):
            out[place] = features
        places.clear()
        group.clear()

    for place, body in enumerate(bodies):
        pixels = png_rgb(None if body is None else bytes(body))
        if pixels is None or len(pixels) == 0:
            continue
        if held + len(pixels) > _GROUP_PIXELS:
            finish()
            held = 0
        places.append(place)
        group.append(pixels)
        held += len(pixels)
    finish()
    return pd.Series(out, dtype=object)


# Deterministic functions are evaluated again by each filter on their result, and before joins that
# would leave fewer pictures.
_features_udf = _features_udf.asNondeterministic()


def colour_feature_column(body: str | Column) -> Column:
    """``array<double>`` colour features of a decodable PNG body, else null (Arrow-batched)."""
    return _features_udf(F.col(body) if isinstance(body, str) else body)


def thumbnail(data: bytes | None, side: int) -> np.ndarray | None:
    """``side x side x 3`` colours from 0 to 1 of a PNG, each from the nearest pixel; null if it doesn't decode."""
    pixels = png_rgb(data)
    if pixels is None or len(pixels) == 0:
        return None
    _, width, height, _ = inspect_image(data)
    rows, columns = np.arange(side) * height // side, np.arange(side) * width // side
    return (pixels.reshape(height, width, 3)[rows][:, columns] / 255.0).astype(np.float32)


def thumbnail_column(body: str | Column, side: int) -> Column:
    """:func:`thumbnail` of a binary column as a flat ``array<float>``."""
    @F.pandas_udf(ArrayType(FloatType()))
    def shrink(bodies: pd.Series) -> pd.Series:
        small = (thumbnail(None if b is None else bytes(b), side) for b in bodies)
        return pd.Series([None if t is None else t.ravel() for t in small])

    return shrink.asNondeterministic()(F.col(body) if isinstance(body, str) else body)
