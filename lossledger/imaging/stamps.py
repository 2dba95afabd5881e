"""Read the date stamp on archived thumbnails: ten 3 x 5 pixel characters near the top-left corner."""

from __future__ import annotations

import numpy as np

from lossledger.imaging.treatments import BORDER_PIXELS, UPSCALE_FACTOR, to_greyscale

NUM_CELLS = 10
CELL_WIDTH, CELL_HEIGHT, CELL_PITCH = 3, 5, 4
STAMP_LEFT, STAMP_TOP = 1, 1
# A pixel is dark if all its channels are below this value.
DARK_THRESHOLD = 64
# Maximum per-channel difference for two colours to be treated as equal.
COLOUR_TOLERANCE = 8

# Bitmap font: one octal digit per row, top to bottom, with the high bit (4) as the left pixel.
GLYPHS = {
    "0": 0o75557,
    "1": 0o26227,
    "2": 0o71747,
    "3": 0o71717,
    "4": 0o55711,
    "5": 0o74717,
    "6": 0o74757,
    "7": 0o71122,
    "8": 0o75757,
    "9": 0o75717,
    ".": 0o00002,
    "-": 0o00700,
    "/": 0o11244,
}
_GLYPH_TO_CHARACTER = {bitmask: character for character, bitmask in GLYPHS.items()}
PIXEL_BITS = (1 << np.arange(CELL_WIDTH * CELL_HEIGHT)[::-1]).reshape(
    CELL_HEIGHT, CELL_WIDTH
)


def read_stamp(picture: np.ndarray) -> str:
    """Run the default OCR: match each cell's dark pixels to a glyph, using ``?`` if none matches."""
    return "".join(
        _GLYPH_TO_CHARACTER.get(bitmask, "?")
        for bitmask in encode_cell_bitmasks(
            _crop_stamp_region(compute_dark_mask(picture))
        )
    )


def compute_dark_mask(picture: np.ndarray) -> np.ndarray:
    """Return a mask of dark pixels. Upscaled greyscale images are first downsampled to their original scale."""
    if picture.shape[2] == 1:
        centre = BORDER_PIXELS + UPSCALE_FACTOR // 2
        picture = picture[centre::UPSCALE_FACTOR, centre::UPSCALE_FACTOR]
    return picture.max(axis=2) < DARK_THRESHOLD


def encode_cell_bitmasks(foreground_mask: np.ndarray) -> list[int]:
    """Encode the stamp region's foreground as one bitmask per cell, in the same format as ``GLYPHS``."""
    padded_mask = np.zeros((CELL_HEIGHT, NUM_CELLS * CELL_PITCH), bool)
    padded_mask[: foreground_mask.shape[0], : foreground_mask.shape[1]] = (
        foreground_mask
    )
    cells = padded_mask.reshape(CELL_HEIGHT, NUM_CELLS, CELL_PITCH)[:, :, :CELL_WIDTH]
    return np.einsum("ycx,yx->c", cells, PIXEL_BITS).tolist()


def extract_stamp_bitmasks(picture: np.ndarray) -> list[int]:
    """Return each cell's bitmask, using the stamp's dominant colour as foreground. No font is required."""
    region = _crop_stamp_region(picture).astype(np.int16)
    return encode_cell_bitmasks(
        np.abs(region - _find_dominant_colour(region)).max(axis=2) <= COLOUR_TOLERANCE
    )


def extract_stamp_features(picture: np.ndarray) -> list[float]:
    """Extract features that predict legibility: the stamp's colour and per-cell pixel count statistics."""
    colour = _find_dominant_colour(_crop_stamp_region(picture))
    pixel_counts = [bitmask.bit_count() for bitmask in extract_stamp_bitmasks(picture)]
    features = (
        *colour,
        colour.min(),
        colour.max(),
        to_greyscale(colour),
        sum(pixel_counts),
        min(pixel_counts),
        max(pixel_counts),
    )
    return [float(feature) for feature in features]


def _crop_stamp_region(picture: np.ndarray) -> np.ndarray:
    return picture[
        STAMP_TOP : STAMP_TOP + CELL_HEIGHT,
        STAMP_LEFT : STAMP_LEFT + NUM_CELLS * CELL_PITCH,
    ]


def _find_dominant_colour(region: np.ndarray) -> np.ndarray:
    """Return the most frequent colour, taken to be the stamp's since it is uniform and the background varies."""
    if region.size == 0:
        return np.zeros(3, np.int16)
    packed_colours, counts = np.unique(
        region @ np.array([1 << 16, 1 << 8, 1]), return_counts=True
    )
    return np.array(
        list(int(packed_colours[counts.argmax()]).to_bytes(3, "big")), np.int16
    )
