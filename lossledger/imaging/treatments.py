"""Image preprocessing steps that prepare date stamps for OCR."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UPSCALE_FACTOR = 10
BORDER_PIXELS = 50
# BGR channel weights for greyscale conversion, in thousandths.
GREYSCALE_WEIGHTS = (114, 587, 299)


@dataclass(frozen=True)
class ImagePreprocessor:
    """Apply up to three optional preprocessing steps, in the following order.

    ``invert`` turns a white stamp black. ``threshold`` sets every non-zero channel value to 255,
    which isolates a black stamp. ``adjust`` helps with small text: it upscales, adds a black
    border, converts to greyscale and dilates bright regions by one pixel.
    """

    invert: bool = False
    threshold: bool = False
    adjust: bool = False

    def __call__(self, picture: np.ndarray) -> np.ndarray:
        if self.invert:
            picture = 255 - picture
        if self.threshold:
            picture = np.sign(picture) * np.uint8(255)
        if self.adjust:
            # Convert to greyscale before upscaling: the result is the same, with 100x fewer pixels to convert.
            upscaled = (
                to_greyscale(picture)
                .repeat(UPSCALE_FACTOR, axis=1)
                .repeat(UPSCALE_FACTOR, axis=0)
            )
            picture = _dilate(np.pad(upscaled, BORDER_PIXELS + 1))[:, :, np.newaxis]
        return picture


# Preprocessor for each OCR attempt. Most stamps are black, so that case is tried first.
OCR_ATTEMPTS = {
    1: ImagePreprocessor(threshold=True),
    2: ImagePreprocessor(invert=True, threshold=True),
    3: ImagePreprocessor(),
    4: ImagePreprocessor(adjust=True),
    5: ImagePreprocessor(invert=True, adjust=True),
}


def to_greyscale(picture: np.ndarray) -> np.ndarray:
    """Convert a BGR image to greyscale, rounding to the nearest integer."""
    return ((picture @ np.array(GREYSCALE_WEIGHTS, np.int32) + 500) // 1000).astype(
        np.uint8
    )


def _dilate(channel: np.ndarray) -> np.ndarray:
    """Apply a 3 x 3 maximum filter. The output is one pixel smaller on each side."""
    vertical_max = np.maximum(np.maximum(channel[:-2], channel[1:-1]), channel[2:])
    return np.maximum(
        np.maximum(vertical_max[:, :-2], vertical_max[:, 1:-1]), vertical_max[:, 2:]
    )
