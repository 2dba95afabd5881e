"""NumPy helpers that process a single image, called from within Spark tasks.

An image is a uint8 array of shape (height, width, channels), with the top row first. It has either
three channels in BGR order or a single greyscale channel.
"""
