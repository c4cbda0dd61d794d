"""Walking through the texts of an Arrow batch one at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, empty for null.

    A batch can hold very long texts; only one of them is copied at a time.
    """
    for text in texts.cast(pa.binary()):
        yield text.as_py() or b""
