"""Audio decoders that read the first seconds of samples from a file's bytes."""

from __future__ import annotations

import io
import struct
from collections.abc import Callable
from functools import wraps
from importlib.util import find_spec

import numpy as np

# decoder(content, seconds) returns samples in [-1, 1], one column per channel, and the sample rate.
# It raises if the content cannot be decoded.
Decoder = Callable[[bytes, float], tuple[np.ndarray, int]]


def _parse_riff_chunks(content: bytes) -> dict[bytes, memoryview]:
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        raise ValueError("not RIFF/WAVE content")
    chunks, offset = {}, 12
    while offset + 8 <= len(content) and not {b"fmt ", b"data"} <= chunks.keys():
        chunk_id, size = struct.unpack_from("<4sI", content, offset)
        body = memoryview(content)[offset + 8 : offset + 8 + size]
        if len(body) < size:
            raise ValueError(
                f"chunk {chunk_id!r} is cut off after {len(body)} of {size} bytes"
            )
        chunks.setdefault(chunk_id, body)
        offset += 8 + size + size % 2
    return chunks


def decode_wave(content: bytes, seconds: float) -> tuple[np.ndarray, int]:
    """Decode 16-bit PCM RIFF/WAVE content."""
    chunks = _parse_riff_chunks(content)
    if len(chunks.get(b"fmt ", b"")) < 16 or b"data" not in chunks:
        raise ValueError("no format chunk or no data chunk")
    tag, channels, rate, bits = struct.unpack_from("<HHI6xH", chunks[b"fmt "])
    if (tag, bits) != (1, 16) or channels == 0:
        raise ValueError(
            f"format tag {tag}, {bits} bits and {channels} channels is not 16-bit PCM"
        )
    n_frames = min(len(chunks[b"data"]) // (2 * channels), int(seconds * rate))
    samples = np.frombuffer(chunks[b"data"], "<i2", n_frames * channels)
    return samples.reshape(n_frames, channels) / 32768, rate


def decode_compressed(content: bytes, seconds: float) -> tuple[np.ndarray, int]:
    """Decode MP3, FLAC, Ogg or WAVE content. Executors need the optional `soundfile` package."""
    try:
        import soundfile
    except (ImportError, OSError) as error:
        raise ImportError(
            "decode_compressed needs the soundfile package on executors."
        ) from error
    with soundfile.SoundFile(io.BytesIO(content)) as audio:
        return (
            audio.read(int(seconds * audio.samplerate), always_2d=True),
            audio.samplerate,
        )


def get_installed_decoder() -> Decoder | None:
    """Return the compressed audio decoder, or None if `soundfile` is not installed."""
    return decode_compressed if find_spec("soundfile") else None


def make_container_decoder(fallback: Decoder) -> Decoder:
    """Build a decoder that handles RIFF/WAVE and delegates all other formats to `fallback`."""

    @wraps(fallback)
    def decode(content: bytes, seconds: float) -> tuple[np.ndarray, int]:
        return (decode_wave if content[8:12] == b"WAVE" else fallback)(content, seconds)

    return decode
