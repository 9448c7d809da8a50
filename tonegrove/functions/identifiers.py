"""Parse and format track identifiers in paths, stored ids, requests and library entries."""

from __future__ import annotations

import re
import time
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    endswith,
    format_string,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    rlike,
    substring,
    substring_index,
    when,
)

AUDIO_SUFFIX = ".mp3"

SongStyle = Literal["token", "file", "any"]

# Supported track id formats. Ids are limited to 18 digits so they always fit in a bigint.
STORED_ID_PATTERN = r"\A([0-9]{1,18})\z"
REQUESTED_ID_PATTERN = r"\A *+([+-]?[0-9]{1,18}) *+\z"
SONG_FILE_PATTERN = r"\A([0-9]{1,18})\.mp3\z"
SONG_TOKEN_PATTERN = r"(?U)\A\s*+\S++\s++([+-]?[0-9]{1,18})(?!\S)"


def _extract_bigint(text: Column | str, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit("")).cast("bigint")


def track_number(track_id: Column | str) -> Column:
    """Parse a stored id as a bigint so '2' and '000002' match; null unless it is 1-18 digits."""
    return _extract_bigint(track_id, STORED_ID_PATTERN)


def requested_track(track_id: Column | str) -> Column:
    """Parse a track id entered in a request URL, allowing surrounding spaces and a sign."""
    return _extract_bigint(track_id, REQUESTED_ID_PATTERN)


def parse_song_id(song: Column | str, style: SongStyle = "any") -> Column:
    """Extract the track id from a library entry, or return null if there is none.

    Style 'token' parses the second word of a title ('Song 007 live' is 7), 'file' parses a file
    name ('000002.mp3' is 2) and 'any' accepts both.
    """
    patterns = {
        "token": [SONG_TOKEN_PATTERN],
        "file": [SONG_FILE_PATTERN],
        "any": [SONG_FILE_PATTERN, SONG_TOKEN_PATTERN],
    }
    return coalesce(*[_extract_bigint(song, pattern) for pattern in patterns[style]])


def song_style(song: Column | str) -> Column:
    """Classify the track id format of a library entry as 'file', 'token' or 'none'."""
    return (
        when(rlike(song, lit(SONG_FILE_PATTERN)), "file")
        .when(rlike(song, lit(SONG_TOKEN_PATTERN)), "token")
        .otherwise("none")
    )


def without_leading_zeros(track_id: Column | str) -> Column:
    """Strip leading zeros from an all-digit id of any length; leave other strings unchanged."""
    stripped = regexp_replace(track_id, r"\A0+(?=[0-9])", "")
    return coalesce(when(rlike(track_id, lit(r"\A[0-9]++\z")), stripped), track_id)


def is_audio_path(path: Column | str) -> Column:
    """Check whether a path ends with the audio suffix (case-sensitive)."""
    return endswith(path, lit(AUDIO_SUFFIX))


def track_id_from_path(path: Column | str) -> Column:
    """Return the file name without its last extension, preserving leading zeros."""
    return regexp_replace(substring_index(path, "/", -1), r"\.[^.]*+\z", "")


def parent_folder(path: Column | str) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def track_filename(track_id: Column | str, width: int = 6) -> Column:
    """Build a track's file name, zero-padding the id to `width` without truncating it."""
    return format_string(f"%0{max(width, 1)}d{AUDIO_SUFFIX}", track_id)


def new_document_id(serial: Column | str, after: str | None = None) -> Column:
    """Generate a time-ordered 24-digit hex id from the current epoch second and a 64-bit serial.

    The id sorts lexicographically above `after` despite clock skew, which may require a longer id.
    """
    prefix = f"{int(time.time()):08x}"
    if after and after >= prefix:
        can_increment = re.match("(?!f{8})[0-9a-f]{8}", after)
        prefix = f"{int(after[:8], 16) + 1:08x}" if can_increment else after
    return concat(lit(prefix), format_string("%016x", serial))


def in_sample(track_id: Column | str, fraction: float, seed: int) -> Column:
    """Check whether a track belongs to a deterministic hash-based sample.

    The hash depends only on the id string and the seed, so a larger fraction selects a superset.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample fraction lies between 0 and 1, not at {fraction}.")
    digest = md5(concat(lit(f"{seed}:"), track_id))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") < fraction * 2**32
