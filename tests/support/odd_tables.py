"""Small edge-case tables, often skewed so that one key or vector accounts for a third of the rows.

All data is synthetic, including the users, their passwords and the corrupted content.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np

from tests.support.tables import TABLE_SCHEMAS, make_riff_chunk, make_wav

START = datetime(2024, 3, 10)
NAN, INF = float("nan"), float("inf")
SHARED_EMAIL = "lobby@venue.example"
MEMBER_EMAILS = [f"member{number}@post.example" for number in range(24)]
NEW_USER_EMAILS = [f"new{number}@post.example" for number in range(8)]
EDGE_CASE_EMAILS = [
    None,
    "",
    " ",
    MEMBER_EMAILS[0].upper(),
    f"{MEMBER_EMAILS[1]} ",
    "nobody@post.example",
]
EDGE_CASE_TEXTS = [
    'a, "b"',
    " padded ",
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    '"',
    "#x",
    "é🎵",
]

EDGE_CASE_SONGS = [
    *(
        None,
        "",
        " ",
        "Song",
        "Song 3.0",
        "Song 3.mp3",
        "Song5",
        "7",
        "Song #4",
        "Song ٣",
    ),
    *(
        "Song 007 live",
        "x +7",
        "Song -7",
        "  Song   8 ",
        "Song\t9",
        "Song\xa010",
        "曲\u300011",
    ),
    *("Song\u200b12", "Song\x8513", "Song 14\n", "\nSong 15", "Song +-1", "Song 0"),
    *(
        "2.mp3",
        "000002.mp3\n",
        "000002.MP3",
        "000002.mp3 ",
        "-2.mp3",
        "000002xmp3",
        "3.mp3 4",
    ),
    *(
        f"Song {'9' * 18}",
        f"Song {'9' * 19}",
        f"{'0' * 19}.mp3",
        "Song 5 " + "long " * 3000,
    ),
]

EDGE_CASE_VECTOR_TEXTS = [
    *(
        '"[[1, nan]]"',
        '"[-NaN,+Inf, -INFINITY]"',
        '"[ 1. , .5,+2E+3]"',
        "[7]",
        "8",
        "]9[",
    ),
    *('"[1e39, 1e-50, 0.1]"', '"[' + ", ".join(["0.25"] * 20_000) + ']"'),
    *(
        "",
        "[]",
        '""',
        "[1 2]",
        '"[1, None]"',
        '"[1,, 2]"',
        '"[1, 2,]"',
        "[1f]",
        "[0x1p3]",
        "[1_0]",
    ),
    *(
        '" [1]"',
        '"[1,\t2]"',
        '"[1], [2]"',
        "[.]",
        "[1e]",
        "[infinit]",
        '"[1, 2',
        "[1, 2, 3]",
    ),
]


def _saved_model() -> list[tuple]:
    centers = np.random.default_rng(1).uniform(0.3, 0.7, (10, 10))
    centers[7], centers[9] = centers[2], 50.0
    return [("serving", [-3.0] * 10, [3.0] * 10, centers.tolist())]


def _audio_files(rng: np.random.Generator) -> list[tuple]:
    def make_signal(n: int, channels: int = 1) -> np.ndarray:
        tone = np.sin(np.arange(n) * rng.uniform(0.02, 1.5))[:, None] * rng.uniform(
            0.05, 0.6
        )
        return tone + rng.normal(0, rng.uniform(0.002, 0.1), (n, channels))

    base_wav = make_wav(make_signal(3000))
    left_channel = make_signal(2000)
    rates = [8000, 11025, 22050, 44100, 48000]
    files = {
        f"corpus/{n % 3}/{n:06d}.mp3": make_wav(
            make_signal(900 + 131 * n), rates[n % 5]
        )
        for n in range(30)
    }
    files |= {f"copies/{n}/000002.mp3": base_wav for n in range(18)}
    files |= {
        "31.mp3": make_wav(
            make_signal(2501, 2), 44100, before=make_riff_chunk(b"LIST", b"odd")
        ),
        "a/b.c.mp3": make_wav(make_signal(2048, 3), after=b"LIST\xff\xff\x00\x00cut"),
        "a/_32.mp3": make_wav(make_signal(512)),
        "a/._33.mp3": make_wav([0.5]),
        "a/.mp3": make_wav([0.5, -0.5], 8000),
        "a/～, take 2.mp3": make_wav(np.zeros(1500)),
        "a/🎵 100%.mp3": make_wav(np.hstack([left_channel, -left_channel]), 16000),
        "long/000034.mp3": make_wav(make_signal(31 * 1000), 1000),
        "bad/unreadable.mp3": None,
        "bad/empty.mp3": b"",
        "bad/000002.mp3": b"<html>not audio</html>",
        "bad/cut.mp3": base_wav[:-1],
        "bad/header.mp3": base_wav[:30],
        "bad/codec.mp3": make_wav(make_signal(100), tag=85),
        "bad/bits.mp3": make_wav(make_signal(100), bits=8),
        "bad/rate.mp3": make_wav(make_signal(100), rate=0),
        "bad/no_samples.mp3": make_wav([]),
        "other/1.MP3": base_wav,
        "other/1.mp3.tmp": base_wav,
        "other/1.mp3/notes.txt": b"text",
        "other": b"a file that is also a folder",
    }
    return [
        (path, START, len(content or b""), content) for path, content in files.items()
    ]


def _invalid_vectors(n_dims: int) -> list:
    prefix = [0.5] * (n_dims - 1)
    return [
        None,
        [],
        prefix,
        [*prefix, 1, 1],
        *([*prefix, invalid] for invalid in (None, NAN, INF, -INF)),
    ]


def _raw_features(rng: np.random.Generator) -> list[tuple]:
    vectors = rng.normal(size=(2003, 15)) @ rng.normal(size=(15, 15))
    vectors[:, 4], vectors[:, 13] = 0.1, vectors[:, 13] + 1e4
    vectors[:2000:3] = vectors[0]
    all_vectors = vectors.tolist()
    all_vectors[500:500] = _invalid_vectors(15)
    return [
        (7 * n - 100, f"{n % 1500:06d}", vector) for n, vector in enumerate(all_vectors)
    ]


def _feature_docs(rng: np.random.Generator) -> list[tuple]:
    vectors = rng.normal(0, 1.2, (240, 10))
    vectors[::3] = vectors[0]
    docs = [("000005", vector) for vector in _invalid_vectors(10)]
    docs += [("900", vector) for vector in _invalid_vectors(10)]
    docs += [(f"{n:06d}", vector) for n, vector in enumerate(vectors.tolist())]
    edge_case_ids = [
        None,
        "",
        "+4",
        "4.0",
        "4\n",
        "٤",
        "9" * 18,
        "9" * 19,
        "1234567",
        *EDGE_CASE_TEXTS,
    ]
    docs += [
        (track_id, rng.normal(size=10).tolist())
        for track_id in [*edge_case_ids, *["2", "002"] * 60]
    ]
    docs += [("x", [5e-324, -0.0, 1.7976931348623157e308, 2e23, 1e-7])]
    return [(f"{n:024x}", *doc) for n, doc in enumerate(docs)]


def _feature_csv_lines(rng: np.random.Generator) -> list[tuple]:
    def random_vector() -> str:
        return f'"{rng.normal(0, 2, 10).tolist()}"'

    ids = [
        "000002",
        "2",
        '"3"',
        "777",
        "",
        '""',
        " 4",
        '"a, b"',
        'a"b',
        "9" * 19,
        *["6"] * 20,
    ]
    records = [f"{track_id},{random_vector()}" for track_id in ids] + [
        f"8,{text}" for text in EDGE_CASE_VECTOR_TEXTS
    ]
    header = "_id,track_id,audio features"
    export = [header, "", " ", ",,", f"a1,9,{random_vector()},extra"]
    export += [*(f"a1,{record}" for record in records), header]
    batch = [
        "",
        "9",
        f"10,{random_vector()},a1",
        f"11,{random_vector()},",
        f"12,{random_vector()},a1,x",
        *records,
    ]
    files = {"export/a.csv": export, "batch/a.csv": batch, "exported/a.csv": export}
    lines = [(name, line) for name, content in files.items() for line in content]
    return [(3 * n, *line) for n, line in enumerate(lines)]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build all input tables, with rows in random order and some log rows duplicated."""
    np_rng = np.random.default_rng(0)
    py_rng = random.Random(0)

    def random_song() -> str | None:
        track_id = py_rng.choice([3, py_rng.randrange(40), py_rng.randrange(260)])
        return py_rng.choice(
            [f"Song {track_id}", f"{track_id:06d}.mp3"] * 3
            + [py_rng.choice(EDGE_CASE_SONGS)]
        )

    def random_email() -> str | None:
        return (
            SHARED_EMAIL
            if py_rng.random() < 1 / 3
            else py_rng.choice(MEMBER_EMAILS + NEW_USER_EMAILS + EDGE_CASE_EMAILS)
        )

    def random_genres() -> list:
        choices = ["Rock", "Pop", "Jazz", "Classical", "rock", "*", None]
        return py_rng.choices(choices, k=py_rng.randrange(5))

    def random_timestamp(days: float = 45) -> datetime:
        return START + timedelta(days=py_rng.uniform(0, days))

    def encode_or_corrupt(text: str | None) -> bytes | None:
        invalid_utf8 = [
            b"\xff",
            b"\xc0\xaf",
            b"\xed\xa0\x80",
            b"ok\xe2\x82",
            b"\xf4\x90\x80\x80",
        ]
        return (
            py_rng.choice(invalid_utf8)
            if py_rng.random() < 0.05
            else text and text.encode()
        )

    listeners = [
        (
            email,
            name,
            "1/2/03",
            [random_song() for _ in range(py_rng.randrange(12))],
            random_genres(),
            None,
        )
        for email, name in zip(MEMBER_EMAILS[3:], EDGE_CASE_TEXTS * 3)
    ]
    listeners += [
        (MEMBER_EMAILS[0], None, None, None, None, None),
        (MEMBER_EMAILS[1], "", "", [], [], []),
        (
            MEMBER_EMAILS[2],
            "Odd",
            "2001-02-03",
            [*EDGE_CASE_SONGS, None],
            ["Rock", "Rock"],
            ["1.mp3", None],
        ),
        ("", "No address", "?", ["Song 3"], ["Pop"], None),
        ("idle@post.example", "Idle", "?", ["Song 4", None], ["Jazz"], ["000001.mp3"]),
        (
            "all@post.example",
            "Owns most",
            "?",
            [f"Song {n}" for n in range(236)],
            [],
            None,
        ),
        (
            SHARED_EMAIL,
            "Lobby",
            "?",
            [random_song() for _ in range(150)],
            ["Jazz"],
            None,
        ),
    ]
    duplicate_emails = [MEMBER_EMAILS[0], MEMBER_EMAILS[1], *[SHARED_EMAIL] * 15]
    listeners += [
        (email, "Later copy", "!", ["Song 1"], ["Pop"], ["x"])
        for email in duplicate_emails
    ]

    seqs = iter(py_rng.sample(range(-1000, 10**12), 3000))
    emails = [
        "a@b.c@d",
        "a b@c.d",
        "@a@b.c",
        "a@b.",
        "a@b",
        "a\n@b\n.c",
        "a@.c",
        *EDGE_CASE_EMAILS,
    ]
    passwords = [
        None,
        "",
        "1234567",
        "🎵" * 7,
        "🎵" * 8,
        " " * 8,
        *["made-up-secret"] * 5,
    ]
    names = [None, "", *EDGE_CASE_TEXTS]
    signup_emails = (
        emails * 3 + NEW_USER_EMAILS * 4 + MEMBER_EMAILS[:3] + NEW_USER_EMAILS[:1] * 40
    )
    requested_ids = [
        "3",
        "000003",
        "+3",
        " 4 ",
        "-4",
        "\t4",
        "4.0",
        "",
        "x",
        "9" * 18,
        "9" * 19,
        "999",
    ]
    requested_ids += [str(n) for n in range(40)] + ["6"] * 25
    logs = {
        "signups": [
            (
                next(seqs),
                random_timestamp(),
                py_rng.choice(names),
                email,
                "?",
                py_rng.choice(passwords),
            )
            for email in signup_emails
        ],
        "genre_changes": [
            (next(seqs), random_timestamp(), random_email(), random_genres())
            for _ in range(120)
        ],
        "library_actions": [
            (
                next(seqs),
                random_timestamp(),
                random_email(),
                py_rng.choice(["play"] * 5 + ["add", "skip"]),
                random_song(),
            )
            for _ in range(1500)
        ],
        "track_requests": [
            (n, random_timestamp(), track_id)
            for n, track_id in enumerate(requested_ids)
        ],
        "play_messages": [
            (
                n // 3,
                n % 3,
                random_timestamp(0.25),
                encode_or_corrupt(random_email()),
                encode_or_corrupt(random_song()),
            )
            for n in range(600)
        ],
    }
    embeddings = [
        *np_rng.normal(size=(60, 64)).tolist(),
        *[[0.25] * 64] * 30,
        *_invalid_vectors(64),
    ]
    tables = {
        "audio_files": _audio_files(np_rng),
        "raw_features": _raw_features(np_rng),
        "feature_docs": _feature_docs(np_rng),
        "feature_csv_lines": _feature_csv_lines(np_rng),
        "embeddings": [(n - 5, vector) for n, vector in enumerate(embeddings)],
        "saved_model": _saved_model(),
        "listeners": [(f"{n:024x}", *listener) for n, listener in enumerate(listeners)],
        **{
            name: rows + py_rng.sample(rows, len(rows) // 5)
            for name, rows in logs.items()
        },
    }
    return {name: py_rng.sample(rows, len(rows)) for name, rows in tables.items()}


def empty_tables() -> dict[str, list[tuple]]:
    return {**{name: [] for name in TABLE_SCHEMAS}, "saved_model": _saved_model()}


def single_row_tables() -> dict[str, list[tuple]]:
    content = make_wav(np.sin(np.arange(3000)) / 2)
    vector = [0.1 * n for n in range(10)]
    return {
        "audio_files": [("000002.mp3", START, len(content), content)],
        "raw_features": [(1, "000002", [0.1 * n for n in range(15)])],
        "feature_docs": [("a", "000002", vector)],
        "feature_csv_lines": [(1, "batch/a.csv", f'3,"{vector}"')],
        "embeddings": [(1, [0.5] * 64)],
        "saved_model": _saved_model(),
        "listeners": [("a", SHARED_EMAIL, "Lobby", "?", ["Song 2"], ["Pop"], None)],
        "signups": [(1, START, "New", NEW_USER_EMAILS[0], "?", "made-up-secret")],
        "genre_changes": [(2, START, SHARED_EMAIL, [])],
        "library_actions": [(3, START, SHARED_EMAIL, "play", "000002.mp3")],
        "track_requests": [(1, START, "2")],
        "play_messages": [(1, 0, START, SHARED_EMAIL.encode(), b"Song 2")],
    }
