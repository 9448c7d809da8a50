import os
import random
import string
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE, WordLevel

from tests.llm.support import DOCUMENT_SCHEMA, with_conflicting_columns, random_words
from tests.support.compare import assert_rows_equal
from tonegrove.llm import token_counts
from tonegrove.llm.queries import VOCABULARY_FILE, read_table, token_lengths
from tonegrove.llm.token_counts import count_tokens

# Synthetic text fragments that exercise edge cases at chunk boundaries.
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r\n",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
]
TEXT_FRAGMENTS += [
    "a",
    "The",
    "'s",
    "'",
    "12",
    "!",
    "é",
    "\u0301",
    "漢字。",
    "😀",
    "\x00",
    "▁",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name, texts):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return map(
            len, SentencePieceProcessor(model_file=vocabulary(name)).encode(texts)
        )
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return (len(tokenizer.encode(text, add_special_tokens=False)) for text in texts)


def test_query_matches_reference_tokenizer(spark, sample_dir):
    ids, texts = zip(
        *read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    counts = reference_token_counts(VOCABULARY_FILE, texts)
    expected = [
        (i, len(text.encode()), n, n > 512) for i, text, n in zip(ids, texts, counts)
    ]
    assert_rows_equal(token_lengths(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "name", [VOCABULARY_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunking_preserves_token_counts(spark, name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(2000)
    ]
    texts += [None, "", " ".join(random_words(rng, 5000)), "x" * 5000, texts[0]]
    documents = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(
        2
    )
    result = count_tokens(documents, vocabulary(name), batch_bytes=61)
    assert_rows_equal(
        result.select("doc_id", "n_tokens"),
        enumerate(reference_token_counts(name, texts)),
    )


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(None, None), (1, "é"), (1, "é"), (2, " ")]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "n_tokens"
    )
    result = count_tokens(documents, vocabulary(VOCABULARY_FILE)).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    assert_rows_equal(result, [(None, 0, 0), (1, 2, 1), (1, 2, 1), (2, 1, 1)])
    assert count_tokens(documents.limit(0), vocabulary(VOCABULARY_FILE)).isEmpty()


def load_and_note_the_process(log_file):
    with open(log_file, "a") as log:
        print(os.getpid(), file=log)
    return token_counts._Encoder(lambda texts: list(map(len, texts)), b"", "")


def test_loads_vocabulary_once_per_worker(spark, tmp_path, monkeypatch):
    # The stub vocabulary contains only the path of the file that logs each load.
    vocab_path = tmp_path / "made_up.json"
    log_path = tmp_path / "loads"
    vocab_path.write_text(str(log_path))
    monkeypatch.setattr(token_counts, "_load_tokenizers", load_and_note_the_process)
    documents = spark.range(100, numPartitions=100).selectExpr("string(id) AS text")
    assert (
        sum(row.n_tokens for row in count_tokens(documents, str(vocab_path)).collect())
        == 190
    )
    pids = log_path.read_text().split()
    assert len(pids) == len(set(pids))


def test_loads_vocabulary_once_per_worker_with_per_task_loaders(
    spark, tmp_path, monkeypatch
):
    # A synthetic vocabulary that no worker has cached; it encodes any text as one unknown token.
    vocab_path = str(tmp_path / "made_up.json")
    log_path = tmp_path / "loads"
    Tokenizer(WordLevel({vocab_path: 0}, unk_token=vocab_path)).save(vocab_path)

    def from_buffer(content):
        with log_path.open("a") as log:
            print(os.getpid(), file=log)
        return Tokenizer.from_buffer(content)

    monkeypatch.setattr(
        token_counts, "Tokenizer", SimpleNamespace(from_buffer=from_buffer)
    )
    documents = spark.range(100, numPartitions=100).selectExpr("string(id) AS text")
    assert (
        sum(row.n_tokens for row in count_tokens(documents, vocab_path).collect())
        == 100
    )
    pids = log_path.read_text().split()
    assert len(pids) == len(set(pids))


def get_rss_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
        "SC_PAGE_SIZE"
    )


def test_reloading_vocabulary_does_not_leak_memory():
    # Use a synthetic single-letter vocabulary and random input words.
    model = BPE({letter: n for n, letter in enumerate(string.ascii_lowercase)}, [])
    content = Tokenizer(model).to_str().encode()
    words = random_words(random.Random(0), 10_000)
    rss_samples = []
    for _ in range(50):
        assert token_counts._load_tokenizers(content).lengths(words) == list(
            map(len, words)
        )
        rss_samples.append(get_rss_bytes())
    assert rss_samples[-1] - rss_samples[9] < 40 << 20


ISOLATED_WORKER_SCRIPT = """
import pickle, sys, pyarrow
sys.modules["tonegrove"] = None
task = pickle.load(sys.stdin.buffer)
print(*next(task([pyarrow.array(["a b", None])])))
"""


def test_udf_runs_without_package_installed(spark, monkeypatch):
    udfs = []
    monkeypatch.setattr(
        F, "arrow_udf", lambda _: lambda func: udfs.append(func) or length
    )
    count_tokens(
        spark.createDataFrame([], DOCUMENT_SCHEMA), vocabulary(VOCABULARY_FILE)
    )
    worker_cmd = [sys.executable, "-c", ISOLATED_WORKER_SCRIPT]
    assert (
        subprocess.check_output(worker_cmd, input=cloudpickle.dumps(*udfs)) == b"2 0\n"
    )
