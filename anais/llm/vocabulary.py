"""Reading a byte-pair vocabulary file in the ``tokenizers`` JSON format.

The Spark driver reads the file once and broadcasts its bytes (one or two
megabytes, whatever the data size); each Python worker parses them once.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import SparkSession


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in plain}
    for k, b in enumerate(b for b in range(256) if b not in letters):
        letters[b] = chr(256 + k)
    return letters


@dataclass(frozen=True)
class Vocabulary:
    """ids by token string, merges as id triples (left, right, merged) by rank, and special strings."""

    ids: dict[str, int]
    merges: list[tuple[int, int, int]]
    specials: dict[str, int]
    word_end: str


def parse_vocabulary(content: bytes) -> Vocabulary:
    """The parts of a vocabulary file that encoding needs."""
    spec = json.loads(content)
    model, end = spec["model"], spec["model"].get("end_of_word_suffix") or ""
    ids, merges = model["vocab"], []
    for pair in model["merges"]:
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges.append((ids[left], ids[right], ids[left + right]))
    specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    return Vocabulary(ids, merges, specials, end)


def share_vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Broadcast the bytes of vocabulary file ``name`` from ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())
