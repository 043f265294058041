"""Split long texts into overlapping chunks and broadcast tokenizer files to executors."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from typing import Generic, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2

from adrank.llm.frames import pack_passthrough_columns, join_aggregate, sanitize_text
from adrank.llm.tasks import map_rows
from adrank.sources.location import Location

Loaded = TypeVar("Loaded")

_tokenizer_cache: dict[tuple, object] = {}


class TokenizerFile(Generic[Loaded]):
    """A vocabulary file that is broadcast once and parsed once per worker process.

    A bare file name is resolved against the ``TOKENIZER_DIR`` directory set on the submitting
    machine. Anything else must be a path or URI that Spark can read.
    """

    def __init__(self, spark: SparkSession, path: str, parse: Callable[[str], Loaded]):
        if "/" not in path:
            if not (folder := os.environ.get("TOKENIZER_DIR")):
                raise ValueError(f"give the full path of {path}, or set TOKENIZER_DIR")
            path = f"{folder if '://' in folder else 'file://' + os.path.abspath(folder)}/{path}"
        content = Location(spark, path).read_text()
        self._content = spark.sparkContext.broadcast(content)
        self._digest = sha256(content.encode()).digest()
        self._parse = parse

    def load(self, *settings: object) -> Loaded:
        key = (self._parse, self._digest, settings)
        if key not in _tokenizer_cache:
            _tokenizer_cache.clear()
            _tokenizer_cache[key] = self._parse(self._content.value, *settings)
        return _tokenizer_cache[key]


def dispatch_by_length(
    docs: DataFrame,
    text_column: str,
    chunk_chars: int,
    output_column: str,
    transform_short: Callable[[Column], Column],
    transform_long: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace the text column with ``output_column``, computed inline unless the text needs chunking.

    ``transform_long`` maps ``key`` and ``text`` to ``key`` and ``output_column``. The key is a
    content hash, so duplicate long texts are processed once. Only long texts are shuffled.
    """
    texts = docs.select(
        pack_passthrough_columns(docs, text_column, output_column),
        sanitize_text(text_column).alias("text"),
    )
    is_long = (octet_length("text") > chunk_chars) & (F.length("text") > chunk_chars)
    short_results = texts.filter(~is_long).select(
        "row", transform_short(col("text")).alias(output_column)
    )
    long_texts = texts.filter(is_long).withColumn("key", sha2("text", 256))
    long_results = transform_long(long_texts.select("key", "text"))
    joined = join_aggregate(
        long_texts.select("key", "row"), long_results.hint("merge"), "key"
    )
    return short_results.unionByName(joined.select("row", output_column)).select(
        "row.*", output_column
    )


def split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into deduplicated, shuffled rows of ``key``, ``start``, ``total`` and ``chunk``.

    A chunk starts every ``chunk_chars`` code points and overlaps the next by ``overlap_chars``.
    ``total`` is the length of the full text.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    split_text = partial(
        _chunk_text, step=chunk_chars, length=chunk_chars + overlap_chars
    )
    schema = "key string, start long, total long, chunk string"
    return map_rows(texts.select("key", "text"), split_text, schema).distinct()


def _chunk_text(key: str, text: str, step: int, length: int) -> Iterator[tuple]:
    for start in range(0, len(text), step):
        yield key, start, len(text), text[start : start + length]
