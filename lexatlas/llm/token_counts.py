"""Token counts through a digest cache.

A stored table maps (tokenizer digest, content digest) to the number of tokens
of that content.  Documents join it by digest; only the distinct contents that
it lacks are encoded, and their counts are appended, so a text is encoded once
per tokenizer version however often it occurs and however often the job runs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexatlas.session import path_exists

#: Counts are remembered for so many words, none longer than MEMO_LENGTH: bounded memory in any script.
MEMO_WORDS = 200_000
MEMO_LENGTH = 40
_CACHE = "tokenizer string, digest binary, n_tokens long"


def _sentencepiece_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    """Counts as the library encodes whole texts.

    When no piece has a space mark after another character, no merge crosses
    the border before a space.  The count of a text whose words are one space
    apart is then the sum over its words, and repeated words are encoded once.
    Other texts, and all texts of other models, are encoded whole.
    """
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    splits = not any("▁" in p.lstrip("▁") for p in pieces)
    splits = splits and processor.normalize("a  b ") == "▁a▁▁b▁"
    if not splits:
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    known: dict[str, int] = {}

    def count(text: str) -> int:
        if "  " in text or "▁" in text or text[0] == " " or text[-1] == " ":
            return len(processor.encode(text))
        return sum(map(size, text.split(" ")))

    def size(word: str) -> int:
        if len(word) > MEMO_LENGTH:
            return len(processor.encode(word))
        n = known.get(word)
        if n is None:
            if len(known) >= MEMO_WORDS:
                known.clear()
            n = known[word] = len(processor.encode(word))
        return n

    return lambda texts: [count(t) if t else 0 for t in texts]


def _json_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def token_counter(name: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """Token counts of texts under a ``.model`` (sentencepiece) or ``.json`` (tokenizers) file."""
    if name.endswith(".model"):
        return _sentencepiece_counter(model)
    if name.endswith(".json"):
        return _json_counter(model)
    raise ValueError(f"{name}: expected a .model or .json tokenizer file")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text, without begin, end or added special tokens.

    ``cache_dir`` is a folder that all executors reach; it is created on first
    use.  Returns one row per document row: the id, ``n_bytes`` (UTF-8) and
    ``n_tokens``.  A null text counts as empty, with 0 bytes and 0 tokens;
    other columns are ignored.  Repeated cache rows, as two runs at once may
    append, do no harm.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    name = os.path.basename(tokenizer_path)
    version = hashlib.sha256(name.rpartition(".")[2].encode() + b"\0" + model).hexdigest()
    content = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(name, model)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([version] * part.num_rows), part.column(0),
                     pa.array(count(part.column(1).to_pylist()), pa.int64())],
                    ["tokenizer", "digest", "n_tokens"])

    def stored() -> DataFrame:
        return (spark.read.schema(_CACHE).parquet(cache_dir).filter(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    contents = docs.select(digest.alias("digest"), content.alias("content")).dropDuplicates(["digest"])
    if path_exists(spark, cache_dir):
        contents = contents.join(stored(), "digest", "left_anti")
    contents.mapInArrow(encode, _CACHE).write.mode("append").parquet(cache_dir)
    return (docs.select(F.col(id_col), F.octet_length(content).cast("long").alias("n_bytes"),
                        digest.alias("digest"))
            .join(stored(), "digest", "left").drop("digest"))
