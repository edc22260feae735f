"""BPE encoding and decoding, with a precomputed lexicon of frequent words to speed up encoding.

Words are counted across the corpus. Frequent words are tokenized once and compiled into a finite-state
transducer, which Spark distributes to every executor for tasks to memory-map. All other words fall
back to exact BPE merging, so the lexicon affects performance but never the token ids.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.batches import (
    TEXT_BYTES,
    Kernel,
    iter_chunk_slices,
    decode_texts,
    iter_decoded_chunks,
    map_batches,
    apply_text_kernel,
)
from clickframe.llm.transducer import Lexicon, compile_lexicon
from clickframe.llm.vocabulary import Vocabulary
from clickframe.llm.words import sizes_to_offsets
from clickframe.runtime import materialize, get_checkpoint_dir
from clickframe.sources.storage import StoragePath

LEXICON_WORDS = 200_000

_MAX_LEXICON_WORD_LENGTH = 64
_MAX_BUFFERED_WORDS = 250_000
_ID = np.dtype("<u4")

# Match up to 256K characters, then extend to the next space or newline to avoid splitting a word.
_TEXT_CHUNK_PATTERN = re.compile(r"(?s).{1,262144}[^ \n]*")


@dataclass(frozen=True)
class Encoder:
    """BPE encoder backed by a broadcast vocabulary and a compiled lexicon distributed through `SparkFiles`."""

    vocabulary: Broadcast
    lexicon_file: str

    @classmethod
    def fit(
        cls, docs: DataFrame, tokenizer_file: str, lexicon_words: int = LEXICON_WORDS
    ) -> Encoder:
        """Build an encoder with a lexicon of the `lexicon_words` most frequent words, excluding those seen once."""
        spark = docs.sparkSession
        vocabulary = spark.sparkContext.broadcast(vars(Vocabulary.load(tokenizer_file)))

        def build_lexicon(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            merge = Vocabulary(**vocabulary.value).merge
            entries = (
                (word, merge(word))
                for batch in batches
                for word in batch["word"].to_pylist()
            )
            yield pa.record_batch({"lexicon": [compile_lexicon(entries)]})

        top_words = _get_top_words(
            _count_words(docs, vocabulary).where("n > 1"), lexicon_words
        )
        lexicons = (
            top_words.select("word")
            .coalesce(1)
            .mapInArrow(build_lexicon, "lexicon binary")
            .collect()
        )
        file_name = f"lexicon-{uuid.uuid4().hex}.fst"
        lexicon_path = StoragePath(spark, f"{get_checkpoint_dir(spark)}/{file_name}")
        lexicon_path.write_bytes(
            lexicons[0].lexicon if lexicons else compile_lexicon([])
        )
        spark.sparkContext.addFile(lexicon_path.uri())
        return cls(vocabulary, file_name)

    def encode(self, docs: DataFrame, *, round_trip: bool = False) -> DataFrame:
        """Tokenize documents into `doc_id`, `n_tokens` and `ids`, packed as little-endian uint32 values.

        The ids match the tokenizers library's output without added special tokens. Null or blank text
        yields no ids. With `round_trip`, a `decoded` column holds the result of decoding the ids.
        """
        make_codec = partial(_Codec, self.vocabulary, self.lexicon_file)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = make_codec()
            for batch in batches:
                for chunk in iter_chunk_slices(batch["text"]):
                    ids = codec.encode(decode_texts(batch["text"][chunk]))
                    columns = {
                        "doc_id": batch["doc_id"][chunk],
                        "ids": pa.array(ids, pa.binary()),
                    }
                    yield pa.record_batch(
                        columns | ({"decoded": codec.decode(ids)} if round_trip else {})
                    )

        texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS text")
        encoded = map_batches(
            texts,
            encode_batches,
            "doc_id long, ids binary" + ", decoded string" * round_trip,
        )
        return encoded.selectExpr(
            "doc_id", f"length(ids) DIV {_ID.itemsize} AS n_tokens", "* EXCEPT (doc_id)"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return `doc_id` and `decoded`, the tokens for `ids` joined by spaces as in the tokenizers library.

        Null `ids` are treated as empty, and out-of-vocabulary ids are skipped.
        """
        make_codec = partial(_Codec, self.vocabulary, self.lexicon_file)

        def make_decoder() -> Kernel:
            codec = make_codec()
            return lambda packed_ids: codec.decode(packed_ids.to_pylist())

        return encoded.select(
            "doc_id",
            apply_text_kernel(make_decoder, "string", "coalesce(ids, X'')").alias(
                "decoded"
            ),
        )


class _Codec:
    """Per-task codec that encodes and decodes chunks of texts."""

    def __init__(self, vocabulary: Broadcast, lexicon_file: str):
        self._vocabulary = Vocabulary(**vocabulary.value)
        self._lexicon = Lexicon(SparkFiles.get(lexicon_file))
        self._merge = lru_cache(_MAX_BUFFERED_WORDS)(self._vocabulary.merge)
        self._tokens = pa.array(self._vocabulary.tokens)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Encode texts as packed token ids. A single text may be oversized, so it is encoded incrementally."""
        if len(texts) == 1:
            return [
                b"".join(
                    self._encode([match[0]])[0]
                    for match in _TEXT_CHUNK_PATTERN.finditer(texts[0])
                )
            ]
        return self._encode(texts)

    def decode(self, packed_ids: Sequence[bytes]) -> pa.Array:
        ids = np.frombuffer(b"".join(packed_ids), _ID)
        oov_indices = np.flatnonzero(ids >= len(self._tokens))
        offsets = sizes_to_offsets(
            [len(id_bytes) // _ID.itemsize for id_bytes in packed_ids]
        )
        offsets = (offsets - np.searchsorted(oov_indices, offsets)).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(np.delete(ids, oov_indices))
            ),
            " ",
        )

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        words_by_text = [self._vocabulary.words(text) for text in texts]
        dict_encoded = pa.array(
            list(chain.from_iterable(words_by_text)), pa.binary()
        ).dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        lexicon_ids = self._lexicon.look_up(unique_words)
        miss_indices = np.flatnonzero(lexicon_ids.is_null())
        fallback_ids = pa.array(
            [self._merge(word.decode()) for word in unique_words[miss_indices]],
            lexicon_ids.type,
        )
        entry_indices = np.arange(len(unique_words))
        entry_indices[miss_indices] = len(unique_words) + np.arange(len(miss_indices))
        ids_by_word = pa.concat_arrays([lexicon_ids, fallback_ids]).take(
            entry_indices[dict_encoded.indices.to_numpy()]
        )
        ids = ids_by_word.values.to_numpy().astype(_ID, copy=False)
        text_offsets = ids_by_word.offsets.to_numpy()[
            sizes_to_offsets([len(words) for words in words_by_text])
        ]
        return [ids[start:end].tobytes() for start, end in pairwise(text_offsets)]


def _count_words(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return each `word` and its count `n`. Tasks pre-aggregate locally and flush when their buffer is full."""

    def to_record_batch(counts: Counter) -> pa.RecordBatch:
        words = pa.array(list(counts), pa.string())
        frequencies = pa.array(list(counts.values()), pa.int64())
        return pa.record_batch({"word": words, "n": frequencies})

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split_words = Vocabulary(**vocabulary.value).words
        counts = Counter()
        for text in chain.from_iterable(iter_decoded_chunks(batches)):
            for match in _TEXT_CHUNK_PATTERN.finditer(text):
                counts.update(split_words(match[0]))
                if len(counts) > _MAX_BUFFERED_WORDS:
                    yield to_record_batch(counts)
                    counts.clear()
        yield to_record_batch(counts)

    partial_counts = map_batches(
        docs.selectExpr(TEXT_BYTES), count_partition_words, "word string, n long"
    )
    return (
        partial_counts.where(F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _get_top_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most frequent words, using a cutoff from the count histogram to keep the sort small."""
    counts = materialize(counts)
    min_count = 0
    total_words = 0
    for min_count, n_words in (
        counts.groupBy("n").count().orderBy(F.desc("n")).take(limit)
    ):
        if (total_words := total_words + n_words) >= limit:
            break
    return (
        counts.where(F.col("n") >= min_count).orderBy(F.desc("n"), "word").limit(limit)
    )
