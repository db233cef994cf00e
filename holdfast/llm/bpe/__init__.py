"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Spark counts word frequencies in the corpus. Frequent words and their token IDs are compiled into a
minimal transducer, which executors memory-map. All other words fall back to exact BPE merging, so
the lexicon affects encoding performance but never the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm import runtime
from holdfast.llm.bpe.transducer import Transducer, compile_lexicon
from holdfast.llm.bpe.vocabulary import Vocabulary
from holdfast.llm.bpe.words import split_words
from holdfast.llm.ragged import Ragged
from holdfast.llm.texts import Texts
from holdfast.sources.scratch import checkpoint

LEXICON_SIZE = 100_000
MAX_LEXICON_WORD_LENGTH = 64
MIN_WORD_FREQUENCY = 3
# Each distinct word is encoded once per chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class Codec:
    """BPE codec holding a broadcast vocabulary and the name of an optional lexicon file."""

    vocabulary: Broadcast
    lexicon_file: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, tokenizer_file: str | Path) -> "Codec":
        """Load and broadcast a `tokenizer.json`. The file only needs to exist on the driver."""
        runtime.prepare(spark)
        return cls(spark.sparkContext.broadcast(Vocabulary(tokenizer_file)))

    def with_lexicon(self, docs: DataFrame, size: int = LEXICON_SIZE) -> "Codec":
        """Return a copy with a lexicon of up to `size` of the most frequent words in `docs`."""
        words = get_frequent_words(docs, self, size).toArrow()["word"].combine_chunks()
        ids = (
            self.vocabulary.value.merge(words).to_lists().to_pylist()
            if len(words)
            else []
        )
        content = compile_lexicon(dict(zip(words.to_pylist(), ids)))
        return replace(
            self,
            lexicon_file=runtime.distribute_file(docs.sparkSession, "lexicon", content),
        )

    def ids_of(self, texts: Texts) -> Ragged:
        """Return the token IDs for each text in a batch."""
        words, text_offsets = split_words(texts, self.vocabulary.value.specials)
        if not len(words):
            return Ragged(np.empty(0, np.int32), text_offsets)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of_words(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return Ragged(ids.values, ids.offsets[text_offsets])

    def _ids_of_words(self, words: pa.Array) -> Ragged:
        merge = self.vocabulary.value.merge
        if self.lexicon_file is None:
            return merge(words)
        found, ids = Transducer(SparkFiles.get(self.lexicon_file)).look_up(words)
        row_indices = (
            np.where(found, found.cumsum(), found.sum() + (~found).cumsum()) - 1
        )
        return ids.followed_by(merge(words.filter(~found))).take(row_indices)


def get_frequent_words(
    docs: DataFrame, codec: Codec, size: int = LEXICON_SIZE
) -> DataFrame:
    """Return up to `size` top words with counts in `uses`, excluding ties that span the cutoff."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special_tokens = codec.vocabulary.value.specials
        for batch in batches:
            chunks = runtime.iter_text_chunks(batch.columns, runtime.CHUNK_BYTES)
            words = [split_words(texts, special_tokens)[0] for (texts,) in chunks]
            counts = pc.value_counts(pa.chunked_array(words, pa.binary()))
            yield pa.record_batch(counts.flatten(), names=["word", "uses"])

    counts = checkpoint(
        docs.select(runtime.sanitise_text("text"))
        .mapInArrow(count_words, "word binary, uses long")
        .filter(F.length("word") <= MAX_LEXICON_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") >= MIN_WORD_FREQUENCY)
    )
    # The unpartitioned window has one row per distinct count: at most sqrt(2 * total words).
    cumulative_words = F.sum(F.count("*")).over(Window.orderBy(F.desc("uses")))
    cumulative_df = counts.groupBy("uses").agg(cumulative_words.alias("words"))
    cutoff = cumulative_df.filter(F.col("words") <= size).agg(F.min("uses")).scalar()
    return counts.filter(F.col("uses") >= cutoff)


def pack_token_ids(ids: Ragged) -> pa.Array:
    """Pack each row's token IDs into one binary value of little-endian uint32 integers."""
    return Ragged(ids.values.astype("<u4"), ids.offsets).to_binary()


def map_token_batches(
    docs: DataFrame, codec: Codec, func: Callable[[Ragged], pa.Array], return_type: str
) -> Column:
    """Return a column computed by applying `func` to the token IDs of each text batch."""
    return runtime.map_text_batches(
        docs.sparkSession,
        lambda texts: func(codec.ids_of(texts)),
        return_type,
        "text",
        portion_bytes=_CHUNK_BYTES,
    )


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add an `ids` column with the full text's token IDs. Null or empty text gives an empty array.

    Special tokens in the text are recognized, but none are inserted. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output.
    """
    return docs.withColumn(
        "ids", map_token_batches(docs, codec, Ragged.to_lists, "array<int>")
    )


def decode(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`, including special tokens.

    Null and unknown IDs are skipped, a null array decodes to an empty string, and invalid UTF-8
    is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return codec.vocabulary.value.decode(Ragged.from_lists(ids))

    return encoded_df.withColumn(
        "decoded", decode_ids(F.coalesce(F.array_compact("ids"), F.array()))
    )


def encode_and_decode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add `packed_ids` and the round-tripped `decoded` text in a single pass."""

    def pack_and_decode(ids: Ragged) -> pa.Array:
        columns = [pack_token_ids(ids), codec.vocabulary.value.decode(ids)]
        return pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    result_struct = map_token_batches(
        docs, codec, pack_and_decode, "packed_ids binary, decoded string"
    )
    return runtime.with_struct_fields(docs, result_struct)
