"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), implemented entirely in Spark SQL.

Standard MinHash treats a text as a set of k-mers, so it cannot detect reordering or repetition. Order MinHash tags each
k-mer with its occurrence index. Each fingerprint component selects the few tagged k-mers with the smallest values under
its hash function, sorts them by text position, and hashes the resulting tuple. Two texts match on a component only if
they contain those k-mers in the same order, so the match rate decreases as edit distance increases.

All hash functions are rotations of one base hash: each component starts from its own offset on the hash ring. The
k-mers therefore only need to be sorted once for all components.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from reelrank.functions.constants import array_literal
from reelrank.llm.corpus import text_or_empty
from reelrank.llm.expressions import (
    count_below,
    hash_of,
    evaluate_once,
    unpack_position,
    pack_hash_and_position,
    split_into_words,
)

_DIGITS = 8
# Longer tokens are rarely single words. They are usually text in a script without spaces, URLs or minified data.
_MAX_WORD_CHARS = 24
_PIECE_CHARS = 5


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash over k-mers of ``k`` consecutive words, or ``k`` characters if ``by_character`` is set.

    Words longer than 24 characters are split into overlapping character 5-grams, so an edit changes only a few k-mers
    even in text without spaces.
    """

    k: int = 2
    tuple_size: int = 2
    n_components: int = 64
    by_character: bool = False

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.n_components) < 1:
            raise ValueError(f"All sizes must be positive, got {self}")

    def fingerprint(self, text: Column) -> Column:
        """Compute a fingerprint with eight hex digits per component.

        Text shorter than a k-mer, including null or empty text, is treated as a single k-mer.
        """
        text = coalesce(text, lit(""))
        tokens = (
            split(text, "")
            if self.by_character
            else flatten(transform(split_into_words(text), _split_long_word))
        )
        return evaluate_once(
            evaluate_once(
                evaluate_once(tokens, self._kmers), _hash_with_occurrence_index
            ),
            self._components,
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of components, from 0 to 1, that match between two fingerprints."""
        starts = array_literal(
            [1 + _DIGITS * index for index in range(self.n_components)], "array<int>"
        )
        left, right = left.cast("binary"), right.cast("binary")
        matches = F.filter(
            starts,
            lambda start: substring(left, start, _DIGITS)
            == substring(right, start, _DIGITS),
        )
        return size(matches) / self.n_components

    def _kmers(self, tokens: Column) -> Column:
        """Return a sorted array of k-mer hashes, each packed with its position."""

        def hash_kmer(start: Column) -> Column:
            return pack_hash_and_position(
                xxhash64(*(get(tokens, start + step) for step in range(self.k))), start
            )

        return sort_array(
            transform(
                sequence(lit(0), greatest(size(tokens) - self.k, lit(0))), hash_kmer
            )
        )

    def _components(self, hash_ring: Column) -> Column:
        def hash_component(start: Column) -> Column:
            min_hashes = (
                hash_ring[(start + step) % size(hash_ring)]
                for step in range(self.tuple_size)
            )
            unpacked = (
                struct(
                    unpack_position(packed).alias("position"),
                    hash_of(packed).alias("kmer"),
                )
                for packed in min_hashes
            )
            ordered_kmers = sort_array(array(*unpacked))["kmer"]
            return lpad(
                F.hex(shiftrightunsigned(xxhash64(ordered_kmers), 32)), _DIGITS, "0"
            )

        ring_offsets = array_literal(
            [(index << 63) // self.n_components for index in range(self.n_components)],
            "array<long>",
        )
        components = transform(
            ring_offsets,
            lambda offset: evaluate_once(
                count_below(hash_ring, offset), hash_component
            ),
        )
        return lower(concat_ws("", components))


def _split_long_word(word: Column) -> Column:
    """Split a long word into overlapping character n-grams, in order. Return other words as a one-element array."""
    # The regex scans the word once, whereas each substring call would rescan it from the start.
    ngrams = regexp_extract_all(word, lit(f"(?s)(?=(.{{{_PIECE_CHARS}}}))."), 1)
    return when(length(word) > _MAX_WORD_CHARS, ngrams).otherwise(array(word))


def _hash_with_occurrence_index(kmers: Column) -> Column:
    """Rehash each k-mer with the count of its earlier occurrences, which directly precede it in the sorted array."""

    def rehash(packed: Column, index: Column) -> Column:
        def matches_previous(lag: int) -> Column:
            return get(kmers, index - lag) >= hash_of(packed)

        occurrence_index = when(
            matches_previous(2), index - count_below(kmers, hash_of(packed))
        ).otherwise(1)
        return pack_hash_and_position(
            xxhash64(
                hash_of(packed),
                when(matches_previous(1), occurrence_index).otherwise(0),
            ),
            unpack_position(packed),
        )

    return sort_array(transform(kmers, rehash))


def fingerprint_documents(
    docs: DataFrame, settings: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a ``fingerprint`` of each document's full text, overwriting any existing column of that name.

    Identical texts have identical fingerprints, and all texts without words, including nulls, share one fingerprint.
    Rows are processed independently with no shuffle, so ids and duplicate rows do not affect the result.
    """
    return docs.withColumn("fingerprint", settings.fingerprint(text_or_empty()))
