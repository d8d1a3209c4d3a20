"""Key hashing used by Kafka producers to assign records to partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

# Seed and multiplier of the 32-bit MurmurHash2 in Kafka's default partitioner.
_SEED = 0x9747B28C
_MULTIPLIER = 0x5BD1E995

_LOW_32_BITS = 0xFFFFFFFF
_LOW_31_BITS = 0x7FFFFFFF


def key_hash(key: Column) -> Column:
    """Compute the MurmurHash2 of the key's UTF-8 bytes, with the sign bit cleared.

    The hash modulo the partition count is the key's partition. Spark's built-in `hash` is Murmur3
    and would predict different partition loads. Words are stored as BIGINT to avoid overflow.
    """
    key_bytes = key.cast("binary")
    num_bytes = length(key_bytes)

    def read_word(offset: Column) -> Column:
        little_endian = concat(
            *(substring(key_bytes, offset + pos, 1) for pos in (4, 3, 2, 1))
        )
        value = conv(F.hex(little_endian), 16, 10).cast("bigint")
        return struct(value.alias("value"), (num_bytes - offset).alias("bytes_left"))

    def mix_word(state: Column, word: Column) -> Column:
        mixed = _multiply(_xor_shift(_multiply(word["value"]), 24))
        return (
            when(word["bytes_left"] >= 4, _multiply(state).bitwiseXOR(mixed))
            .when(word["bytes_left"] > 0, _multiply(state.bitwiseXOR(word["value"])))
            .otherwise(state)
        )

    def finalize(state: Column) -> Column:
        return _xor_shift(_multiply(_xor_shift(state, 13)), 15).bitwiseAND(_LOW_31_BITS)

    words = transform(sequence(lit(0), num_bytes, lit(4)), read_word)
    return aggregate(
        words, lit(_SEED).bitwiseXOR(num_bytes.cast("bigint")), mix_word, finalize
    )


def _multiply(word: Column) -> Column:
    return (word * _MULTIPLIER).bitwiseAND(_LOW_32_BITS)


def _xor_shift(word: Column, bits: int) -> Column:
    return word.bitwiseXOR(shiftright(word, bits))
