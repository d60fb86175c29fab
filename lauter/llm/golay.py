"""Fuzzy matching keys based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords. If two
words differ in at most 2 bits, a word halfway between them decodes to a codeword within distance 4 of both.
Keying each word by all codewords within distance 4 (either one or six) guarantees that such words share a key.
"""

from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import shiftright, transform

from lauter.llm.columns import constant_array

WORD_BITS, CHECK_BITS = 23, 11
NUM_CODEWORDS = 1 << (WORD_BITS - CHECK_BITS)
MAX_BIT_ERRORS = 2
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def syndrome(word: int) -> int:
    """Return the remainder of ``word`` modulo the generator polynomial, which is zero for codewords."""
    while word >> CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (word.bit_length() - CHECK_BITS - 1)
    return word


@cache
def corrections() -> list[list[int]]:
    """Map each syndrome to XOR masks for a word's 12 index bits, one per error pattern of up to 4 bits."""
    table: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(WORD_BITS), weight):
            error = sum(1 << bit for bit in bits)
            table[syndrome(error)].append(error >> CHECK_BITS)
    return table


def key_selectivity() -> float:
    """Return the fraction of all words that map to a given key."""
    return sum(map(len, corrections())) / (1 << WORD_BITS)


def nearby_codewords(word: Column) -> Column:
    """Return the indices of the codewords within Hamming distance 4 of a 23-bit integer."""
    index = shiftright(word, CHECK_BITS)
    index_syndromes = constant_array(
        [syndrome(value << CHECK_BITS) for value in range(NUM_CODEWORDS)], "int"
    )
    remainder = index_syndromes[index].bitwiseXOR(
        word.bitwiseAND((1 << CHECK_BITS) - 1)
    )
    return transform(
        constant_array(corrections(), "array<int>")[remainder],
        lambda mask: mask.bitwiseXOR(index),
    )
