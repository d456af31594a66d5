"""Order MinHash: fingerprints that are alike where texts have a small edit distance. Built-in functions only.

Each k-mer of words is numbered by its occurrence, so that repeats count. Under each of many random orders the few
least k-mers are selected, put back in text order and hashed as a tuple (Marçais, DeBlasio, Pandey and Kingsford,
"Locality-sensitive hashing for the edit distance", 2019). Two texts share a tuple only if they hold the same
k-mers in the same order.

Hashing every k-mer for every order would be slow. Instead, each k-mer visits all orders one by one, on a random
route of its own, and in an order the earliest visitors are the least. A few hundred visits fill all orders, whether
they are the first steps of a long text's k-mers or many steps of a short one's, so the work is linear in the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    ceil,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starledger.functions.numbers import ColumnOrName
from starledger.llm.frames import let, tokenize_words

# Words between ASCII white space. From the East Asian scripts on, which need none, each character is a word. So it
# is in any run of over 32 characters, such as a Thai sentence or a genome.
_TOKEN_PATTERN = r"(?<![!-\x{2E7F}])[!-\x{2E7F}]{1,32}+(?![!-\x{2E7F}])|\S"

# A k-mer is sorted as one number: a hash in the upper 33 of its 63 bits, and its place in the text below.
_POSITION_MASK = (1 << 30) - 1
_HASH_MASK = (1 << 63) - 1 - _POSITION_MASK


def order_minhash(
    text: ColumnOrName,
    k: int = 5,
    tuples: int = 64,
    tuple_length: int = 2,
    seed: int = 0,
) -> Column:
    """The signature of a whole text: one 32-bit hash for each of the `tuples`, a power of two.

    Null counts as empty. A text of fewer than `k` words, or none, is one k-mer; a text of fewer than `tuple_length`
    k-mers puts all of them in every tuple. Texts with the same words have the same signature, whatever other rows
    and columns there are. If two k-mers tie in an order, the earlier one is the lesser.
    """
    if tuples not in (2**bits for bits in range(1, 9)):
        raise ValueError("The number of tuples must be a power of two from 2 to 256.")

    def signature(kmers: Column) -> Column:
        length = F.least(size(kmers), lit(tuple_length))

        def hashed_tuple(places: Column, number: Column) -> Column:
            in_text_order = sort_array(F.slice(places, number * length + 1, length))
            return F.hash(transform(in_text_order, lambda place: kmers[place]))

        least = let(
            _hash_with_occurrence(kmers, seed),
            lambda numbered: _min_hash_positions(numbered, tuples, tuple_length),
        )
        return let(
            least,
            lambda places: transform(
                _index_range(tuples), lambda number: hashed_tuple(places, number)
            ),
        )

    return let(_kmer_hashes(text, k), signature)


def signature_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """The share of tuples, from 0 to 1, that two signatures have in common."""
    agreements = F.filter(
        zip_with(first, second, lambda one, other: one == other), lambda agrees: agrees
    )
    return size(agreements) / size(first)


def signature_to_hex(signature: ColumnOrName) -> Column:
    """A signature as text, with eight hexadecimal digits for each tuple."""
    digits = transform(
        signature, lambda value: lpad(F.hex(value.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return lower(array_join(digits, ""))


def _kmer_hashes(text: ColumnOrName, k: int) -> Column:
    """The hash of each k-mer, in text order."""

    def of_words(hashes: Column) -> Column:
        starts = _index_range(greatest(size(hashes) - k + 1, lit(1)))
        return transform(
            starts,
            lambda start: xxhash64(*[get(hashes, start + word) for word in range(k)]),
        )

    return let(
        transform(tokenize_words(text, _TOKEN_PATTERN), lambda word: xxhash64(word)),
        of_words,
    )


def _hash_with_occurrence(kmers: Column, seed: int) -> Column:
    """Each k-mer as a hash of itself and of how often it has occurred so far, packed with its place."""

    def numbered(kmer: Column, occurrence: Column, place: Column) -> Column:
        return _pack_hash_and_position(
            xxhash64(kmer.bitwiseAND(_HASH_MASK), occurrence, lit(seed)), place
        )

    def with_occurrences(grouped: Column) -> Column:
        def starts_a_group(index: Column) -> Column:
            return (
                ~get(grouped, index)
                .bitwiseAND(_HASH_MASK)
                .eqNullSafe(get(grouped, index - 1).bitwiseAND(_HASH_MASK))
            )

        def counted(starts: Column) -> Column:
            groups = _index_range(size(starts) - 1)
            return flatten(
                transform(
                    groups,
                    lambda group: _index_range(starts[group + 1] - starts[group]),
                )
            )

        occurrences = let(
            F.filter(_index_range(size(grouped) + 1), starts_a_group), counted
        )
        return zip_with(
            grouped,
            occurrences,
            lambda kmer, number: numbered(
                kmer, number, kmer.bitwiseAND(_POSITION_MASK)
            ),
        )

    all_first = transform(kmers, lambda kmer, place: numbered(kmer, lit(0), place))
    has_repeats = size(array_distinct(kmers)) < size(kmers)
    return when(
        has_repeats,
        let(sort_array(transform(kmers, _pack_hash_and_position)), with_occurrences),
    ).otherwise(all_first)


def _min_hash_positions(numbered: Column, orders: int, wanted: int) -> Column:
    """The places of the `wanted` least k-mers of each order, order after order.

    A k-mer's hash names the order that it visits first, its odd stride from there, and its rank among those that
    arrive in the same step. Later visits are made only if some order still lacks visitors, and change no earlier one.
    """
    order_shift = 64 - orders.bit_length()
    step_shift = 2 * order_shift - 63
    one_step = 1 << step_shift

    def visit(kmer: Column, step: Column) -> Column:
        order = shiftright(kmer, order_shift) + step * shiftright(
            kmer, step_shift
        ).bitwiseOR(1)
        arrival = order.bitwiseAND(orders - 1) * orders + step
        return shiftleft(arrival, step_shift) + kmer.bitwiseAND(one_step - 1)

    def earliest(visits: Column) -> Column:
        def is_early(one: Column, index: Column) -> Column:
            return ~shiftright(get(visits, index - wanted), order_shift).eqNullSafe(
                shiftright(one, order_shift)
            )

        return transform(
            F.filter(visits, is_early),
            lambda one: one.bitwiseAND(_POSITION_MASK).cast("int"),
        )

    def attempt(found: Column, deadline: Column) -> Column:
        def in_step(step: Column) -> Column:
            time_left = deadline - shiftleft(step, step_shift)
            punctual = F.filter(
                numbered, lambda kmer: kmer.bitwiseAND(one_step - 1) < time_left
            )
            return transform(punctual, lambda kmer: visit(kmer, step))

        visits = flatten(
            transform(_index_range(shiftright(deadline - 1, step_shift) + 1), in_step)
        )
        is_complete = size(found) == orders * F.least(size(numbered), lit(wanted))
        return when(is_complete, found).otherwise(let(sort_array(visits), earliest))

    usually_enough = ceil(4.5 * wanted * orders * one_step / size(numbered))
    deadlines = [
        F.least(usually_enough * factor, lit(orders * one_step)) for factor in (1, 2)
    ]
    return aggregate(
        array(*deadlines, lit(orders * one_step)), array().cast("array<int>"), attempt
    )


def _pack_hash_and_position(digest: Column, place: Column) -> Column:
    return digest.bitwiseAND(_HASH_MASK) + place


def _index_range(end: Column | int) -> Column:
    return sequence(lit(0), lit(end) - 1)
