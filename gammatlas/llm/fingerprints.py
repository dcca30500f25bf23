"""Order MinHash fingerprints (Marçais et al., 2019), with built-in expressions only.

Plain MinHash sees a text as a set. Here a repeated k-mer is told apart by the number of its
occurrence, and each component hashes several minimal k-mers in the order in which the text has
them. Two fingerprints therefore agree less when passages are moved or repeated, as edit distance
would have it.

All components share one hash, read from evenly spaced points of its ring. Each rotation is a
random order of the k-mers, and a text is sorted twice however many components there are.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from gammatlas.functions.numeric import ColumnOrName
from gammatlas.llm.arrays import lower_bound, bind_once
from gammatlas.llm.documents import sanitize_text

# The symbols of a text are its words. Long ones are cut, and an ideograph or kana stands alone.
_IDEOGRAPHS = r"\u3040-\u30FF\u3400-\u9FFF"
SYMBOL_PATTERN = rf"[^\s{_IDEOGRAPHS}]{{1,16}}|[{_IDEOGRAPHS}]"

_DIGITS = 4
_HALF_BITS = 32
_LOW_HALF_MASK = (1 << _HALF_BITS) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprints of `n_components`, each made of `n_picks` runs of `k` symbols."""

    k: int = 2
    n_picks: int = 2
    n_components: int = 64
    seed: int = 0

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Four hexadecimal digits per component.

        A text of fewer than `k` symbols is one k-mer. Texts that differ only in their white space
        have the same fingerprint, and so have null and empty ones.
        """
        k_mers = bind_once(
            regexp_extract_all(sanitize_text(text), lit(SYMBOL_PATTERN), 0),
            self._k_mers,
        )
        numbered = bind_once(sort_array(k_mers), self._numbered)
        return array_join(bind_once(sort_array(numbered), self._components), "")

    def likeness(self, one: ColumnOrName, other: ColumnOrName) -> Column:
        """From 0 to 1: an estimate of the share of k-mers that two texts have in the same order.

        A component agrees only if all its picks do, hence the root of the share that agrees.
        """

        def n_agreeing(both: Column) -> Column:
            def agrees(at: Column) -> Column:
                return substring(both[0], at, _DIGITS) == substring(
                    both[1], at, _DIGITS
                )

            places = sequence(lit(1), lit(self.n_components * _DIGITS), lit(_DIGITS))
            return size(F.filter(places, agrees))

        as_bytes = array(one, other).cast("array<binary>")
        return F.pow(
            bind_once(as_bytes, n_agreeing) / self.n_components, 1 / self.n_picks
        )

    def _k_mers(self, symbols: Column) -> Column:
        def k_mer(at: Column) -> Column:
            return _pack_hash_position(
                xxhash64(*(get(symbols, at + j) for j in range(self.k))), at
            )

        last = greatest(size(symbols) - self.k, lit(0))
        return transform(sequence(lit(0), last), k_mer)

    def _numbered(self, ascending: Column) -> Column:
        """Hash each k-mer anew, with the number of times that the text had it before."""

        def rehash(k_mer: Column, at: Column) -> Column:
            is_repeat = _high_bits(get(ascending, at - 1)) == _high_bits(k_mer)
            n_before = when(
                is_repeat, at - lower_bound(ascending, _high_bits(k_mer))
            ).otherwise(0)
            return _pack_hash_position(
                xxhash64(_high_bits(k_mer), n_before, lit(self.seed)), _low_bits(k_mer)
            )

        return transform(ascending, rehash)

    def _components(self, ring: Column) -> Column:
        def component(origin: Column) -> Column:
            def picks(first: Column) -> Column:
                return array(
                    *(ring[(first + j) % size(ring)] for j in range(self.n_picks))
                )

            by_place = sort_array(
                transform(bind_once(lower_bound(ring, origin), picks), _swap_halves)
            )
            digest = F.hex(xxhash64(transform(by_place, _low_bits), origin))
            return lower(substring(lpad(digest, 16, "0"), -_DIGITS, _DIGITS))

        origins = (
            j * 2**64 // self.n_components - 2**63 for j in range(self.n_components)
        )
        return transform(array(*(lit(one).cast("long") for one in origins)), component)


def with_fingerprint(
    docs: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add the `fingerprint` of each text, or replace it. Rows and other columns pass through."""
    return docs.withColumn("fingerprint", scheme.fingerprint("text"))


def _pack_hash_position(hashed: Column, place: Column) -> Column:
    """One sortable number: the high half of a hash, then a place in the text."""
    return _high_bits(hashed).bitwiseOR(place.cast("long"))


def _high_bits(number: Column) -> Column:
    return number.bitwiseAND(~_LOW_HALF_MASK)


def _low_bits(number: Column) -> Column:
    return number.bitwiseAND(_LOW_HALF_MASK)


def _swap_halves(number: Column) -> Column:
    return shiftleft(number, _HALF_BITS).bitwiseOR(
        shiftrightunsigned(number, _HALF_BITS)
    )
