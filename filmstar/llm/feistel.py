"""Format-preserving encryption as a Spark SQL expression.

The cipher is a Feistel network over a mixed-radix array of symbols, with the even and odd positions
as its halves. Each round adds an offset to every symbol in one half, modulo its radix. The offset
is derived from the SHA-256 of the key and the other half. Subtraction inverts each round, so
distinct inputs never collide and can be decrypted with the key.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


class FeistelCipher:
    """A permutation keyed by ``secret``. Set ``inverse`` to decrypt."""

    def __init__(self, secret: str, inverse: bool = False) -> None:
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = hashlib.sha256(secret.encode()).hexdigest()
        self._sign = -1 if inverse else 1

    def permute(self, symbols: Column, radices: Column, tweak: str) -> Column:
        """Apply the cipher to a mixed-radix integer array, with ``tweak`` for domain separation."""
        key = F.lit(f"{self._key},{tweak}")

        def apply_round(state: Column, round_idx: Column) -> Column:
            fixed_half = F.filter(state, lambda _, i: (i + round_idx) % 2 == 0).cast(
                "array<string>"
            )

            def shift_symbol(digest: Column, symbol: Column, i: Column) -> Column:
                offset = F.pmod(F.xxhash64(digest, i), radices[i]).cast("int")
                shifted = F.pmod(symbol + self._sign * offset, radices[i])
                return F.when((i + round_idx) % 2 == 0, symbol).otherwise(shifted)

            return let(
                F.sha2(
                    F.concat_ws(",", key, round_idx, F.size(state), fixed_half), 256
                ),
                lambda digest: F.transform(
                    state, lambda symbol, i: shift_symbol(digest, symbol, i)
                ),
            )

        rounds = F.lit(list(range(_ROUNDS))[:: self._sign])
        return F.aggregate(rounds, symbols.cast("array<int>"), apply_round)

    def permute_text(
        self, text: Column, alphabets: Sequence[str], tweak: str
    ) -> Column:
        """Map each character to one in the same alphabet, preserving characters in no alphabet."""

        def encode_char(char: Column) -> Column:
            matches = F.filter(
                F.lit(list(alphabets)), lambda alphabet: alphabet.contains(char)
            )
            return let(
                F.coalesce(F.get(matches, 0), char),
                lambda alphabet: F.struct(
                    alphabet.alias("alphabet"),
                    (F.position(char, alphabet) - 1).alias("symbol"),
                ),
            )

        def permute_and_decode(encoded: Column) -> Column:
            radices = F.transform(encoded, lambda x: F.length(x["alphabet"]))
            symbols = let(
                radices, lambda sizes: self.permute(encoded["symbol"], sizes, tweak)
            )
            return F.transform(
                symbols,
                lambda symbol, i: F.substring(encoded[i]["alphabet"], symbol + 1, 1),
            )

        return F.array_join(
            let(F.transform(F.split(text, ""), encode_char), permute_and_decode), ""
        )
