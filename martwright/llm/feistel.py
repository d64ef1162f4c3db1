"""A keyed permutation of an arbitrary integer range (Black and Rogaway, 2002)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import blake2b

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel cipher with a key of at most 64 bytes. Each tweak and domain size gives an independent permutation."""

    key: bytes
    inverse: bool = False

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(size)``, cycle-walking over a square domain until the result is in range."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = blake2b(f"{tweak}/{size}".encode(), key=self.key)
        halves = list(divmod(value, modulus))
        while True:
            for round_index in (
                reversed(range(ROUNDS)) if self.inverse else range(ROUNDS)
            ):
                round_hash = keyed_hash.copy()
                round_hash.update(
                    f"/{round_index}/{halves[1 - round_index % 2]}".encode()
                )
                shift = int.from_bytes(round_hash.digest())
                halves[round_index % 2] = (
                    halves[round_index % 2] + (-shift if self.inverse else shift)
                ) % modulus
            if (value := halves[0] * modulus + halves[1]) < size:
                return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as a single mixed-radix integer, preserving the alphabet of each position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
