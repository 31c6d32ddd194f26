"""Bitsets of load day indexes.

The days on which a row was delivered are aggregated into a bitset, one long per 62 days. The
aggregation state has a fixed size regardless of group size, and all operations support codegen.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from tierhouse.functions.sql import Sql, comma_separated

_BITS_PER_WORD = 62


@dataclass(frozen=True)
class DayBitsets:
    """Builds SQL expressions for bitsets of day indexes from 0 to ``count - 1``."""

    count: int

    def each_day(self) -> Sql:
        """Return a generator expression that emits one row per day index."""
        return f"explode(slice(sequence(0, {self.count}), 1, {self.count}))"

    def of(self, days: Iterable[int]) -> Sql:
        """Return a bitset literal containing ``days``."""
        days = set(days)
        words = (
            sum(1 << word[::-1].index(n) for n in word if n in days)
            for word in self._words
        )
        return f"array({comma_separated(f'{word}L' for word in words)})"

    def only(self, day: Sql) -> Sql:
        """Return a bitset containing only ``day``; empty if ``day`` is null or out of range."""
        words = (
            f"if({day} >= {w.start} AND {day} < {w.stop}, shiftleft(1L, {w.stop - 1} - {day}), 0L)"
            for w in self._words
        )
        return f"array({comma_separated(words)})"

    def has(self, bitset: Sql, day: int) -> Sql:
        """Check whether ``bitset`` contains ``day``; null if ``bitset`` is null."""
        word_index = day // _BITS_PER_WORD
        return f"getbit({bitset}[{word_index}], {self._words[word_index].stop - 1 - day}) = 1"

    def collect(self, bitset: Sql) -> Sql:
        """Aggregate a bitset column into the union of its values."""
        return f"array({comma_separated(f'bit_or({bitset}[{n}])' for n in range(len(self._words)))})"

    def union(self, *bitsets: Sql) -> Sql:
        """Return the union of ``bitsets``, treating null as empty."""
        return self._combined("|", bitsets)

    def intersection(self, *bitsets: Sql) -> Sql:
        """Return the intersection of ``bitsets``, treating null as empty."""
        return self._combined("&", bitsets)

    def as_text(self, bitset: Sql) -> Sql:
        """Format ``bitset`` as one digit per day: ``0110`` is the second and third of four days."""
        digits = (
            f"lpad(bin({bitset}[{n}]), {len(w)}, '0')"
            for n, w in enumerate(self._words)
        )
        return f"concat({comma_separated(digits)})"

    @property
    def _words(self) -> list[range]:
        return [
            range(n, min(n + _BITS_PER_WORD, self.count))
            for n in range(0, self.count or 1, _BITS_PER_WORD)
        ]

    def _combined(self, operator: str, bitsets: Iterable[Sql]) -> Sql:
        words = (
            f" {operator} ".join(f"coalesce({bitset}[{n}], 0L)" for bitset in bitsets)
            for n in range(len(self._words))
        )
        return f"array({comma_separated(words)})"
