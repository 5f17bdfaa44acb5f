"""A size-bounded Bloom filter, built with Spark and queried inside tasks."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

# Allocate one 64-bit slot per value, with the total size clamped between 128 kB and 32 MB.
_MIN_SLOTS, _MAX_SLOTS = 2**14, 2**22

# The three lowest 6-bit groups of a hash select the bits to set; the higher bits select the slot.
_BIT_SHIFTS = (0, 6, 12)
_SLOT_SHIFT = 18


class BloomFilter(NamedTuple):
    """A filter over 64-bit hashes with no false negatives. False positives increase as it fills."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomFilter":
        num_slots = min(max(1 << df.count().bit_length(), _MIN_SLOTS), _MAX_SLOTS)
        slot = shiftright(column, _SLOT_SHIFT).bitwiseAND(num_slots - 1).alias("slot")
        mask_sql = " | ".join(
            f"shiftleft(1L, int(({column} >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
        slot_masks = (
            df.groupBy(slot).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
        )
        slots = np.zeros(num_slots, np.int64)
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots.view(np.uint64))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        slots = self.slots[
            ((hashes >> _SLOT_SHIFT) & (len(self.slots) - 1)).view(np.int64)
        ]
        return np.all(
            [(slots >> ((hashes >> shift) & 63)) & 1 for shift in _BIT_SHIFTS], axis=0
        )
