"""Column helpers shared by the operators."""

from ledgerwatch.functions.money import (
    cents_of,
    cents_to_usd,
    round_cents,
    usd_cents,
)
from ledgerwatch.functions.predicates import in_list, known_key, not_exactly
from ledgerwatch.functions.timeutil import MICROS_PER_DAY, epoch_micros

__all__ = [
    "MICROS_PER_DAY",
    "cents_of",
    "cents_to_usd",
    "epoch_micros",
    "in_list",
    "known_key",
    "not_exactly",
    "round_cents",
    "usd_cents",
]
