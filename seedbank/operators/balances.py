"""The balances of one trial while changes to it are judged one after the other."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Balances:
    """Available seeds of a trial's treatments on every day that something can happen.

    ``booked`` lists what is there at first: treatment, day, amount and number of bookings, as rows or as an
    array. Lots and transfers are bookings, counts are not: without any booking, a treatment has no balance.
    """

    def __init__(self, treatments: Sequence[int], days: Sequence[int], booked: Sequence[tuple[int, int, int, int]] = ()) -> None:
        treatments, days = (np.unique(np.asarray(c, np.int64)) for c in (treatments, days))
        self.row = {t: k for k, t in enumerate(treatments.tolist())}
        self.day = {d: k for k, d in enumerate(days.tolist())}
        self.available = np.zeros((len(self.row), len(self.day)), np.int64)
        self.bookings = np.zeros_like(self.available)
        if len(booked):
            treatment, day, amount, bookings = np.asarray(booked, np.int64).T
            cells = np.searchsorted(treatments, treatment), np.searchsorted(days, day)
            np.add.at(self.available, cells, amount)
            np.add.at(self.bookings, cells, bookings)
            self.available = self.available.cumsum(axis=1)
            self.bookings = self.bookings.cumsum(axis=1)
        # How many treatments have a negative balance on each day.
        self.overdrawn = ((self.available < 0) & (self.bookings > 0)).sum(axis=0)

    def book(self, treatment: int, day: int, amount: int, bookings: int = 1) -> None:
        """Add ``amount`` from ``day`` on."""
        row, first = self.row[treatment], self.day[day]
        available, booked = self.available[row, first:], self.bookings[row, first:]
        before = (available < 0) & (booked > 0)
        available += amount
        booked += bookings
        self.overdrawn[first:] += ((available < 0) & (booked > 0)).astype(np.int64) - before

    def count(self, treatment: int, start: int, day: int, germinated: int) -> bool:
        """Book a count of a treatment that starts on ``start``, unless some treatment is then overdrawn on its day."""
        row, k = self.row[treatment], self.day[day]
        now, has_balance = self.available.item(row, k), self.bookings.item(row, k) > 0
        others = self.overdrawn.item(k) - (has_balance and now < 0)
        if others > 0 or (has_balance and now < (germinated if start <= day else 0)):
            return False
        if germinated:
            first = self.day[max(day, start)]
            left = self.available[row, first:]
            left -= germinated
            if left.min() < 0:  # else no day can have become overdrawn
                self.overdrawn[first:] += (left < 0) & (left >= -germinated) & (self.bookings[row, first:] > 0)
        return True
