"""Numbers inside a task, where whole columns are handled at once."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np

Part = TypeVar("Part")


def group_by_min_rows(
    parts: Iterable[Part], least_rows: int, rows_of: Callable[[Part], int] = len
) -> Iterator[list[Part]]:
    """The parts that have rows, in groups of at least so many rows. Only the last group may have fewer."""
    waiting, row_count = [], 0
    for part in filter(rows_of, parts):
        waiting.append(part)
        row_count += rows_of(part)
        if row_count >= least_rows:
            yield waiting
            waiting, row_count = [], 0
    if waiting:
        yield waiting


def compute_bin_indices(borders: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many of the sorted borders each value exceeds, in the narrowest type. NaN exceeds none.

    All values take each step of the binary search together. ``searchsorted`` would mispredict every other branch.
    """
    borders = borders[borders < np.inf]
    steps = len(borders).bit_length()
    padded = np.append(borders, np.full((1 << steps) - len(borders), np.inf))
    numbers = np.zeros(len(values), np.min_scalar_type(len(borders)))
    for step in reversed(range(steps)):
        exceeds = values > padded[(1 << step) - 1 :: 2 << step].take(numbers)
        numbers += numbers
        numbers += exceeds.view(np.uint8)
    return numbers
