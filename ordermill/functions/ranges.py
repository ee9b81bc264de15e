"""Filters on sets of integers, expressed as range predicates so that Parquet statistics enable file skipping."""

from collections.abc import Iterable


def find_consecutive_ranges(numbers: Iterable[int]) -> list[tuple[int, int]]:
    """Return the inclusive (start, end) of each run of consecutive integers, in ascending order."""
    number_set = set(numbers)
    starts = sorted(number for number in number_set if number - 1 not in number_set)
    return list(
        zip(
            starts,
            sorted(number for number in number_set if number + 1 not in number_set),
        )
    )


def in_ranges(column: str, ranges: Iterable[tuple[int, int]]) -> str:
    """Return a SQL condition that is true if the column falls in any of the inclusive ranges."""
    return f"({' OR '.join(f'{column} >= {start:d} AND {column} <= {end:d}' for start, end in ranges) or 'false'})"
