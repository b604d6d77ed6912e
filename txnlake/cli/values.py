"""Parsers for command-line argument values."""

import inspect
from argparse import ArgumentTypeError
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta

from txnlake.functions.times import DAY, HOUR, SECOND, floor_to

_UNITS = {"s": SECOND, "m": 60 * SECOND, "h": HOUR, "d": DAY}


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive UTC datetime."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def whole_hour(text: str) -> datetime:
    """Parse a timestamp with ``moment`` and require it to fall on an hour boundary."""
    parsed = moment(text)
    if parsed != floor_to(parsed, HOUR):
        raise ArgumentTypeError(f"{text} is not a whole hour")
    return parsed


def hours(text: str) -> timedelta:
    """Parse a number of hours into a timedelta."""
    return timedelta(hours=float(text))


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


def duration(text: str) -> timedelta:
    """Parse a number with a unit suffix (s, m, h or d) into a timedelta."""
    if not (unit := _UNITS.get(text[-1:])):
        raise ValueError(f"{text} does not end in one of the units {', '.join(_UNITS)}")
    return float(text[:-1]) * unit


_PARSERS = {datetime: moment, timedelta: duration, int: int, float: float}


def get_parameter_parsers(query: Callable) -> dict[str, Callable[[str], object]]:
    """Map each query parameter that can be set from the command line to its parser."""
    type_hints = inspect.get_annotations(query)
    return {
        name: _PARSERS[hint] for name, hint in type_hints.items() if hint in _PARSERS
    }


def parse_query_parameters(
    query: Callable, assignments: Iterable[str]
) -> dict[str, object]:
    """Parse NAME=VALUE strings into keyword arguments for ``query``."""
    parsers, kwargs = get_parameter_parsers(query), {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in parsers:
            raise ValueError(
                f"{query.__name__} has the parameters {list(parsers)}, but no {name}"
            )
        kwargs[name] = parsers[name](text)
    return kwargs
