"""Helpers for comparing DataFrames with expected rows."""

import math


def collect_rows(df):
    """Collect the rows as tuples, with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def format_schema(df):
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def assert_same_rows(df, expected):
    """Assert that the rows match, ignoring order and floating-point error. Leading columns must be the key."""
    actual = _sort_rows(collect_rows(df))
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _close(found, expected):
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
    return found == expected
