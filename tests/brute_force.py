"""Brute-force reference implementations of the library's Spark computations."""

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pandas as pd

from claimlake.schemas import AMOUNT_COLUMNS, CLAIM_CONTENT


def page_rank(nodes: Iterable, edges: Sequence[tuple], damping: float = 0.85) -> dict:
    """Solve the PageRank equations directly."""
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(node_index)
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        adjacency[node_index[target], node_index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(num_nodes, (1 - damping) / num_nodes)
            ).tolist(),
        )
    )


def connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of the graph as sets of nodes."""
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def trim(values: Sequence[int], max_trims: int) -> tuple[int, int, float, int, int]:
    """Iteratively remove outliers more than three standard deviations from the mean.

    Returns the input count, the count, mean and maximum of the retained values, and the number
    of trimming iterations.
    """
    retained, num_trims = list(values), 0
    while num_trims < max_trims:
        mean = Fraction(sum(retained), len(retained))
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if inliers == retained:
            break
        retained, num_trims = inliers, num_trims + 1
    return (
        len(values),
        len(retained),
        sum(retained) / len(retained),
        max(retained),
        num_trims,
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive row scores above a negative one."""
    is_positive = labels.astype(bool)
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def _split_csv_fields(line: str) -> list[str] | None:
    """Split a CSV record character by character. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character if state == "quoted" else ""
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def _parse_csv_date(text: str) -> date | None:
    formats = {"0000-00-00": "%Y-%m-%d", "00/00/0000": "%m/%d/%Y", "00000000": "%Y%m%d"}
    try:
        return datetime.strptime(text, formats[re.sub("[0-9]", "0", text)]).date()
    except (KeyError, ValueError):
        return None


def _parse_csv_amount(text: str) -> float | None:
    parts = text.removeprefix("-").split(".", 1)
    return (
        float(text)
        if all(part.isascii() and part.isdigit() for part in parts)
        else None
    )


def parse_csv_claim(line: str | None) -> tuple:
    """Parse a CSV line into a malformed flag, a count of unparseable fields and the typed values."""
    fields = _split_csv_fields(line or "")
    if fields is None or len(fields) != len(CLAIM_CONTENT):
        return (True, None, *[None] * len(CLAIM_CONTENT))
    values, error_count = [], 0
    for name, text in zip(CLAIM_CONTENT.names, fields):
        value = text or None
        if name in AMOUNT_COLUMNS or name.endswith("_date"):
            value = (_parse_csv_amount if name in AMOUNT_COLUMNS else _parse_csv_date)(
                text.strip(" ")
            )
            error_count += value is None and text.strip(" ") != ""
        elif name in ("claim_type", "claim_status") and text:
            value = text.strip().lower()
        values.append(value)
    return (False, error_count, *values)
