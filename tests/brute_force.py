"""Brute-force reference implementations for jobs whose results cannot be expressed in SQL."""

import csv
import io
import re
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np

from nightledger.operators.exports import STAY_COLUMNS


def parse_csv_records(file: dict) -> list[list[str]]:
    """Parse an export into records, header first, using the standard library CSV reader."""
    text = file["content"].decode(
        "latin-1" if file["export_year"] in (2017, 2018) else "utf-8-sig"
    )
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def column_name(raw: str) -> str:
    """Normalize a raw header name."""
    return re.sub(r"[ /-]", "_", re.sub(r"[()]", "", raw.lower())).replace("#", "num")


def _parse_field(name: str, text: str):
    if name in ("reservation_id", "num_nights"):
        limit = 2**63 if name == "reservation_id" else 2**31
        return (
            int(text)
            if re.fullmatch(r"-?[0-9]+", text) and abs(int(text)) < limit
            else None
        )
    if name == "rental_rate":
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    if name == "arrival_date":
        try:
            return datetime.strptime(text, "%m/%d/%Y").date()
        except ValueError:
            return None
    return text or None


def is_accepted(file: dict) -> bool:
    """Return whether the header contains each stay column exactly once."""
    names = [
        column_name(raw) for header in parse_csv_records(file)[:1] for raw in header
    ]
    return all(names.count(name) == 1 for name in STAY_COLUMNS)


def parse_export_stays(files: list[dict]) -> list[dict]:
    """Parse the accepted files into typed stay records."""
    stays = []
    for file in filter(is_accepted, files):
        header, *records = parse_csv_records(file)
        for record_no, record in enumerate(records[:-1], start=1):
            fields = dict(zip(map(column_name, header), record))
            values = {
                name: _parse_field(name, fields.get(name, "")) for name in STAY_COLUMNS
            }
            stays.append({"file_id": file["file_id"], "record_no": record_no, **values})
    return stays


def stay_dates(stay: dict) -> list:
    """Return the dates covered by a stay."""
    n_nights = max(stay["num_nights"] or 1, 1) if stay["arrival_date"] else 0
    return [stay["arrival_date"] + timedelta(days=offset) for offset in range(n_nights)]


def first_come_first_served(reservations: list[dict]) -> list[dict]:
    """Resolve booking conflicts in ID order, rejecting active stays that overlap a previously accepted stay."""
    latest_by_id = {
        row["reservation_id"]: row
        for row in sorted(reservations, key=lambda row: row["exported_at"])
    }
    accepted, decisions = defaultdict(dict), []
    for booking_id, stay in sorted(latest_by_id.items()):
        property_code, nights = stay["property_code"], set(stay_dates(stay))
        if property_code is None or not nights or stay["cancellation_date"]:
            continue
        conflict_id = min(
            (
                other_id
                for other_id, booked in accepted[property_code].items()
                if booked & nights
            ),
            default=None,
        )
        if conflict_id is None:
            accepted[property_code][booking_id] = nights
        decisions.append(
            {
                "reservation_id": booking_id,
                "property_code": property_code,
                "accepted": conflict_id is None,
                "blocked_by": conflict_id,
            }
        )
    return decisions


def isotonic_fit(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit an isotonic regression using the max-min formula: the max over starts of the min mean over ends."""
    fit = np.zeros(len(sums))
    for start in range(len(sums)):
        means = np.cumsum(sums[start:]) / np.cumsum(counts[start:])
        fit[start:] = np.maximum(fit[start:], np.minimum.accumulate(means[::-1])[::-1])
    return fit


def penalised_logistic_weights(
    design_matrix: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Minimize summed log loss + 0.5 * ||w||^2 using Newton's method. Column 0 is the unpenalised intercept."""
    penalty = np.diag([0.0] + [1.0] * (design_matrix.shape[1] - 1))
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        prob = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (design_matrix.T * prob * (1 - prob)) @ design_matrix + penalty
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (prob - labels) + penalty @ weights
        )
    return weights
