"""A fake supplier service for tests that logs each request to a directory."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

from depotwise.lookup.service import Service


def make_recording_service(log_dir: Path, skip_substring: str = "\0") -> Service:
    """Build a fake service that returns one supplier per requested key.

    Serials that contain ``skip_substring`` are omitted from the response. Special serials
    simulate failures: ``raise`` raises a timeout, ``garble`` returns malformed JSON, and ``204``
    or ``500`` returns that status code with no body.
    """
    log_dir.mkdir(exist_ok=True)

    def handle_request(request: str) -> tuple[int, str | None]:
        (log_dir / uuid.uuid4().hex).write_text(request, "utf-8")
        keys = [
            tuple(key.values()) for key in json.loads(request)["requested_products"]
        ]
        for _, serial in keys:
            if serial == "raise":
                raise TimeoutError("no answer")
            if serial == "garble":
                return 200, '[{"SN": '
            if serial in ("204", "500"):
                return int(serial), None
        records = [
            {
                "NomenclatureID": product_id,
                "SN": serial,
                "SupplierID": str(uuid.UUID(int=len(serial))),
            }
            for product_id, serial in keys
            if skip_substring not in serial
        ]
        return 200, json.dumps(records)

    return handle_request


def read_logged_requests(log_dir: Path) -> list[list[tuple[str, str]]]:
    """Return the (product ID, serial) keys of each request logged by a recording service."""
    bodies = (
        json.loads(file.read_text("utf-8"))["requested_products"]
        for file in log_dir.iterdir()
    )
    return [
        [(key["nomenclatureGuid"], key["serialNumber"]) for key in body]
        for body in bodies
    ]
