"""Callable interface to the supplier service and its HTTP implementation."""

from __future__ import annotations

import base64
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field

# Takes a JSON request body and returns the HTTP status and the JSON response body.
Service = Callable[[str], tuple[int, str | None]]


def encode_basic_auth_token(user: str, password: str) -> str:
    """Base64-encode the credentials for HTTP Basic authentication."""
    return base64.b64encode(f"{user}:{password}".encode()).decode()


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the supplier service, which expects a JSON body in a ``GET`` request.

    ``handlers`` are ``urllib`` handlers, e.g. for a proxy or a private certificate authority.
    """

    url: str
    token: str = field(repr=False)
    timeout: float = 30.0
    handlers: tuple[urllib.request.BaseHandler, ...] = ()

    def __call__(self, body: str) -> tuple[int, str]:
        headers = {"Content-Type": "application/json", "Accept": "application/json"}
        request = urllib.request.Request(self.url, body.encode(), headers, method="GET")
        # Do not leak the credentials to another host on a redirect.
        request.add_unredirected_header("Authorization", f"Basic {self.token}")
        try:
            response = urllib.request.build_opener(*self.handlers).open(
                request, timeout=self.timeout
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )
