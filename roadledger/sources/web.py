"""HTTP helpers shared by the feed and geocoder clients."""

import logging
from collections.abc import Callable
from urllib.error import HTTPError
from urllib.request import Request, urlopen

# HTTP status code and body. Both are None if no response was received.
HttpResponse = tuple[int | None, str | None]
HttpSender = Callable[[Request], HttpResponse]

TIMEOUT_SECONDS = 120

log = logging.getLogger(__name__)


class ConfigurationError(RuntimeError):
    """Raised when a client is misconfigured so that no call can succeed."""


def send(request: Request) -> HttpResponse:
    """Send a request and return its status and body. HTTP error statuses are returned, not raised."""
    try:
        response = urlopen(request, timeout=TIMEOUT_SECONDS)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def try_call(func: Callable[..., HttpResponse], *arguments: object) -> HttpResponse:
    """Call a service once, returning ``(None, None)`` on any error except :class:`ConfigurationError`."""
    try:
        return func(*arguments)
    except ConfigurationError:
        raise
    except Exception as error:
        log.warning("A call got no answer: %r", error)
        return None, None
