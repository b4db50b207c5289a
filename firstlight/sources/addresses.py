"""Parsing of source and sink addresses, which may include Spark reader or writer options."""

from urllib.parse import parse_qsl


def split_options(address: str) -> tuple[str, dict[str, str]]:
    """Split ``location?option=value&...`` into the location and its URL-decoded options."""
    location, _, query_string = address.partition("?")
    return location, dict(parse_qsl(query_string, strict_parsing=True))
