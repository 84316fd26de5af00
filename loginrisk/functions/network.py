"""Expressions for IPv4 addresses and CIDR blocks in strict dotted-decimal form (no leading zeros or whitespace)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loginrisk.functions.columns import total

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_PREFIX_LENGTH_PATTERN = "(?:3[0-2]|[12]?[0-9])"


def is_ipv4_address(text: Column) -> Column:
    return text.rlike(rf"\A{_IPV4_PATTERN}\z")


def is_cidr(text: Column) -> Column:
    return text.rlike(rf"\A{_IPV4_PATTERN}/{_PREFIX_LENGTH_PATTERN}\z")


def ipv4_to_long(address: Column) -> Column:
    """Convert a valid IPv4 address to its unsigned 32-bit value, as a long."""
    octets = F.split(address, r"\.")
    return total(
        F.shiftleft(F.get(octets, i).try_cast("bigint"), 24 - 8 * i) for i in range(4)
    )


def network_prefix(ip_long: Column, prefix_length: Column) -> Column:
    """Return the leading ``prefix_length`` bits of a numeric IPv4 address."""
    return F.call_function("shiftright", ip_long, 32 - prefix_length)
