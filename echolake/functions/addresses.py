"""Normalization of hostnames, IP addresses and subnets."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from echolake.functions.expressions import let

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"

_GROUP = r"[0-9A-Fa-f]{1,4}"
_GROUPS = rf"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"
_IPV6_FULL = rf"\A{_GROUP}(?::{_GROUP}){{7}}\z"
_IPV6_COMPRESSED = rf"\A{_GROUPS}::{_GROUPS}\z"
_IPV6_GROUP_COUNT = 8

# 10.0.0.0/8, 172.16.0.0/12, 192.168.0.0/16, fc00::/7 and fe80::/10.
_PRIVATE = (
    r"(?i)\A(10\.|172\.(1[6-9]|2[0-9]|3[01])\.|192\.168\.|f[cd][0-9a-f]{2}:|fe[89ab].:)"
)


def subnet(address: Column) -> Column:
    """Return the /24 of an IPv4 address, the /48 of an IPv6 address, or null for other strings.

    Equivalent notations give the same subnet: ``3FFF::7`` gives ``3fff:0:0::/48``.
    """
    ipv4_subnet = F.concat(F.substring_index(address, ".", 3), F.lit(".0/24"))
    ipv6_subnet = F.concat(
        F.substring_index(_expand_ipv6_groups(address), ":", 3), F.lit("::/48")
    )
    return F.when(address.rlike(_IPV4), ipv4_subnet).when(
        _is_ipv6(address), ipv6_subnet
    )


def canonicalize(address: Column) -> Column:
    """Convert an IPv6 address to RFC 5952 canonical form, leaving other strings unchanged.

    That form is lowercase, has no leading zeros and compresses the first longest run of zeros.
    """

    def compress_zeros(padded: Column) -> Column:
        zero_run = F.array_max(F.regexp_extract_all(padded, F.lit(":(?:0:){2,}"), 0))
        compressed = F.overlay(
            padded, F.lit("::"), F.position(zero_run, padded), F.length(zero_run)
        )
        return F.regexp_replace(
            F.coalesce(compressed, padded), r"\A:(?!:)|(?<!:):\z", ""
        )

    padded = F.concat(F.lit(":"), _expand_ipv6_groups(address), F.lit(":"))
    return F.when(_is_ipv6(address), let(padded, compress_zeros)).otherwise(address)


def is_address(text: Column) -> Column:
    """Check whether a string is an IP address rather than a hostname."""
    return text.rlike(_IPV4) | _is_ipv6(text)


def is_private(address: Column) -> Column:
    """Check whether an address is in a private or IPv6 link-local range."""
    return address.rlike(_PRIVATE)


def host_name(name: Column) -> Column:
    """Lowercase ASCII letters and strip one trailing dot. DNS case folding is ASCII-only."""
    lowercased = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    # F.translate is slow, and most names are already normalized.
    is_normalized = (F.lower(name) == name) & ~name.endswith(".")
    return F.when(is_normalized, name).otherwise(
        F.regexp_replace(lowercased, r"\.\z", "")
    )


def _count_omitted_groups(address: Column) -> Column:
    return _IPV6_GROUP_COUNT - F.regexp_count(address, F.lit(_GROUP))


def _is_ipv6(address: Column) -> Column:
    is_compressed = address.rlike(_IPV6_COMPRESSED) & (
        _count_omitted_groups(address) > 0
    )
    return address.contains(":") & (address.rlike(_IPV6_FULL) | is_compressed)


def _expand_ipv6_groups(address: Column) -> Column:
    """Expand an IPv6 address to eight lowercase groups without leading zeros."""
    zeros = F.concat(F.lit(":"), F.repeat(F.lit("0:"), _count_omitted_groups(address)))
    groups = F.regexp_extract_all(
        F.replace(address, F.lit("::"), zeros), F.lit(_GROUP), 0
    )
    return F.lower(
        F.array_join(F.transform(groups, lambda group: F.conv(group, 16, 16)), ":")
    )
