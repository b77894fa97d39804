"""Address handling for senders and recipients."""

from pyspark.sql import Column
from pyspark.sql import functions as F


# Characters stripped from both ends of an address: ASCII white space.
WHITESPACE = " \t\n\x0b\x0c\r"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove ASCII white space from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def local_part(address) -> Column:
    """Text before the first ``@``; the whole value when there is none."""
    return F.substring_index(_col(address), "@", 1)


def domain(address) -> Column:
    """Lower-cased text after the last ``@`` without a trailing ``>``, trimmed; NULL without ``@``."""
    a = _col(address)
    after = strip_whitespace(F.substring_index(a, "@", -1))
    d = F.lower(strip_whitespace(F.regexp_replace(after, ">\\z", "")))
    return F.when(F.instr(a, "@") > 0, d)


def ends_with_domain(address, domain_name) -> Column:
    """Exact, case-sensitive test that an address ends in ``@domain``; subdomains fail."""
    return _col(address).endswith("@" + domain_name)


def clean_recipients(*lists) -> Column:
    """Distinct recipients of several lists together: items trimmed, empty items dropped, case kept."""
    merged = F.concat(*[F.coalesce(_col(c), F.array().cast("array<string>")) for c in lists])
    trimmed = F.transform(merged, lambda x: strip_whitespace(x))
    return F.array_distinct(F.filter(trimmed, lambda x: x != F.lit("")))


def recipient_count(*lists) -> Column:
    """Number of items of several lists together, NULL lists counting 0."""
    total = F.lit(0)
    for c in lists:
        total = total + F.coalesce(F.array_size(_col(c)), F.lit(0))
    return total
