"""Column expressions shared by the jobs: rounding, domains, names, e-mails, hashing.

Every function maps Columns to a Column built from Spark's own functions, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal suffixes stripped from the end of a company name when building its key.
LEGAL_SUFFIXES = ("inc", "inc.", "llc", "corp", "corp.", "ltd", "gmbh")

# Local parts of shared mailboxes, which never identify one person.
SHARED_LOCAL_PARTS = ("info", "support")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, digits: int = 0) -> Column:
    """Half-up rounding of a double after rounding it to 6 decimals.

    The first step removes float noise (74.49999999 from 0.4*a + 0.2*b) so a
    true .5 always rounds up. Spark's ``round`` is HALF_UP, never banker's.
    """
    return F.round(F.round(_col(c), 6), digits)


def round_int(c: Column | str) -> Column:
    """``round_half_up`` to a whole number, typed int."""
    return round_half_up(c, 0).cast("int")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only strings."""
    c = _col(c)
    return c.isNull() | F.regexp_like(c, F.lit(r"^\s*$"))


def website_domain(url: Column | str) -> Column:
    """Lower-case host of a website; '' for a null or blank website.

    Accepts ``https://www.x.example/path?q``, ``http://X.example/``,
    ``www.x.example`` and a bare ``x.example``: the scheme is dropped, then a
    leading ``www.``, then everything from the first ``/ ? # :``.
    """
    u = F.lower(_col(url))
    u = F.regexp_replace(u, r"^https?://", "")
    u = F.regexp_replace(u, r"^www\.", "")
    u = F.regexp_replace(u, r"[/?#:].*$", "")
    return F.when(is_blank(url), F.lit("")).otherwise(u)


def enrichment_domain(domain: Column | str) -> Column:
    """Key of an enrichment domain: trimmed, lower-cased, leading ``www.`` removed."""
    return F.regexp_replace(F.lower(F.trim(_col(domain))), r"^www\.", "")


_SUFFIX_ALT = "|".join(s.replace(".", r"\.") for s in LEGAL_SUFFIXES)
COMPANY_SUFFIX_PATTERN = rf"((\s*,\s*|\s+)({_SUFFIX_ALT}))+$"


def company_key(name: Column | str) -> Column:
    """Matching key of a company name.

    Lower-case, collapse white space, trim, then strip every trailing legal
    suffix (``Acme Inc LLC`` has two), each optionally preceded by a comma.
    ``Acme Inc``, ``ACME  INC`` and ``Acme Inc LLC`` all give ``acme``.
    """
    k = F.trim(F.regexp_replace(F.lower(_col(name)), r"\s+", " "))
    return F.trim(F.regexp_replace(k, COMPANY_SUFFIX_PATTERN, ""))


def normalize_email(email: Column | str) -> Column:
    """Trimmed, lower-cased e-mail; blank becomes null."""
    return F.nullif(F.lower(F.trim(_col(email))), F.lit(""))


def email_local_part(email: Column | str) -> Column:
    """Part before the first '@', trimmed and lower-cased."""
    return F.lower(F.trim(F.substring_index(_col(email), "@", 1)))


def is_shared_mailbox(email: Column | str, local_parts=SHARED_LOCAL_PARTS) -> Column:
    """True when the local part names a shared mailbox such as ``info@``; null e-mail gives false."""
    e = _col(email)
    return F.coalesce(e.isNotNull() & email_local_part(e).isin(list(local_parts)), F.lit(False))


def hash_unit(key: Column | str, seed: int | str) -> Column:
    """Repeatable number in [0, 1) per key, replacing a seeded random draw.

    The first 8 hex digits of md5(seed + ':' + key), read as an integer and
    divided by 2^32.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def domain_of_email(email: Column | str) -> Column:
    """Text after the first '@' of an e-mail."""
    return F.substring_index(_col(email), "@", -1)
