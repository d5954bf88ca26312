"""Scalar Column functions used across the jobs."""

from accountlens.functions.columns import (
    company_key,
    domain_of_email,
    email_local_part,
    enrichment_domain,
    hash_unit,
    is_blank,
    is_shared_mailbox,
    normalize_email,
    round_half_up,
    round_int,
    website_domain,
)

__all__ = [
    "company_key", "domain_of_email", "email_local_part", "enrichment_domain", "hash_unit",
    "is_blank", "is_shared_mailbox", "normalize_email", "round_half_up", "round_int",
    "website_domain",
]
