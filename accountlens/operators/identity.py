"""Identity resolution: contact points, exact and rule-based matching, profiles and reports.

Transitive matching is a connected-components problem on the graph of parties
and the identifiers they share, see :mod:`accountlens.operators.graph`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions import is_shared_mailbox, normalize_email
from accountlens.functions.columns import SHARED_LOCAL_PARTS, is_blank
from accountlens.operators.graph import components, stars

#: Order in which sources give profile fields.
SOURCE_ORDER = ("crm", "product", "web")


def contact_points(contacts: DataFrame, web: DataFrame, usage: DataFrame) -> DataFrame:
    """One individual and one e-mail contact point per source row, e-mails as stored."""
    crm = contacts.select(F.concat(F.col("id"), F.lit("_email")).alias("contact_point_id"),
                          F.lit("crm").alias("source"), F.col("id").alias("party_id"), "email")

    def activity(df: DataFrame, source: str) -> DataFrame:
        emails = df.select("user_email").distinct()
        return emails.select(F.concat(F.col("user_email"), F.lit(f"_{source}")).alias("contact_point_id"),
                             F.lit(source).alias("source"), F.col("user_email").alias("party_id"),
                             F.col("user_email").alias("email"))

    return crm.unionByName(activity(web, "web")).unionByName(activity(usage, "product"))


def drop_shared_mailboxes(points: DataFrame, local_parts=SHARED_LOCAL_PARTS, email_col: str = "email") -> DataFrame:
    """Contact points without shared mailboxes such as ``info@``; null e-mails are kept."""
    return points.where(~is_shared_mailbox(F.col(email_col), local_parts))


def union_contact_points(points: DataFrame, contacts: DataFrame) -> DataFrame:
    """All sources' contact points plus one for each CRM alternate e-mail, repeats kept."""
    alt = contacts.where(F.col("alternate_email").isNotNull()).select(
        F.concat(F.col("id"), F.lit("_alt")).alias("contact_point_id"), F.lit("crm").alias("source"),
        F.col("id").alias("party_id"), F.col("alternate_email").alias("email"))
    return points.unionByName(alt)


def party_key(source="source", party_id="party_id"):
    return F.concat(F.col(source), F.lit(":"), F.col(party_id))


def resolve_exact(points: DataFrame) -> DataFrame:
    """Parties sharing exactly the same non-null e-mail string are one person."""
    keyed = points.select("source", "party_id", "email", party_key().alias("key"))
    people = (keyed.where(F.col("email").isNotNull()).groupBy("email")
              .agg(F.min("key").alias("unified_id"), F.count_distinct("source").alias("n_sources")))
    return (keyed.join(people, "email", "left")
            .select("source", "party_id",
                    F.coalesce(F.col("unified_id"), F.col("key")).alias("unified_id"),
                    F.coalesce(F.col("n_sources"), F.lit(1)).cast("int").alias("n_sources")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component in a node/identifier graph.

    ``nodes`` has column ``node`` (string); ``edges`` has ``node`` and
    ``ident``. Nodes sharing an identifier are connected, transitively.
    Returns ``node`` and ``label``.

    Each identifier connects its nodes to the smallest of them, so one that
    very many nodes share gives one edge per node and an identifier held by one
    node gives none.
    """
    labels = components(stars(edges.select("node", "ident").distinct(), "node", "ident"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))


def resolution_parties(contacts: DataFrame, web: DataFrame, usage: DataFrame,
                       local_parts=SHARED_LOCAL_PARTS) -> tuple[DataFrame, DataFrame]:
    """Parties and their usable identifiers from CRM contacts and both activity summaries.

    A CRM contact is party (crm, id) with its normalised e-mail and alternate
    e-mail; each distinct normalised ``user_email`` is a web or product party.
    Shared mailboxes and null values never link. Returns (parties, edges)
    with ``node`` = ``source:party_id``.
    """
    crm = contacts.select(F.lit("crm").alias("source"), F.col("id").alias("party_id"),
                          F.array(normalize_email("email"), normalize_email("alternate_email")).alias("ids"))

    def activity(df: DataFrame, source: str) -> DataFrame:
        e = df.select(normalize_email("user_email").alias("party_id")).where(F.col("party_id").isNotNull()).distinct()
        return e.select(F.lit(source).alias("source"), "party_id", F.array("party_id").alias("ids"))

    parties = (crm.unionByName(activity(web, "web")).unionByName(activity(usage, "product"))
               .withColumn("node", party_key()))
    edges = (parties.select("node", F.explode("ids").alias("ident"))
             .where(F.col("ident").isNotNull() & ~is_shared_mailbox(F.col("ident"), local_parts)))
    return parties.select("node", "source", "party_id"), edges


def resolve_rules(contacts: DataFrame, web: DataFrame, usage: DataFrame,
                  rules=("party_id", "email")) -> DataFrame:
    """Resolve parties into persons by an ordered rule list, merging transitively across rules.

    ``party_id`` links the identifiers of one party; ``email`` links parties
    sharing a normalised e-mail. Any link from any rule merges. Returns
    source, party_id, unified_id (the smallest ``source:party_id`` of the
    person) and n_members.
    """
    parties, email_edges = resolution_parties(contacts, web, usage)
    edge_sets = []
    for rule in rules:
        if rule == "party_id":
            edge_sets.append(parties.select("node", F.concat(F.lit("party:"), F.col("node")).alias("ident")))
        elif rule == "email":
            edge_sets.append(email_edges.select("node", F.concat(F.lit("email:"), F.col("ident")).alias("ident")))
        else:
            raise ValueError(f"unknown rule {rule!r}")
    edges = edge_sets[0]
    for e in edge_sets[1:]:
        edges = edges.unionByName(e)
    return with_member_counts(parties, connected_components(parties, edges))


#: What a rule may compare: contacts have all of these, web and product parties only e-mails.
IDENTIFIERS = ("email", "phone", "first_name", "last_name", "account_id")


def phone_digits(phone: str) -> Column:
    """A phone number's digits, without the leading 1 of an eleven-digit number; null if there are none."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.nullif(F.regexp_replace(digits, "^1([0-9]{10})$", "$1"), F.lit(""))


def resolve_ruleset(contacts: DataFrame, web: DataFrame, usage: DataFrame,
                    rules=(("email",), ("phone", "last_name"))) -> DataFrame:
    """Resolve parties into persons by rules that may each ask for several identifiers at once.

    Two parties match by a rule if they share a value of every identifier (see
    :data:`IDENTIFIERS`) in it; a contact has up to two e-mails. Any match merges,
    transitively. Names are compared trimmed and in lower case; null and blank
    values never match. Returns the columns of :func:`resolve_rules`.
    """
    for rule in rules:
        if not rule or set(rule) - set(IDENTIFIERS):
            raise ValueError(f"a rule needs some of {IDENTIFIERS}, not {rule!r}")
    parties, emails = resolution_parties(contacts, web, usage)
    names = {c: F.nullif(F.lower(F.trim(c)), F.lit("")) for c in ("first_name", "last_name")}
    account = F.when(~is_blank("account_id"), F.col("account_id"))
    fields = contacts.select(F.concat(F.lit("crm:"), "id").alias("node"), phone_digits("phone").alias("phone"),
                             *[c.alias(name) for name, c in names.items()], account.alias("account_id"))
    edges = emails.select("node", F.lit(None).cast("string").alias("ident")).limit(0)
    for number, rule in enumerate(rules):
        rows = emails.withColumnRenamed("ident", "email") if "email" in rule else fields
        if "email" in rule and len(set(rule)) > 1:
            rows = rows.join(fields, "node")
        known = rows.dropna(subset=list(rule))
        # As JSON the values can't run into each other.
        ident = F.to_json(F.array(F.lit(str(number)), *[F.col(c) for c in sorted(set(rule))]))
        edges = edges.unionByName(known.select("node", ident.alias("ident")))
    return with_member_counts(parties, connected_components(parties, edges))


def with_member_counts(parties: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per party with its person and the number of parties this person has."""
    links = parties.join(labels, "node").select("source", "party_id", F.col("label").alias("unified_id"))
    sizes = links.groupBy("unified_id").agg(F.count(F.lit(1)).alias("n_members"))
    return links.join(sizes, "unified_id").select("source", "party_id", "unified_id", "n_members")


def identity_links(contacts: DataFrame, web: DataFrame, usage: DataFrame) -> DataFrame:
    """One row per party with its unified person: shared normalised e-mail, transitively."""
    parties, edges = resolution_parties(contacts, web, usage)
    labels = connected_components(parties, edges)
    return parties.join(labels, "node").select("source", "party_id", F.col("label").alias("unified_id"))


def unified_profiles(links: DataFrame, contacts: DataFrame, usage_latest: DataFrame,
                     web_latest: DataFrame) -> DataFrame:
    """One profile per unified person: first non-null field in source order crm, product, web."""
    rank = (F.when(F.col("source") == "crm", 0).when(F.col("source") == "product", 1).otherwise(2))
    crm = contacts.select(F.col("id").alias("party_id"), normalize_email("email").alias("crm_email"),
                          "first_name", "last_name", "title", "account_id")
    usage = (usage_latest.select(normalize_email("user_email").alias("party_id"), "feature_adoption_score")
             .groupBy("party_id").agg(F.max("feature_adoption_score").alias("feature_adoption_score"))
             .withColumn("source", F.lit("product")))
    web = (web_latest.select(normalize_email("user_email").alias("party_id"), "page_views_30d")
           .groupBy("party_id").agg(F.max("page_views_30d").alias("page_views_30d"))
           .withColumn("source", F.lit("web")))
    rows = (links.withColumn("rank", rank)
            .join(crm.withColumn("source", F.lit("crm")), ["source", "party_id"], "left")
            .join(usage, ["source", "party_id"], "left")
            .join(web, ["source", "party_id"], "left")
            .withColumn("email_value", F.when(F.col("source") == "crm", F.col("crm_email"))
                        .otherwise(F.col("party_id"))))
    order = F.struct("rank", "party_id")

    def first(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)

    return rows.groupBy("unified_id").agg(
        first("email_value"), first("first_name"), first("last_name"), first("title"), first("account_id"),
        F.max("feature_adoption_score").alias("feature_adoption_score"),
        F.max("page_views_30d").alias("page_views_30d"),
        F.count_distinct("source").cast("int").alias("n_sources"),
    ).select("unified_id", F.col("email_value").alias("email"), "first_name", "last_name", "title",
             "account_id", "feature_adoption_score", "page_views_30d", "n_sources")


def match_report(links: DataFrame, sources=("crm", "web", "product")) -> DataFrame:
    """Unified count, parties, linked parties and match rate per source and overall."""
    persons = links.groupBy("unified_id").agg(F.count_distinct("source").alias("n_src"))
    rows = links.join(persons, "unified_id")
    linked = F.count_if(F.col("n_src") >= 2)
    per_source = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("parties"), linked.alias("linked"),
        F.count_distinct("unified_id").alias("unified"))
    overall = rows.agg(F.count(F.lit(1)).alias("parties"), linked.alias("linked"),
                       F.count_distinct("unified_id").alias("unified")).withColumn("source", F.lit("all"))
    names = links.sparkSession.createDataFrame([(s,) for s in sources], "source string")
    by_source = names.join(per_source, "source", "left").unionByName(overall)
    return by_source.select(
        "source",
        F.coalesce("parties", F.lit(0)).cast("long").alias("parties"),
        F.coalesce("linked", F.lit(0)).cast("long").alias("linked"),
        F.coalesce(F.try_divide(F.col("linked").cast("double"), F.col("parties").cast("double")),
                   F.lit(0.0)).alias("match_rate"),
        F.coalesce("unified", F.lit(0)).cast("long").alias("unified"))


def presence(contacts: DataFrame, web: DataFrame, usage: DataFrame) -> DataFrame:
    """Each CRM contact with flags for presence in the web and product summaries (all loads)."""
    web_emails = web.select(F.col("user_email").alias("email")).distinct().withColumn("in_web", F.lit(True))
    usage_emails = (usage.select(F.col("user_email").alias("email")).distinct()
                    .withColumn("in_product", F.lit(True)))
    c = contacts.select(F.col("id").alias("contact_id"), "email")
    return (c.join(web_emails, "email", "left").join(usage_emails, "email", "left")
            .select("contact_id", F.coalesce("in_web", F.lit(False)).alias("in_web"),
                    F.coalesce("in_product", F.lit(False)).alias("in_product")))


def source_overlap(contacts: DataFrame, web: DataFrame, usage: DataFrame) -> DataFrame:
    """Each CRM contact as in both activity sources, web only, product only or neither."""
    p = presence(contacts, web, usage)
    w, u = F.col("in_web"), F.col("in_product")
    overlap = (F.when(w & u, "both").when(w, "web_only").when(u, "product_only").otherwise("neither"))
    return p.withColumn("overlap", overlap)


def source_coverage(contacts: DataFrame, web: DataFrame, usage: DataFrame) -> DataFrame:
    """Per activity source: contacts, covered, excluded and the floored covered percentage."""
    p = presence(contacts, web, usage)
    agg = p.agg(F.count(F.lit(1)).alias("contacts"), F.count_if("in_web").alias("web"),
                F.count_if("in_product").alias("product"))
    rows = agg.select("contacts", F.explode(F.array(
        F.struct(F.lit("web").alias("source"), F.col("web").alias("covered")),
        F.struct(F.lit("product").alias("source"), F.col("product").alias("covered")))).alias("s"))
    return rows.select(
        "s.source", F.col("contacts").cast("long"), F.col("s.covered").cast("long").alias("covered"),
        (F.col("contacts") - F.col("s.covered")).cast("long").alias("excluded"),
        F.coalesce(F.expr("(100 * s.covered) div nullif(contacts, 0)"), F.lit(0)).cast("int").alias("covered_pct"))
