"""Which sender addresses belong to the same person.

Addresses that spell one name alike within one organisation are one profile: other capitals, signs
between the names, subdomains and directory entries do not matter. A rare profile may then join a
stronger one by weaker evidence: a slip of spelling, or an initial for the given name. It joins at
most one, and only one that has joined none itself, so weak evidence never makes one person of two.
What speaks against it decides first: two staff entries, two names that others bear as well,
or more than one person whom the initial fits.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions import addresses as A
from mailsift.schema import DEFAULT_FROM
from mailsift.session import stored

_BASES = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0xE0, 0x180)}
#: Lower-case letters with accents, and what they are without.
ACCENTED = {letter: base for letter, base in _BASES.items() if base.isascii() and base.islower()}
#: A misspelt address has at most this share of the mail of the right one; shorter names are too much alike.
RARE, SHORTEST = 0.2, 8
#: A name is a name, and not a slip, if this many profiles bear it.
BORNE = 3


def _names(text: Column) -> Column:
    """Names in a text: runs of letters and digits, lower-cased and without accents."""
    plain = F.translate(F.lower(text), "".join(ACCENTED), "".join(ACCENTED.values()))
    return F.array_remove(F.split(plain, "[^a-z0-9]+"), "")


def _organisations(domains: DataFrame) -> DataFrame:
    """(domain, organisation): the shortest parent domain that sends mail, too, or the domain itself."""
    labels = F.split("domain", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    above = domains.select("domain", F.explode(parents).alias("parent")).join(domains.select(F.col("domain").alias("parent")), "parent")
    return above.groupBy("domain").agg(F.min_by("parent", F.length("parent")).alias("organisation"))


def _profiled(senders: DataFrame, staff: DataFrame, company_domain: str) -> DataFrame:
    """Senders with their organisation, name and its parts, and whether staff bear it.

    A staff entry's written-out name counts as its address, unless several entries share it.
    """
    local = F.regexp_replace(F.regexp_extract(A.local_part("sender"), r"(?i)(?:.*cn=)?(.*)", 1), r"\+.*", "")
    # A directory entry has its company's domain behind the entry.
    parsed = senders.select("sender", "messages", A.domain("sender").alias("domain"), _names(local).alias("names"))
    known = F.col("domain").isNotNull() & (F.size("names") > 0) & (F.col("sender") != DEFAULT_FROM)
    parsed = parsed.select("sender", "messages", F.when(known, F.col("domain")).alias("domain"), "names")
    parsed = parsed.join(_organisations(parsed.where("domain is not null").select("domain").distinct()), "domain", "left")
    entries = staff.select(_names(F.col("emailPrefix")).alias("own"), _names(F.col("Name")).alias("written"))
    entries = entries.select(F.array_join("own", "").alias("entry"), F.array_join("written", "").alias("written"), "own").where("entry <> ''").distinct()
    spelled = entries.select(F.explode(F.array("entry", "written")).alias("name"), "entry", "own", (F.col("name") == F.col("entry")).alias("exact"))
    # An entry's own address comes before another's written-out name.
    best = spelled.where("name <> ''").groupBy("name").agg(F.max("exact").alias("exact"), F.countDistinct("entry").alias("n"), F.max_by(F.struct("entry", "own"), "exact").alias("e"))
    best = best.where("exact or n = 1").select("name", F.lit(company_domain).alias("organisation"), "e.*")
    named = parsed.withColumn("name", F.array_join("names", "")).join(best, ["organisation", "name"], "left")
    parts = F.coalesce("own", "names")
    return named.select(
        "sender", "messages", "organisation", F.coalesce("entry", "name").alias("name"), F.col("entry").isNotNull().alias("staff"), F.when(F.size(parts) > 1, parts).alias("parts")
    )


def _misspelt(profiles: DataFrame) -> DataFrame:
    """(organisation, name, person, evidence): rare profiles one letter away from a much stronger one.

    Names meet under what is left when one letter goes. Each looks at the strongest there only.
    """
    size = F.length("name")
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, size)))
    rests = F.explode(F.array_distinct(F.concat(F.array("name"), without))).alias("rest")
    # Every name has as many rows as letters, so they hold no more than what finds the strongest.
    filed = profiles.where(size >= SHORTEST).select("organisation", "name", "staff", "messages", rests)
    strongest = F.max(F.struct("staff", "messages", "name")).over(Window.partitionBy("organisation", "rest"))
    met = filed.withColumn("best", strongest).where("name <> best.name")
    digits = lambda c: F.regexp_replace(c, "[^0-9]", "")
    rare = ~F.col("staff") & (F.col("messages") <= RARE * F.col("best.messages")) & (digits("name") == digits("best.name"))
    near = met.where(rare & (F.levenshtein("name", "best.name") <= 1)).select("organisation", "name", F.col("best.name").alias("person"), F.col("best.messages").alias("n")).distinct()
    near = stored(near, "sender-slips")
    # A different name that others bear as well is no slip.
    borne = profiles.select(F.explode("parts").alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= BORNE).select("part")
    parts = profiles.select("organisation", "name", "parts")
    both = near.join(parts, ["organisation", "name"]).join(parts.toDF("organisation", "person", "others"), ["organisation", "person"])
    other = both.select("organisation", "name", "person", F.explode(F.array_except("parts", "others")).alias("part")).join(borne, "part")
    near = near.join(other, ["organisation", "name", "person"], "left_anti")
    return near.groupBy("organisation", "name").agg(F.max_by("person", F.struct("n", "person")).alias("person")).withColumn("evidence", F.lit("spelling"))


def _initialled(profiles: DataFrame) -> DataFrame:
    """(organisation, name, person, evidence): an initial and a family name that fit one person only."""
    full = profiles.where("size(parts) > 1 and length(parts[0]) > 1")
    short = F.concat(F.substring(F.col("parts")[0], 1, 1), F.element_at("parts", -1))
    fits = full.groupBy("organisation", short.alias("short")).agg(F.count(F.lit(1)).alias("n"), F.first("name").alias("person")).where("n = 1")
    rare = profiles.where("not staff").select("organisation", F.col("name").alias("short"))
    return rare.join(fits, ["organisation", "short"]).where("short <> person").select("organisation", F.col("short").alias("name"), "person", F.lit("initial").alias("evidence"))


def sender_identities(mail: DataFrame, staff: DataFrame, company_domain: str) -> DataFrame:
    """(sender, person, messages, evidence) for every distinct sender.

    ``person`` is the address that the person uses most. ``evidence`` says why the sender counts
    as that person: ``own`` (it is that address), ``name`` (the same name in the same organisation),
    ``initial``, ``spelling``, or ``none`` for senders without a name, who stay by themselves.
    ``staff`` is the roles table. Work grows with the senders, not with their mail.
    """
    senders = mail.groupBy(F.col("from").alias("sender")).agg(F.count(F.lit(1)).alias("messages"))
    senders = stored(_profiled(senders, staff, company_domain), "senders")
    named = senders.where("organisation is not null")
    most_used = F.max(F.struct("messages", "sender")).getField("sender").alias("address")
    parts = F.max_by("parts", F.when(F.col("parts").isNotNull(), F.col("messages"))).alias("parts")
    profiles = named.groupBy("organisation", "name").agg(F.sum("messages").alias("messages"), F.max("staff").alias("staff"), parts, most_used)
    profiles = stored(profiles, "sender-profiles")
    weak = _initialled(profiles).unionByName(_misspelt(profiles))
    weak = stored(weak.groupBy("organisation", "name").agg(F.min(F.struct("evidence", "person")).alias("to")).select("organisation", "name", "to.*"), "sender-links")
    joined = weak.select("organisation", F.col("name").alias("person"))
    links = weak.join(joined, ["organisation", "person"], "left_anti")
    anchors = profiles.select("organisation", F.col("name").alias("person"), "address")
    people = profiles.select("organisation", "name").join(links, ["organisation", "name"], "left")
    people = people.withColumn("person", F.coalesce("person", "name")).join(anchors, ["organisation", "person"])
    found = senders.join(people.select("organisation", "name", "address", "evidence"), ["organisation", "name"], "left")
    person = F.coalesce("address", "sender")
    why = F.when(F.col("address").isNull(), "none").when(F.col("address") == F.col("sender"), "own").otherwise(F.coalesce("evidence", F.lit("name")))
    return found.select("sender", person.alias("person"), "messages", why.alias("evidence"))
