"""Replace personal data in texts with keyed surrogates of the same kind and format.

Detected entities are mail addresses, phone numbers, IP addresses, card numbers with a right check
digit, account numbers, access keys and passwords, and names after a form of address, a title or another cue. A surrogate follows from a secret key and the
entity's normal form alone, so one person keeps one surrogate across all texts, spellings and
runs, while nobody without the key can undo it. Surrogates are checked over the whole corpus:
no two entities share one, and none equals a real entity. Everything is DataFrame code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.session import stored

#: Forms of address that tell a person's gender.
WOMEN = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Doña", "Госпожа")
MEN = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин")
#: Titles and other cues that a name follows, whatever the gender.
ANYONE = ("Dr", "Prof", "Professor", "Doctor", "My name is", "my name is", "Name:", "Signed by", "signed by")
_CUES = "|".join(sorted((*WOMEN, *MEN, *ANYONE), key=len, reverse=True))
#: What stands before a name: a cue, and forms of address and academic titles after it.
BEFORE_NAME = rf"(?:{_CUES})\.? (?:(?:Mrs|Mr|Ms|Dr|Prof)\.? )*+"

#: A name's part: a word, also with hyphens and apostrophes, or an initial.
_PART = r"\p{Lu}(?:\.|(?:['’-]\p{Lu})?+\p{L}++(?:['’-]\p{L}++)*+)"

_GROUP = "[0-9a-fA-F]{1,4}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: One alternative per kind of entity; the first that matches at a place counts.
PATTERNS = (
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.)+\p{L}{2,}+",
    rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    rf"(?<![\p{{L}}\p{{N}}:.])(?:(?:{_GROUP}:){{7}}{_GROUP}|(?:{_GROUP}:){{1,6}}(?=[0-9a-fA-F:]*\d)(?::{_GROUP}){{1,6}})(?![\p{{L}}\p{{N}}:])",
    r"(?<![\p{L}\p{N}])AKIA[A-Z0-9]{16}(?![\p{L}\p{N}])",
    r"(?<![\p{L}\p{N}])(?=[0-9a-fA-F]{0,31}\d)(?=[0-9a-fA-F]{0,31}[a-fA-F])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",
    r"(?<=(?i:password|passwd|secret|token)\"? ?[=:] ?\"?)(?=[^\s\"'<>,;]{8})[^\s\"'<>,;]{7,}[^\s\"'<>,;.:)\]}]",
    r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?=(?:[A-Z ]*\d){6}) ?[A-Z0-9]{4}(?:[A-Z0-9]{4}| (?=[A-Z]{0,3}\d|[A-Z]{4} [A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?\d[A-Z0-9]{0,2})?(?![\p{L}\p{N}])",
    r"(?<![\d.+])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    r"(?<![\p{N}+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,3}(?!\d)",
    r"(?<![\p{N}(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    r"(?<![\p{L}\p{N}-])\d{3}-(?:\d{3}-\d{4}|\d{2}-\d{4})(?![\p{L}\p{N}-])",
    r"(?<![\p{L}\p{N}.+-])(?=0(?:[ .-]?\d){8,10}(?![ .-]?\d))0\d{1,4}(?<gap>[ .-])\d{2,8}(?:\k<gap>\d{2,4}){0,4}(?![\p{L}\p{N}])",
    r"(?<![\p{L}\p{N}.-])[2-9]\d{2}(?<dot>[. ])\d{3}\k<dot>\d{4}(?![\p{L}\p{N}])",
    rf"(?<!\p{{L}}){BEFORE_NAME}{_PART}(?: {_PART}){{0,3}}+",
)
ENTITY = "|".join(PATTERNS)

DIGITS, LETTERS, CYRILLIC = "0123456789012345", "bcdfghjkmnprstvz", "бвгджзклмнпрстфх"
VOWELS, CYRILLIC_VOWELS = "aeioaeioaeioaeio", "аеиоаеиоаеиоаеио"
HEX = "0123456789abcdef"
#: Rounds of new surrogates for clashing entities before giving up.
ATTEMPTS = 50
#: Surrogates of addresses and names grow each time so many rounds have passed.
LONGER_AFTER = 2


#: What every entity has or follows: a digit, an @, a = or :, or a cue for names. Most texts have none.
TRACE = rf"[0-9@=:]|(?=[{''.join(sorted({x[0] for x in (*WOMEN, *MEN, *ANYONE)}))}])(?:{_CUES})\.? \p{{Lu}}"
#: Kinds of entities that are names.
NAMES = ("woman", "man", "person")


def may_hold_entity(text: Column) -> Column:
    """False only for texts that cannot hold an entity; much cheaper than looking for one."""
    return F.coalesce(text.rlike(TRACE), F.lit(False))


def _kind(entity: Column) -> Column:
    return (
        F.when(entity.rlike(r"^[^@\s]+@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}$"), "email")
        .when(entity.rlike(rf"^(?:{'|'.join(WOMEN)})\.? "), "woman")
        .when(entity.rlike(rf"^(?:{'|'.join(MEN)})\.? "), "man")
        .when(entity.rlike(rf"^(?:{'|'.join(ANYONE)})\.? "), "person")
        .when(entity.rlike(r"^\d+(\.\d+){3}$"), "address")
        .when(entity.rlike(r"^[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,}(?: ?[A-Z0-9]{1,3})?$"), "account")
        .when(entity.rlike(rf"^(?:{_GROUP}::?)+{_GROUP}$"), "host")
        .when(entity.rlike(r"[^\d ().+-]"), "secret")
        .when(entity.rlike(r"^\d(?:[ -]?\d){12}"), "card")
        .otherwise("phone")
    )


def _normal(kind: Column, entity: Column) -> Column:
    """What the spellings of one entity have in common."""
    return (
        F.when(kind.isin("card", "phone", "account"), F.regexp_replace(entity, "[^A-Z0-9]", ""))
        # A person is told by the first and the last name.
        .when(kind.isin(*NAMES), F.regexp_replace(F.lower(F.regexp_replace(entity, f"^{BEFORE_NAME}", "")), " .* ", " "))
        .otherwise(F.lower(entity))
    )


def _characters(text: Column, change) -> Column:
    return F.array_join(F.transform(F.split(text, ""), change), "")


def _stream(key: str, attempt: Column, *parts: Column) -> Column:
    """128 hexadecimal digits that follow from the key and the parts."""
    return F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), *parts), 512)


def _same_classes(text: Column, stream: Column) -> Column:
    """Every digit replaced by a digit and every letter by a letter of its script."""

    def change(c: Column, i: Column) -> Column:
        h = F.substring(stream, i % 128 + 1, F.lit(1))
        return (
            F.when(c.rlike(r"\d"), F.translate(h, HEX, DIGITS))
            .when(c.rlike(r"\p{IsCyrillic}"), F.translate(h, HEX, CYRILLIC))
            .when(c.rlike(r"\p{L}"), F.translate(h, HEX, LETTERS))
            .otherwise(c)
        )

    return _characters(text, change)


def _check_digit(digits: Column) -> Column:
    """The last digit that makes a card number pass its checksum."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10) % 10).cast("string")


def _name(word: Column, stream: Column, ending: Column, more: Column) -> Column:
    """A speakable name of three and ``more`` syllables in the word's script, with the gender's ending."""
    cyrillic = word.rlike(r"\p{IsCyrillic}")

    def letter(h: Column, latin: str, other: str) -> Column:
        return F.when(cyrillic, F.translate(h, HEX, other)).otherwise(F.translate(h, HEX, latin))

    letters = [letter(F.substring(stream, i + 1, 1), VOWELS if i % 2 else LETTERS, CYRILLIC_VOWELS if i % 2 else CYRILLIC) for i in range(5)]
    added = _characters(F.substring(stream, F.lit(6), 2 * more), lambda h, i: F.when(i % 2 == 0, letter(h, VOWELS, CYRILLIC_VOWELS)).otherwise(letter(h, LETTERS, CYRILLIC)))
    return F.concat(*letters, added, F.when(cyrillic, F.translate(ending, "aen", "аен")).otherwise(ending))


def _surrogate(key: str, kind: Column, normal: Column, attempt: Column) -> Column:
    """The normal form of an entity's surrogate.

    Later attempts add letters to addresses and syllables to names, so these never run out.
    """
    stream = _stream(key, attempt, kind, normal)
    more = F.floor(attempt / LONGER_AFTER).cast("int")
    letters = F.translate(F.substring(_stream(key, attempt, F.lit("more"), normal), F.lit(1), more), HEX, LETTERS)
    domain = F.substring_index(normal, "@", -1)
    top = F.substring_index(domain, ".", -1)
    host = F.substring(domain, F.lit(1), F.length(domain) - F.length(top))
    email = F.concat(_same_classes(F.substring_index(normal, "@", 1), stream), letters, F.lit("@"), _same_classes(host, _stream(key, F.lit(0), F.lit("domain"), domain)), top)
    octets = F.concat_ws(".", *[F.conv(F.substring(stream, i, 2), 16, 10) for i in (1, 3, 5, 7)])
    changed = _same_classes(normal, stream)
    inner = F.concat(F.substring(normal, 1, 1), F.substring(changed, F.lit(2), F.length(normal) - 2))
    secret = F.when(normal.rlike("^akia[a-z0-9]{16}$"), F.concat(F.lit("akia"), F.substring(changed, 5, 16)))
    secret = secret.when(normal.rlike("^[0-9a-f]{1,128}$"), F.substring(stream, F.lit(1), F.length(normal))).otherwise(changed)
    given = F.substring_index(normal, " ", 1)
    last = F.substring_index(normal, " ", -1)
    ending = F.when(kind == "woman", "a").when(kind == "man", "en").otherwise("e")
    first = F.when(normal.contains(" "), _name(given, _stream(key, attempt, kind, given), ending, more))
    # Only Cyrillic family names have a gender. So "Dr" and "Mr" before one name stay one person.
    family = F.when(last.rlike(r"\p{IsCyrillic}"), ending).otherwise("e")
    name = F.concat_ws(" ", first, _name(last, _stream(key, attempt, F.lit("family"), last), family, more))
    host_address = _characters(normal, lambda c, i: F.when(c == ":", c).otherwise(F.substring(stream, i % 128 + 1, F.lit(1))))
    return (
        F.when(kind == "email", email)
        .when(kind == "address", octets)
        .when(kind == "host", host_address)
        .when(kind == "card", F.concat(inner, _check_digit(inner)))
        .when(kind == "phone", F.concat(F.substring(normal, 1, 1), F.substring(changed, F.lit(2), F.length(normal))))
        .when(kind == "account", F.concat(F.substring(normal, 1, 2), F.upper(F.substring(changed, F.lit(3), F.length(normal)))))
        .when(kind == "secret", secret)
        .otherwise(name)
    )


def _written_like(kind: Column, entity: Column, surrogate: Column) -> Column:
    """A surrogate's normal form in the spelling of one entity: its separators, case and form of address."""

    def place(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), "[^A-Z0-9]", ""))
        return F.when(c.rlike("[A-Z0-9]"), F.substring(surrogate, before, F.lit(1))).otherwise(c)

    return (
        F.when(kind.isin("card", "phone", "account"), _characters(entity, place))
        .when(kind.isin(*NAMES), F.concat(F.regexp_extract(entity, f"^{BEFORE_NAME}", 0), F.initcap(surrogate)))
        .when(entity == F.upper(entity), F.upper(surrogate))
        .otherwise(surrogate)
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(entity, kind, surrogate) for the distinct values of a column ``entity``.

    Entities whose surrogates clash, with one another or with a real entity, draw again until
    none does; of several with one surrogate, the smallest keeps it. Raises if ``ATTEMPTS``
    draws leave clashes.
    """
    kind = _kind(F.col("entity"))
    entities = stored(entities.select("entity", kind.alias("kind"), _normal(kind, F.col("entity")).alias("normal")), "entities")
    draw = _surrogate(key, F.col("kind"), F.col("normal"), F.col("attempt")).alias("surrogate")
    known = entities.select("kind", "normal").distinct()
    drawn = stored(known.select("kind", "normal", F.lit(0).alias("attempt")).select("*", draw), "surrogates")
    for _ in range(ATTEMPTS):
        shared = drawn.groupBy("kind", "surrogate").agg(F.min("normal").alias("keeps"), F.count(F.lit(1)).alias("n")).where("n > 1")
        losing = drawn.join(shared, ["kind", "surrogate"]).where("normal <> keeps").select("kind", "normal")
        real = drawn.join(drawn.select("kind", F.col("normal").alias("surrogate")), ["kind", "surrogate"], "left_semi").select("kind", "normal")
        again = stored(losing.union(real).distinct().withColumn("again", F.lit(1)), "clashing-surrogates")
        if again.isEmpty():
            break
        attempt = (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")
        drawn = stored(drawn.join(again, ["kind", "normal"], "left").select("kind", "normal", attempt).select("*", draw), "surrogates")
    else:
        raise RuntimeError("surrogates still clash; use another key or fewer entities")
    written = _written_like(F.col("kind"), F.col("entity"), F.col("surrogate"))
    return entities.join(drawn, ["kind", "normal"]).select("entity", "kind", written.alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; all rows and other columns stay as they are.

    Null and empty texts stay null and empty, and equal texts stay equal. Texts without a trace
    of an entity are passed through in place; only the others are shuffled, by a digest of the
    text, to meet the surrogates they need. A text's own entities are the largest thing held
    together.
    """
    source = F.col(text)
    entities = lambda t: F.regexp_extract_all(t, F.lit(ENTITY), F.lit(0))
    found = docs.where(may_hold_entity(source)).select(F.md5(source).alias("digest"), F.explode(F.array_distinct(entities(source))).alias("entity"))
    # Other numbers are as long as a card's; the check digit tells them apart.
    digits = F.regexp_replace("entity", r"\D", "")
    other = _kind(F.col("entity")) != "card"
    found = stored(found.distinct().where(other | (F.right(digits, F.lit(1)) == _check_digit(F.left(digits, F.length(digits) - 1)))), "entities-in-texts")
    table = stored(surrogate_table(found.select("entity").distinct(), key), "surrogate-table")
    pairs = found.join(table, "entity").groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("surrogates"))
    pairs = stored(pairs, "surrogates-in-texts")
    traced = docs.where(may_hold_entity(source))
    joined = traced.join(pairs, F.md5(traced[text]) == pairs["digest"], "left")
    instead = F.transform(entities(traced[text]), lambda e: F.coalesce(pairs["surrogates"][e], e))
    rewritten = F.array_join(F.zip_with(F.split(traced[text], ENTITY, -1), F.concat(instead, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    changed = F.when(pairs["digest"].isNull(), traced[text]).otherwise(rewritten)
    return docs.where(~may_hold_entity(source)).union(joined.select(*[changed.alias(text) if c == text else traced[c] for c in docs.columns]))
