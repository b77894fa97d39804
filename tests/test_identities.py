"""Senders and the people they are; all addresses are made up for the test."""

from mailsift import jobs
from mailsift.operators import identities
from mailsift.operators.identities import sender_identities

STAFF = [("ada.lovett", "Ada Lovett"), ("ada.lovetz", "Ada Lovetz"), ("bo.quist", "Bo Qvíst"), ("jan.mills", "xxx"), ("noah.gray", "Noah Gray")]
SENDERS = {
    # One person under several spellings.
    "ada.lovett@corp.example": (50, "ada.lovett@corp.example", "own"),
    "Ada.Lovett@Corp.example": (3, "ada.lovett@corp.example", "name"),
    "ada_lovett@mail.corp.example": (2, "ada.lovett@corp.example", "name"),
    "/o=CORP/ou=NA/cn=Recipients/cn=adalovett@corp.example": (1, "ada.lovett@corp.example", "name"),
    "ada.lovett+lists@corp.example": (1, "ada.lovett@corp.example", "name"),
    "ada.lovvett@corp.example": (1, "ada.lovett@corp.example", "spelling"),
    "alovett@corp.example": (1, "ada.lovett@corp.example", "initial"),
    # Another staff entry, however rare and similar, is another person.
    "ada.lovetz@corp.example": (1, "ada.lovetz@corp.example", "own"),
    # The name as the staff list writes it.
    "bo.quist@corp.example": (9, "bo.quist@corp.example", "own"),
    "bo.qvist@corp.example": (2, "bo.quist@corp.example", "name"),
    # Namesakes elsewhere, and an initial that fits two people.
    "ada.lovett@other.example": (1, "ada.lovett@other.example", "own"),
    "noah.gray@corp.example": (20, "noah.gray@corp.example", "own"),
    "nina.gray@corp.example": (20, "nina.gray@corp.example", "own"),
    "ngray@corp.example": (1, "ngray@corp.example", "own"),
    # Jane is a name of its own: others bear it.
    "jan.mills@corp.example": (30, "jan.mills@corp.example", "own"),
    "jane.mills@corp.example": (1, "jane.mills@corp.example", "own"),
    "jane.wood@corp.example": (4, "jane.wood@corp.example", "own"),
    "jane.hill@corp.example": (4, "jane.hill@corp.example", "own"),
    # Numbered accounts are not misspelt.
    "scanner1@corp.example": (90, "scanner1@corp.example", "own"),
    "scanner2@corp.example": (1, "scanner2@corp.example", "own"),
    "": (2, "", "none"),
    "XUnknownFrom@unknown.com": (2, "XUnknownFrom@unknown.com", "none"),
}


def test_people_of_made_up_senders(spark):
    mail = spark.createDataFrame([(s,) for s, (n, *_) in SENDERS.items() for _ in range(n)], "from string")
    staff = spark.createDataFrame(STAFF, "emailPrefix string, Name string")
    got = {r.sender: (r.messages, r.person, r.evidence) for r in sender_identities(mail, staff, "corp.example").collect()}
    assert got == SENDERS


def test_empty_tables(spark):
    mail, staff = spark.createDataFrame([], "from string"), spark.createDataFrame([], "emailPrefix string, Name string")
    assert sender_identities(mail, staff, "corp.example").collect() == []


def test_every_stored_sender_has_a_person(spark, tables):
    for scale in ("sf0.01", "odd"):
        rows = jobs.sender_identities(spark, tables(scale)).collect()
        assert len({r.sender for r in rows}) == len(rows) == jobs.distinct_sender_count(spark, tables(scale)).first()[0]
        people = {r.person for r in rows}
        assert people == {r.sender for r in rows if r.evidence in ("own", "none")} and len(people) < len(rows)


def test_slips_are_found_without_joining_the_filed_names(spark, monkeypatch):
    kept, plain = {}, identities.stored
    monkeypatch.setattr(identities, "stored", lambda df, name: kept.setdefault(name, df) and plain(df, name))
    mail = spark.createDataFrame([(s,) for s, (n, *_) in SENDERS.items() for _ in range(n)], "from string")
    sender_identities(mail, spark.createDataFrame(STAFF, "emailPrefix string, Name string"), "corp.example")
    assert ("adalovett", 57) in [(r.person, r.n) for r in kept["sender-slips"].collect()]
    assert "Join" not in kept["sender-slips"]._jdf.queryExecution().executedPlan().toString()
