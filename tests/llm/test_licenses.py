"""Licence texts in other guises, among other text, and look-alikes."""

import textwrap
from importlib.resources import files

from mailsift.llm import licenses, queries
from mailsift.llm.license_texts import LICENSE_TEXTS


def found(spark, texts, known=None):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    rows = licenses.scan(docs, licenses.known_licenses(spark) if known is None else known).collect()
    return [r.licenses for r in sorted(rows, key=lambda r: r.doc_id)]


def test_guises_and_look_alikes(spark):
    mit, bsd3 = (next(t for n, t in LICENSE_TEXTS if n == name) for name in ("MIT", "BSD-3-Clause"))
    wrapped = mit.replace(", ", ",\n")
    texts = [
        mit,
        "Copyright (c) 2001 Made Up\r\n\r\n" + wrapped.upper(),
        f"intro\n\n{bsd3.replace('copyright holder', 'copyright owner')}\n\noutro",
        "text before\nlicensed under the apache LICENCE version 2.0\ntext after",
        "Licensed under the Apache License, Version 2.1.",
        mit.replace("free of charge", "for a charge"),
        "We say: released under the MIT License. It is so.",
        None,
        "",
        "word " * 100_000,
    ]
    assert found(spark, texts) == [["MIT"], ["MIT"], ["BSD-2-Clause", "BSD-3-Clause"], ["Apache-2.0"], [], [], [], [], [], []]


def test_usual_layouts(spark):
    text = {name: next(t for n, t in LICENSE_TEXTS if n == name) for name in ("MIT", "BSD-3-Clause", "ISC")}
    one_line = " ".join(text["MIT"].split())
    wrap = lambda t, mark="": "\n".join(mark + line for p in t.split("\n\n") for line in [*textwrap.wrap(p, 72), ""])
    apache = next(t for n, t in LICENSE_TEXTS if t.startswith("Licensed under the Apache License, Version 2.0 (the"))
    gpl = next(t for n, t in LICENSE_TEXTS if n == "GPL-3.0-or-later" and "hope" in t).replace("software;", "software:")
    published = {n: files("mailsift.llm").joinpath("license_files", f"{n}.txt").read_text() for n in ("Apache-2.0", "GPL-2", "GPL-3")}
    isc = text["ISC"].replace("that the above copyright", "that the above\ncopyright")
    cases = [
        (one_line, ["MIT"]),
        (f"some code\n{one_line}\nmore code", ["MIT"]),
        (f"MIT License Copyright (c) 2020 Made Up {one_line}", ["MIT"]),
        ("MIT License\nCopyright (c) 2020 Made Up\n" + wrap(text["MIT"]).replace("\n\n", "\n"), ["MIT"]),
        (" ".join(text["BSD-3-Clause"].split()), ["BSD-3-Clause"]),
        ("/*\n * Copyright 2020 Made Up\n *\n" + wrap(text["BSD-3-Clause"], " * ") + "\n */\nint x;", ["BSD-2-Clause", "BSD-3-Clause"]),
        ("# (c) 2020 Made Up\n#\n" + wrap(text["MIT"], "# ") + "\n\nx = 1", ["MIT"]),
        (f"Copyright (c) 2020 Made Up\n\n{isc}", ["ISC"]),
        ("#\n" + wrap(apache, "# "), ["Apache-2.0"]),
        ("/*\n" + wrap(gpl, " * ") + "\n */", ["GPL-3.0-or-later"]),
        (published["Apache-2.0"], ["Apache-2.0"]),
        (published["GPL-2"].partition("How to Apply")[0], ["GPL-2.0-only"]),
        (published["GPL-3"].partition("How to Apply")[0], ["GPL-3.0-only"]),
        (" ".join(published["Apache-2.0"].partition("END OF TERMS")[0].partition("licenses/\n")[2].split()), ["Apache-2.0"]),
    ]
    assert found(spark, [t for t, _ in cases]) == [names for _, names in cases]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    known = licenses.known_licenses(spark)
    docs = spark.createDataFrame([(None, "Licensed under CC BY 4.0."), (None, "nothing"), (1, "Licensed under CC BY 4.0."), (1, "Licensed under CC BY 4.0.")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.licenses) for r in licenses.scan(docs, known).collect()) == [(0, []), (0, ["CC-BY-4.0"]), (1, ["CC-BY-4.0"]), (1, ["CC-BY-4.0"])]
    assert licenses.scan(docs.limit(0), known).count() == 0
    assert found(spark, ["MIT"], known.limit(0)) == [[]]


def test_stored_documents(spark, tables):
    folder = tables("sf0.1")
    notices = {t.lower(): n for n, t in LICENSE_TEXTS if len(t) < 100}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: r.licenses for r in queries.license_notices(spark, folder).collect()}
    want = {i: sorted({notices[x.lower()] for x in (t or "").split("\n") if x.lower() in notices}) for i, t in texts.items()}
    assert sum(map(bool, want.values())) > 100 and got == want


def test_texts_that_are_skipped_hold_no_licence(spark, tables, monkeypatch):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet").select("doc_id", "text")
    listed = lambda: {(r.doc_id, *r.licenses) for r in licenses.scan(docs, licenses.known_licenses(spark)).collect()}
    found = listed()
    monkeypatch.setattr(licenses, "telling_words", lambda known: "")
    assert found == listed() and any(len(row) > 1 for row in found)
