"""Expressions that take a decoded message text apart: lines, header map, body, recipients.

The rules are the archive's own, simpler than RFC 5322:

* Lines end at CRLF, LF or CR; a final terminator adds no empty line; empty text has no lines.
* Each line is trimmed of characters U+0000 to U+0020; the first line that is then empty ends
  the headers and the untrimmed lines after it, joined by one space, are the body. Without such
  a line the body is absent (NULL).
* A header line containing ``": "`` splits at the first one; a line ending in ``:`` is a key
  with an empty value; any other line continues the previous value after one space. A
  continuation with no previous key rejects the message. The last of repeated keys wins.

Each step is its own column so the line split is computed once per message.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a header line: U+0000 to U+0020.
LINE_TRIM_CHARS = "".join(chr(i) for i in range(0x21))


def _empty_strings():
    return F.array().cast("array<string>")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def split_lines(text) -> Column:
    """Lines of a text; a final terminator adds no empty line and empty text gives none."""
    t = _col(text)
    without_last = F.regexp_replace(t, r"(\r\n|\r|\n)\z", "")
    return F.when(t == F.lit(""), _empty_strings()).otherwise(F.split(without_last, r"\r\n|\r|\n", -1))


def trim_lines(lines) -> Column:
    return F.transform(_col(lines), lambda x: F.btrim(x, F.lit(LINE_TRIM_CHARS)))


def header_end(trimmed) -> Column:
    """1-based index of the first empty trimmed line, 0 when there is none."""
    return F.array_position(F.transform(_col(trimmed), lambda x: x == F.lit("")), True)


def header_lines(trimmed, end) -> Column:
    t, e = _col(trimmed), _col(end)
    return F.when(e > 0, F.slice(t, 1, e - 1)).otherwise(t)


def body_from_lines(lines, end) -> Column:
    """Untrimmed lines after the separator joined by one space; NULL without a separator."""
    ls, e = _col(lines), _col(end)
    return F.when(e > 0, F.array_join(F.slice(ls, e + 1, F.greatest(F.size(ls) - e, F.lit(0))), " "))


def _starts_header(x):
    return (F.instr(x, ": ") > 0) | x.endswith(":")


def _key_of(x):
    sep = F.instr(x, ": ")
    return F.when(sep > 0, x.substr(F.lit(1), sep - 1)).otherwise(x.substr(F.lit(1), F.length(x) - 1))


def _value_of(x):
    sep = F.instr(x, ": ")
    return F.when(sep > 0, x.substr(sep + 2, F.length(x))).otherwise(F.lit(""))


def unfolded_headers(hlines) -> Column:
    """Header lines unfolded into one string per header, in order: key, a CR, then value.

    A line that starts a header opens a new segment after a line feed; any other line
    continues the open one after a space. Lines never contain CR or LF (the text was split
    there), so one join and one split unfold every message in linear time, and every
    lambda refers only to its own element.
    """
    h = _col(hlines)
    marked = F.transform(
        h,
        lambda x: F.when(_starts_header(x), F.concat(F.lit("\n"), _key_of(x), F.lit("\r"), _value_of(x))).otherwise(
            F.concat(F.lit(" "), x)
        ),
    )
    joined = F.array_join(marked, "")
    return F.when(F.size(h) == 0, _empty_strings()).otherwise(F.split(F.substr(joined, F.lit(2)), "\n", -1))


def header_entries(unfolded) -> Column:
    """(key, value) structs of unfolded header strings, split at the first CR; keys may repeat."""
    return F.transform(
        _col(unfolded),
        lambda e: F.struct(
            F.substring_index(e, "\r", 1).alias("key"), e.substr(F.instr(e, "\r") + 1, F.length(e)).alias("value")
        ),
    )


def is_rejected(text) -> Column:
    """A message is rejected when its first header line continues a header that does not exist.

    That is decided by the first line alone: when it is blank the headers are empty, and
    otherwise it is the first header line. Reading one line keeps the test cheap, which
    matters because Spark moves filters on it below the parse and evaluates it there again.
    """
    first = F.btrim(F.regexp_extract(_col(text), r"^[^\r\n]*", 0), F.lit(LINE_TRIM_CHARS))
    return (first != F.lit("")) & ~_starts_header(first)


def header_map(entries) -> Column:
    """Map of header entries where the last of repeated keys wins.

    Messages without repeated keys (nearly all) take the direct path; the others keep an
    entry only when no later entry has its key.
    """
    e = _col(entries)
    keys = F.transform(e, lambda x: x["key"])
    unique = F.size(F.array_distinct(keys)) == F.size(e)
    last = F.filter(
        e, lambda x, i: ~F.exists(F.slice(e, i + 2, F.greatest(F.size(e) - i - 1, F.lit(0))), lambda y: y["key"] == x["key"])
    )
    return F.when(unique, F.map_from_entries(e)).otherwise(F.map_from_entries(last))


def split_recipient_header(value) -> Column:
    """Recipient list of a To, Cc or Bcc value: split at every comma, no trimming, trailing
    empty items dropped; an empty value gives ``[""]`` and an absent one NULL."""
    v = _col(value)
    stripped = F.regexp_replace(v, r",+\z", "")
    return (
        F.when(v.isNull(), F.lit(None).cast("array<string>"))
        .when(v == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), _empty_strings())
        .otherwise(F.split(stripped, ",", -1))
    )
