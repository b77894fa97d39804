"""A plain-Python, row-at-a-time statement of the message rules, used only to check the
Spark expressions over whole tables."""

import re
from datetime import datetime, timezone

TRIM = "".join(chr(i) for i in range(0x21))
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
DATE_RE = re.compile(
    r"(?:%s), ([0-9]{1,2}) (%s) ([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2}) \([^()\s]+\)"
    % ("|".join(WEEKDAYS), "|".join(MONTHS))
)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
DROPPED = {"Uuid", "From", "To", "Cc", "Bcc", "Date", "Subject", "Body", "UserName", "FolderName", "FileName"}


def lines_of(text):
    if text == "":
        return []
    text = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", text)


def parse(text):
    """(headers or None when rejected, body or None when absent)."""
    lines = lines_of(text)
    headers, last, body = {}, None, None
    for i, line in enumerate(lines):
        t = line.strip(TRIM)
        if t == "":
            body = " ".join(lines[i + 1 :])
            break
        if ": " in t:
            k, v = t.split(": ", 1)
            headers[k] = v
            last = k
        elif t.endswith(":"):
            headers[t[:-1]] = ""
            last = t[:-1]
        elif last is None:
            return None, None
        else:
            headers[last] = headers[last] + " " + t
    return headers, body


def date_ms(value):
    if value is None:
        return 0
    m = DATE_RE.fullmatch(value)
    if not m:
        return 0
    day, mon, year, hh, mi, ss, sign, oh, om = m.groups()
    try:
        local = datetime(int(year), MONTHS.index(mon) + 1, int(day), int(hh), int(mi), int(ss), tzinfo=timezone.utc)
    except ValueError:
        return 0
    offset = (int(oh) * 60 + int(om)) * 60 * (1 if sign == "+" else -1)
    delta = local - EPOCH
    return (delta.days * 86400 + delta.seconds - offset) * 1000


def recipients(value):
    if value is None:
        return None
    if value == "":
        return [""]
    items = value.split(",")
    while items and items[-1] == "":
        items.pop()
    return items


def record(path, user, folder, name, content):
    text = bytes(content).decode("utf-8", errors="replace")
    headers, body = parse(text)
    if headers is None:
        return None
    fields = {k: v for k, v in headers.items() if k not in DROPPED}
    fields.update({"UserName": user, "FolderName": folder, "FileName": name})
    return {
        "from": headers.get("From", "XUnknownFrom@unknown.com"),
        "to": recipients(headers.get("To")),
        "cc": recipients(headers.get("Cc")),
        "bcc": recipients(headers.get("Bcc")),
        "dateUtcEpoch": date_ms(headers.get("Date")),
        "subject": headers.get("Subject", "XUnknownSubject"),
        "mailFields": fields,
        "body": "XUnknownBody" if body is None else body,
    }
